"""The stored price and feature tables: equal to a full build, idempotent, safe against stops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from tickwise.operators import deliveries as D
from tickwise.operators import prices as P
from tickwise.operators.rolling import add_rolling_features
from tickwise.plans import price_tables as T
from tickwise.plans.ingest import raw_lines
from tickwise.sources import versions as V


def built_at_once(lines):
    """Price and feature rows of all clean lines, without any stored table."""
    prices = D.merge_deliveries(P.checked_price_lines(lines).where("line is null"))
    return prices, add_rolling_features(prices, unique_key=True).select(*T.FEATURE_COLUMNS)


def same(a, b) -> bool:
    return normalized(a.collect()) == normalized(b.select(*a.columns).collect())


def test_refreshed_tables_equal_a_full_build(spark, data_root, scratch_dir):
    lines = raw_lines(spark, f"{data_root}/odd", with_mtime=True)
    at = F.lit("2021-07-02 00:00:00").cast("timestamp")
    tables = T.PriceTables(spark, f"{scratch_dir}/tables")
    tables.refresh(lines.where(F.col("file_mtime") < at))
    before = {(r["Symbol"], r["Date"]): (r["Volume"], r["Adj_Close"]) for r in tables.prices().collect()}
    changed = T.refresh_price_tables(spark, f"{data_root}/odd", root=tables.root)
    prices, features = built_at_once(lines)
    assert same(tables.prices(), prices) and same(tables.features(), features)
    assert tables.quarantine().count() == P.checked_price_lines(lines).where("size(bad_fields) > 0").count()

    after = {(r["Symbol"], r["Date"]): (r["Volume"], r["Adj_Close"]) for r in prices.collect()}
    moved = {k for k, v in after.items() if before.get(k, "none") != v}
    near = {(s, d + dt.timedelta(days=i)) for s, d in moved for i in range(30)} & set(after)
    assert moved and {(r["Symbol"], r["Date"]) for r in changed.collect()} == near
    assert same(changed, features.join(changed.select("Symbol", "Date"), ["Symbol", "Date"]))

    version = V.newest(spark, tables.root)
    assert tables.refresh(lines).count() == 0 and V.newest(spark, tables.root) == version
    # The same lines again, past the list of deliveries: nothing changes either.
    assert tables.merge(P.type_price_lines(lines.where("date = '2021-06-30'")).na.drop()).count() == 0
    assert V.newest(spark, tables.root) == version


def line(symbol: str, day: str, value: float, volume: int, at: str):
    return (f"stocks/{symbol}.csv", day, *[str(value)] * 5, str(volume), dt.datetime.fromisoformat(at))


@pytest.fixture()
def lines_of(spark):
    schema = "source_path string, date string, open string, high string, low string, close string, adj_close string, volume string, file_mtime timestamp"
    return lambda rows: spark.createDataFrame(rows, schema)


def test_any_order_of_deliveries_gives_the_same_tables(spark, scratch_dir, lines_of):
    rng = random.Random(5)
    first = dt.date(2009, 12, 1)  # parts end at 2010-01-08
    rows = [
        line(rng.choice("ABC"), str(first + dt.timedelta(days=rng.randrange(90))), rng.randrange(1, 9), 2**60 + rng.randrange(9), f"2021-01-0{rng.randrange(1, 4)}")
        for _ in range(400)
    ]
    prices, features = built_at_once(lines_of(rows))
    for i, order in enumerate(((1, 2, 3), (3, 1, 2))):
        tables = T.PriceTables(spark, f"{scratch_dir}/{i}")
        for day in order:
            tables.refresh(lines_of([r for r in rows if r[-1].day == day]))
        assert sorted(tables.prices().collect()) == sorted(prices.select(*tables.prices().columns).collect())
        assert same(tables.features(), features)
    assert len({part for name, part in V.newest(spark, tables.root).folders if name == "prices"}) > 3


def test_untouched_parts_keep_their_files(spark, scratch_dir, lines_of):
    tables = T.PriceTables(spark, scratch_dir)
    tables.refresh(lines_of([line("A", "1999-05-03", 1, 5, "2021-01-01"), line("A", "2020-05-04", 1, 5, "2021-01-01")]))
    before = V.newest(spark, scratch_dir).folders
    tables.refresh(lines_of([line("A", "2020-05-05", 2, 7, "2021-01-02")]))
    after = V.newest(spark, scratch_dir).folders
    assert len([k for k in before if before[k] == after[k] and k[0] in ("prices", "features")]) == 2
    assert len([k for k in before if before[k] != after[k]]) == 2


def test_a_run_that_stops_halfway_changes_nothing(spark, scratch_dir, lines_of, monkeypatch):
    tables = T.PriceTables(spark, scratch_dir)
    old, new = (lines_of([line("A", "2020-05-04", v, 5, at)]) for v, at in ((1, "2021-01-01"), (2, "2021-01-02")))
    tables.refresh(old)
    with monkeypatch.context() as stopped:
        stopped.setattr(V, "switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            tables.refresh(new)
    assert [r["Close"] for r in tables.prices().collect()] == [1.0]
    assert tables.refresh(new).count() == 1 and [r["Close"] for r in tables.prices().collect()] == [2.0]


def test_tables_without_lines(spark, scratch_dir, lines_of):
    tables = T.PriceTables(spark, scratch_dir)
    assert tables.refresh(lines_of([])).count() == tables.features().count() == tables.prices().count() == 0
    assert tables.refresh(lines_of([("stocks/A.csv", None, *["x"] * 6, dt.datetime(2021, 1, 1))])).count() == 0
    assert tables.quarantine().count() == 1 and tables.prices().count() == 0


def test_a_table_is_replaced_as_a_whole(spark, scratch_dir):
    for n in (5, 3):
        assert V.replace(spark.range(n), scratch_dir, "2021-01-01-prices").count() == n
    assert V.newest(spark, scratch_dir).number == 2


def test_a_merge_types_each_line_once(spark, lines_of, scratch_dir):
    typed_lines = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(symbol):
        typed_lines.add(1)
        return symbol

    lines = lines_of([line("A", f"2021-06-{day:02}", day, 100, "2021-07-01") for day in range(1, 11)])
    tables = T.PriceTables(spark, f"{scratch_dir}/tables")
    assert tables.merge(P.type_price_lines(lines).withColumn("Symbol", counted("Symbol"))).count() == 10
    assert typed_lines.value == 10
