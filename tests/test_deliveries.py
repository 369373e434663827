"""Merging deliveries, corrections and repeated keys over hand-built typed lines."""

from __future__ import annotations

import datetime as dt

from tickwise.operators import deliveries as D

T0 = dt.datetime(2021, 7, 1, 4, 0)
T1 = dt.datetime(2021, 7, 5, 9, 0)
DAY = dt.date(2020, 3, 2)

SCHEMA = (
    "source_path string, Symbol string, Date date, Open double, High double, Low double, Close double, "
    "Adj_Close double, Volume bigint, file_mtime timestamp"
)


def _line(path, sym, day, close, vol, t):
    return (path, sym, day, 1.0, 2.0, 0.5, close, close, vol, t)


LINES = [
    _line("etfs/A.csv", "A", DAY, 10.0, 100, T0),
    _line("etfs/A.csv", "A", DAY, 10.0, 100, T0),  # repeated line
    _line("etfs/A.csv", "A", DAY, 11.0, 110, T1),  # later correction
    _line("stocks/A.csv", "A", DAY, 10.0, 100, T0),  # same line in the other folder
    _line("etfs/B.csv", "B", DAY, 5.0, None, T0),
    _line("etfs/B.csv", "B", DAY, 5.0, None, T1),  # delivered again, unchanged (null volume)
    _line("etfs/C.csv", "C", DAY, 7.0, 70, T0),
    _line("etfs/C.csv", "C", None, 7.0, 70, T0),  # no date: left out
    _line("etfs/E.csv", "E", DAY, 1.0, 5, T1),  # tie at the latest delivery
    _line("etfs/E.csv", "E", DAY, 2.0, 6, T1),
]


def test_merge_keeps_latest_delivery(spark):
    typed = spark.createDataFrame(LINES, SCHEMA)
    merged = {(r["Symbol"], r["Date"]): r for r in D.merge_deliveries(typed).collect()}
    assert set(merged) == {("A", DAY), ("B", DAY), ("C", DAY), ("E", DAY)}
    assert merged[("A", DAY)]["Close"] == 11.0 and merged[("A", DAY)]["delivered_at"] == T1
    assert merged[("B", DAY)]["Volume"] is None
    # a tie resolves to one whole tied line, never a mix of two
    e = merged[("E", DAY)]
    assert (e["Close"], e["Volume"]) in {(1.0, 5), (2.0, 6)}


def test_upsert_is_idempotent_and_order_free(spark):
    typed = spark.createDataFrame(LINES, SCHEMA)
    first, second = typed.where("file_mtime = timestamp'2021-07-01 04:00:00'"), typed.where("file_mtime > timestamp'2021-07-01 04:00:00'")
    ab = D.upsert(D.merge_deliveries(first), second)
    ba = D.upsert(D.merge_deliveries(second), first)
    again = D.upsert(ab, typed)
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(ab) == rows(ba) == rows(again) == rows(D.merge_deliveries(typed))


def test_corrections(spark):
    typed = spark.createDataFrame(LINES, SCHEMA)
    got = {r["Symbol"]: r for r in D.corrections(typed).collect()}
    assert set(got) == {"A"}  # B was delivered twice unchanged, E only once
    a = got["A"]
    assert (a["first_delivered"], a["last_delivered"]) == (T0, T1)
    assert (a["old_close"], a["new_close"], a["old_volume"], a["new_volume"]) == (10.0, 11.0, 100, 110)


def test_duplicate_keys(spark):
    typed = spark.createDataFrame(LINES, SCHEMA)
    got = {r["Symbol"]: (r["rows"], r["files"], r["versions"]) for r in D.duplicate_keys(typed).collect()}
    assert got == {"A": (4, 2, 2), "B": (2, 1, 1), "E": (2, 1, 2)}


def test_merged_job_rows_come_from_latest_delivery(spark, data_root):
    from pyspark.sql import functions as F

    from tickwise.plans.features import merged_prices
    from tickwise.plans.quality import typed_lines

    tables_dir = f"{data_root}/odd"
    merged = merged_prices(spark, tables_dir)
    lines = typed_lines(spark, tables_dir).where(F.col("Date").isNotNull())
    cols = ["Symbol", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"]
    # every merged row equals one line of its key delivered at the latest time
    matched = merged.join(
        lines.withColumnRenamed("file_mtime", "delivered_at"), on=[*cols, "delivered_at"], how="left_semi"
    )
    null_safe = merged.alias("m").join(
        lines.alias("l"),
        [F.col(f"m.{c}").eqNullSafe(F.col(f"l.{c}")) for c in cols] + [F.col("m.delivered_at") == F.col("l.file_mtime")],
        "left_semi",
    )
    assert null_safe.count() == merged.count() >= matched.count()
    latest = lines.groupBy("Symbol", "Date").agg(F.max("file_mtime").alias("delivered_at"))
    assert merged.select("Symbol", "Date", "delivered_at").exceptAll(latest).count() == 0
    assert merged.count() == latest.count()


def test_quarantine_of_clean_lines_is_empty(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tickwise.plans import quality

    # made-up clean price lines only
    rows = [("etfs/A.csv", "2020-01-02", "1", "2", "0.5", "1.5", "1.5", "100", T0)]
    schema = "source_path string, date string, open string, high string, low string, close string, adj_close string, volume string, file_mtime timestamp"
    df = spark.createDataFrame(rows, schema)
    df.write.parquet(f"{scratch_dir}/price_rows.parquet")
    assert quality.validate_price_rows(spark, scratch_dir).count() == 0
    bad = spark.createDataFrame([("etfs/A.csv", "01/02/2020", "x", "2", None, "1.5", "1e999", "1.5e3", T0)], schema)
    bad.write.parquet(f"{scratch_dir}/b/price_rows.parquet")
    got = quality.validate_price_rows(spark, f"{scratch_dir}/b").select(F.col("bad_fields")).first()[0]
    assert got == ["date", "open", "low", "adj_close"]
