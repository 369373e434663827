"""Rolling 30-calendar-day features: hand-written edge cases and a brute-force check."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from tickwise.operators import rolling as R

D = dt.date

# (Symbol, Date, Adj_Close, Volume, expected average, expected median)
EDGE_CASES = [
    ("A", D(2020, 1, 1), 10.0, 100, 100.0, 10.0),  # no warm-up period
    ("A", D(2020, 1, 2), 20.0, 200, 150.0, 15.0),  # an even count interpolates
    ("A", D(2020, 1, 30), 60.0, 600, 300.0, 20.0),  # 29 days back is inside
    ("A", D(2020, 1, 31), 40.0, 400, 400.0, 40.0),  # 30 days back is outside
    ("A", D(2020, 2, 3), None, None, 500.0, 50.0),  # nulls are skipped
    ("A", D(2020, 6, 1), None, None, None, None),  # no values in the frame
    ("B", D(2020, 1, 2), 1.0, 10, 20.0, 2.0),  # symbols are separate
    ("B", D(2020, 1, 2), 3.0, 30, 20.0, 2.0),  # rows of one date share a frame
    ("C", D(2019, 10, 7), 2.0, 10, 10.0, 2.0),  # before a clock change
    ("C", D(2019, 11, 5), 4.0, 30, 20.0, 3.0),  # same in every time zone
    ("C", None, 8.0, 80, 80.0, 8.0),  # a null date sees only other null dates
]

SCHEMA = "Symbol string, Date date, Adj_Close double, Volume bigint"


def _frame(spark, rows):
    return spark.createDataFrame([r[:4] for r in rows], SCHEMA)


def _key(r):
    return (r[0], r[1] or D(1, 1, 1), -1 if r[2] is None else r[2], r[3] or -1)


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
@pytest.mark.parametrize("unique_key", [False, True])
def test_edge_cases(spark, tz, unique_key):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = EDGE_CASES if not unique_key else [r for r in EDGE_CASES if r[0] != "B"]
        got = R.add_rolling_features(_frame(spark, rows), unique_key=unique_key).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((tuple(r) for r in got), key=_key)
    want = sorted(rows, key=_key)
    assert [g[4:] for g in got] == [w[4:] for w in want]


def _brute_force(rows, days=30):
    out = []
    for s, d, p, v in rows:
        if d is None:
            frame = [r for r in rows if r[0] == s and r[1] is None]
        else:
            frame = [r for r in rows if r[0] == s and r[1] is not None and 0 <= (d - r[1]).days <= days - 1]
        vols = [r[3] for r in frame if r[3] is not None]
        prices = sorted(r[2] for r in frame if r[2] is not None)
        avg = sum(vols) / len(vols) if vols else None
        med = statistics.median(prices) if prices else None
        out.append((s, d, p, v, avg, med, prices))
    return out


def _random_panel(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        s = rnd.choice(["X", "Y", "Z"])
        d = None if rnd.random() < 0.03 else D(2019, 12, 1) + dt.timedelta(days=rnd.randint(0, 800))
        p = None if rnd.random() < 0.1 else float(rnd.randint(1, 40))
        v = None if rnd.random() < 0.1 else rnd.randint(0, 1000)
        rows.append((s, d, p, v))
        if rnd.random() < 0.1:  # repeated line
            rows.append((s, d, p, v))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("bucket_days", [R.BUCKET_DAYS, 40])
def test_matches_brute_force(spark, seed, bucket_days):
    rows = _random_panel(seed)
    want = sorted(_brute_force(rows), key=_key)
    df = _frame(spark, rows)
    got = sorted((tuple(r) for r in R.add_rolling_features(df, bucket_days=bucket_days).collect()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert (g[4] is None) == (w[4] is None) and (g[4] is None or abs(g[4] - w[4]) < 1e-9)
        assert (g[5] is None) == (w[5] is None) and (g[5] is None or abs(g[5] - w[5]) < 1e-9)
    lists = sorted((tuple(r) for r in R.add_rolling_price_list(df.drop("Volume"), bucket_days=bucket_days).collect()),
                   key=lambda r: (r[0], r[1] or D(1, 1, 1), -1 if r[2] is None else r[2]))
    expect = sorted({(w[0], w[1], w[2]): w for w in want}.values(), key=lambda r: (r[0], r[1] or D(1, 1, 1), -1 if r[2] is None else r[2]))
    got_lists = {(r[0], r[1], r[2]): (r[3], r[4]) for r in lists}
    for w in expect:
        lst, med = got_lists[(w[0], w[1], w[2])]
        assert lst == w[6]
        assert (med is None) == (w[5] is None) and (med is None or abs(med - w[5]) < 1e-9)


def test_median_approx_is_a_middle_value(spark):
    rows = _random_panel(3)
    want = {(w[0], w[1], w[2]): w[6] for w in _brute_force(rows)}
    got = R.add_rolling_median_approx(_frame(spark, rows).drop("Volume")).collect()
    for s, d, p, approx in got:
        values = want[(s, d, p)]
        if not values:
            assert approx is None
            continue
        n = len(values)
        ranks = [i + 1 for i, x in enumerate(values) if x == approx]
        target = -(-n // 2)
        assert any(abs(k - target) <= -(-n // 100) for k in ranks)


def test_median_approx_of_many_undated_rows(spark):
    df = spark.range(5000).selectExpr("'A' AS Symbol", "CAST(NULL AS DATE) AS Date", "CAST(id AS DOUBLE) AS Adj_Close")
    got = R.add_rolling_median_approx(df).groupBy("adj_close_median_approx").count().collect()
    assert [tuple(r) for r in got] == [(2499.0, 5000)]


def test_trailing_rows_average(spark):
    day = [D(2020, 1, 1) + dt.timedelta(days=3 * i) for i in range(40)]  # gaps do not matter
    rows = [("A", day[i], float(i), None if i == 5 else i * 10) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["Date"]: r["vol_avg_30_rows"] for r in R.add_trailing_rows_average(df).collect()}
    for i in range(40):
        window = [j * 10 for j in range(max(0, i - 29), i + 1) if j != 5]
        assert got[day[i]] == pytest.approx(sum(window) / len(window))


def test_window_plan_has_no_python_and_prunes_columns(spark, data_root, capsys):
    from tickwise.plans.features import features_frame

    features_frame(spark, f"{data_root}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    price_scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "source_path" in line]
    assert price_scan and all("file_mtime" not in line for line in price_scan)


def test_features_do_not_depend_on_partitioning(spark):
    rows = _random_panel(5)
    results = []
    for parts in ["3", "17"]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            df = _frame(spark, rows).repartition(int(parts))
            results.append(sorted((tuple(r) for r in R.add_rolling_features(df).collect()), key=_key))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_backfill_range_is_pushed_to_the_scan(spark, data_root, capsys):
    from tickwise.plans.features import features_for_dates

    features_for_dates(spark, f"{data_root}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters") and "date" in line]
    assert pushed and any("GreaterThanOrEqual(date,2019-12-03)" in line for line in pushed)
