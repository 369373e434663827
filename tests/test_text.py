"""Text parsing rules, checked on small hand-built rows including odd ones."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tickwise.functions import text as X


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_volume_text(spark):
    values = ["123", "123.0", "123.9", "3000000000", "1e3", "1.5e3", "1.2345e+06", "abc", "NaN", " ", "",
              None, " 42 ", "-7.9", "0..1", "9223372036854775807", "9223372036854775808", "1e400", "n/a", "#N/A", "-"]
    want = [123, 123, 123, 3000000000, 1000, 1500, 1234500, None, None, None, None,
            None, 42, -7, None, 9223372036854775807, None, None, None, None, None]
    assert _one_col(spark, values, X.parse_volume) == want


def test_volumes_with_exponents_are_cut_not_rounded(spark):
    rng = random.Random(2)
    values = ["1.239999999999999999999999e2", "0.99999999999999999999e0", "1239999999999999999999999e-22", "-1.9e0", "0e99999999999", "1e-99999999999", "1e99999999999"]
    values += [f"{rng.choice(['', '-', '+'])}{rng.randrange(10**rng.randrange(1, 9))}.{rng.randrange(10**9)}{rng.choice('eE')}{rng.randrange(-12, 14)}" for _ in range(300)]
    whole = lambda v: 0 if v[:2] == "0e" or v[1:3] == "e-" else int(decimal.Decimal(v))
    want = [None if v == "1e99999999999" else x if abs(x := whole(v)) < 2**63 else None for v in values]
    assert _one_col(spark, values, X.parse_volume) == want and want[:3] == [123, 0, 123]


def test_price_text(spark):
    values = ["43.499420166015625", "12", "-1.5", "+2.", ".5", "1e3", "NaN", "inf", "null", "n/a", "0..1",
              " 7.25\t", "1e400", None, ""]
    want = [43.499420166015625, 12.0, -1.5, 2.0, 0.5, 1000.0, None, None, None, None, None,
            7.25, None, None, None]
    assert _one_col(spark, values, X.parse_decimal) == want


def test_iso_dates(spark):
    values = ["2021-06-30", "03/15/2011", "2021-02-30", "2021-2-3", " 2021-06-30", None, "2020-02-29"]
    want = [dt.date(2021, 6, 30), None, None, None, None, None, dt.date(2020, 2, 29)]
    assert _one_col(spark, values, X.parse_iso_date) == want


def test_narrow_types(spark):
    floats = _one_col(spark, ["1.5", "NaN", "nan", "-Infinity", "inf", "abc", None, "1e3"], X.parse_float32)
    assert floats[0] == 1.5 and floats[1] != floats[1] and floats[2] != floats[2]
    assert floats[3] == float("-inf") and floats[4] == float("inf")
    assert floats[5] is None and floats[6] is None and floats[7] == 1000.0
    ints = _one_col(spark, ["123", "123.9", "1e3", "3000000000", "-5.5", " 8 ", "abc"], X.parse_int32_volume)
    assert ints == [123, 123, None, None, -5, 8, None]


def test_paths(spark):
    paths = ["stocks/AB CD.csv", "etfs/XYZ$A.csv", "etfs/BRK.B.csv", "stocks/C+D.csv", "stocks/X#.csv",
             "stocks/A.csv.csv", "stocks/readme.txt", "stocks/A.csv\n"]
    assert _one_col(spark, paths, X.symbol_from_path) == ["AB CD", "XYZ$A", "BRK.B", "C+D", "X#", "A.csv", "", ""]
    assert _one_col(spark, paths, X.folder_from_path) == ["stocks", "etfs", "etfs", "stocks", "stocks", "stocks", "stocks", "stocks"]


def test_query_parameters(spark):
    queries = [
        "vol_moving_avg=12000&adj_close_rolling_med=31.5",
        "adj_close_rolling_med=31.5&vol_moving_avg=12000",
        "vol_moving_avg=1&vol_moving_avg=2&adj_close_rolling_med=3",
        "Vol_Moving_Avg=1&adj_close_rolling_med=3",
        "vol_moving_avg&adj_close_rolling_med=",
        "vol_moving_avg=%2D5&adj_close_rolling_med=+7+",
        "vol_moving_avg=%EF%BC%91%EF%BC%92&adj_close_rolling_med=1",
        "vol_moving_avg=50%&adj_close_rolling_med=%C3",
        "vol%5Fmoving%5Favg=9&adj_close_rolling_med=a=b",
        "",
        None,
    ]
    vol = _one_col(spark, queries, lambda c: X.query_param(c, "vol_moving_avg"))
    med = _one_col(spark, queries, lambda c: X.query_param(c, "adj_close_rolling_med"))
    assert vol == ["12000", "12000", "1", None, "", "-5", "１２", "50%", "9", None, None]
    assert med == ["31.5", "31.5", "3", "3", "", " 7 ", "1", "�", "a=b", None, None]


def test_a_query_is_searched_once_for_a_parameter(spark):
    found = spark.createDataFrame([("b=1&a=%31+&a=2",), ("a",), (None,)], "query string").select(X.query_param("query", "a").alias("a"))
    assert [r["a"] for r in found.collect()] == ["1 ", "", None]
    assert found._jdf.queryExecution().analyzed().toString().count("filter(") == 1


def test_request_numbers(spark):
    values = ["12345", "-5124.312", " 7 ", "１２３", "1e5", ".5", "5.", "nan", "inf", "Infinity", "1,000", "12k",
              " ", "", "1e400", None, "+3"]
    want = [12345.0, -5124.312, 7.0, 123.0, 1e5, 0.5, 5.0, None, None, None, None, None,
            None, None, None, None, 3.0]
    assert _one_col(spark, values, X.parse_request_number) == want


def test_array_median(spark):
    from tickwise.functions.arrays import array_median

    rows = [([3.0, 1.0, 2.0],), ([4.0, 1.0, 3.0, 2.0],), ([],), ([None, 5.0],), (None,), ([2.0, 2.0],)]
    df = spark.createDataFrame(list(enumerate(r[0] for r in rows)), "i int, a array<double>")
    got = [r[0] for r in df.orderBy("i").select(array_median("a")).collect()]
    assert got == [2.0, 2.5, None, 5.0, None, 2.0]
