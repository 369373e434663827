"""Rare texts and numbers, and a forest that doesn't depend on how its rows are laid out."""

import time

from pyspark.sql import functions as F
from tickwise.functions.text import parse_decimal, parse_iso_date, parse_volume
from tickwise.plans import models
from tickwise.plans.requests import truncated_volume


def test_volumes_are_cut_toward_zero(spark):
    cases = {
        "123.9999999999999999999999": 123, "-7.99": -7, ".5": 0, "+.5": 0, "1e-20000000": 0, "1e20000000": None, "1.2345e+06": 1234500,
        "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "12\n": 12, "1 2": None, " 7 ": 7,
    }
    start = time.time()
    got = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_volume("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in got} == cases
    assert time.time() - start < 10


def test_dates_and_prices_with_white_space(spark):
    row = spark.createDataFrame([("2020-01-02\n", " 7.5")], "d string, p string").select(parse_iso_date("d"), parse_decimal("p")).first()
    assert tuple(row) == (None, 7.5)


def test_predictions_outside_64_bits_have_no_volume(spark):
    rows = spark.createDataFrame([(2.0**63,), (-(2.0**63),), (float("nan"),), (1.9,)], "p double").select(truncated_volume(F.col("p")))
    assert [r[0] for r in rows.collect()] == [None, -(2**63), None, 1]


def test_forest_is_independent_of_partitioning(spark):
    rows = spark.range(25_000).select(
        (F.col("id") % 500).cast("double").alias(models.FEATURE_NAMES[0]), (F.col("id") % 37).cast("double").alias(models.FEATURE_NAMES[1]), (F.col("id") % 700).alias(models.LABEL)
    )
    scores = [
        models.score(models.fit_forest(rows.repartition(n), trees=5), rows).orderBy(*rows.columns).select("prediction").collect() for n in (5, 9)
    ]
    assert max(abs(a[0] - b[0]) for a, b in zip(*scores, strict=True)) < 1e-6
