"""Prediction requests: validation, scoring, JSON bodies and model selection."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickwise.plans import requests as Q

# A made-up registry model: volume = -5 + 2 * avg + 10 * median.
MODEL = Q.LinearVolumeModel(model_id=1, model_name="test-model", coefficients=(2.0, 10.0), intercept=-5.0)

PAIRS = [
    ("12345", "25"),
    ("-10000", "1"),
    ("323412", None),
    ("abc", "25"),
    ("", "25"),
    ("0", "0"),
    ("nan", "25"),
    ("inf", "25"),
    ("1,000", "1"),
    ("12k", "1"),
    (" ", "1"),
    ("１２", "1"),
    ("1e308", "1e308"),
]

EXPECTED = [
    (0, 200, 24935, None),
    (1, 200, -19995, None),
    (2, 400, None, Q.MISSING_VALUES),
    (3, 400, None, Q.NOT_FINITE),
    (4, 400, None, Q.MISSING_VALUES),
    (5, 200, -5, None),
    (6, 400, None, Q.NOT_FINITE),
    (7, 400, None, Q.NOT_FINITE),
    (8, 400, None, Q.NOT_FINITE),
    (9, 400, None, Q.NOT_FINITE),
    (10, 400, None, Q.NOT_FINITE),
    (11, 200, 29, None),
    (12, 400, None, Q.OUT_OF_RANGE),
]


def test_literal_requests(spark):
    got = sorted(tuple(r) for r in Q.score_literal(Q.literal_requests(spark, PAIRS), MODEL).collect())
    assert got == EXPECTED


def test_request_log_rules(spark):
    # made-up log lines; id 3 is logged twice
    log = [
        (1, "vol_moving_avg=12345&adj_close_rolling_med=25"),
        (2, "adj_close_rolling_med=25&vol_moving_avg=12345&src=dash"),
        (3, "vol_moving_avg=1&vol_moving_avg=2&adj_close_rolling_med=3"),
        (3, "vol_moving_avg=1&vol_moving_avg=2&adj_close_rolling_med=3"),
        (4, "VOL_MOVING_AVG=1&adj_close_rolling_med=3"),
        (5, ""),
        (6, None),
        (7, "vol_moving_avg=%2D10000&adj_close_rolling_med=1"),
        (8, "vol_moving_avg=%EF%BC%91%EF%BC%92&adj_close_rolling_med=+1+"),
    ]
    df = spark.createDataFrame(log, "request_id bigint, query string")
    answers = {r["request_id"]: (r["status"], r["volume"], r["error"]) for r in Q.score_with_linear(df, MODEL).collect()}
    assert answers == {
        1: (200, 24935, None),
        2: (200, 24935, None),
        3: (200, 27, None),
        4: (400, None, Q.MISSING_VALUES),
        5: (400, None, Q.MISSING_VALUES),
        6: (400, None, Q.MISSING_VALUES),
        7: (200, -19995, None),
        8: (200, 29, None),
    }
    bodies = {r["request_id"]: r["body"] for r in Q.response_bodies(Q.score_with_linear(df, MODEL)).collect()}
    assert bodies[1] == '{"volume":24935}' and bodies[7] == '{"volume":-19995}'
    assert json.loads(bodies[4]) == {"error": Q.MISSING_VALUES} and " " not in bodies[1]


def test_select_model(spark):
    t = dt.datetime
    reg = spark.createDataFrame(
        [
            (1, "a", t(2022, 1, 1), [1.0, 2.0], 0.0),
            (2, "b", t(2022, 3, 1), [1.0, 2.0], 0.0),
            (3, "c", t(2022, 3, 1), [1.0, 2.0], 0.0),  # same time as b: the greater id wins
        ],
        "model_id bigint, model_name string, created_at timestamp, coefficients array<double>, intercept double",
    )
    assert Q.select_model(reg).first()["model_id"] == 3
    assert Q.select_model(reg, 1).first()["model_id"] == 1
    assert Q.select_model(reg, 99).first()["model_id"] == 3
    assert Q.load_registry_model(reg, 2).model_name == "b"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_log_job(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    answers = Q.score_request_log(spark, tables_dir)
    ids = spark.read.parquet(f"{tables_dir}/predict_requests.parquet").select("request_id").distinct().count()
    assert answers.count() == ids == answers.select("request_id").distinct().count()
    assert answers.where("(status = 200) != (volume IS NOT NULL)").count() == 0
    assert answers.where("(status = 400) != (error IS NOT NULL)").count() == 0
    probe = answers.join(
        spark.read.parquet(f"{tables_dir}/predict_requests.parquet").where(
            "query = 'vol_moving_avg=250000&adj_close_rolling_med=40'"
        ),
        "request_id",
    )
    assert probe.select("status", "volume").distinct().count() == 1


def test_forest_answers_stay_in_label_range(spark, data_root):
    from pyspark.sql import functions as F

    from tickwise.plans import models as M
    from tickwise.plans.training import training_rows

    tables_dir = f"{data_root}/sf0.01"
    rows = training_rows(spark, tables_dir)
    forest = M.fit_forest(rows, trees=10, max_depth=4)
    log = Q.request_log(spark, tables_dir)
    answers = Q.score_with_pipeline(log, forest)
    lo, hi = rows.agg(F.min("Volume"), F.max("Volume")).first()
    assert answers.where((F.col("volume") < lo) | (F.col("volume") > hi)).count() == 0
    assert answers.where("status = 400 AND volume IS NOT NULL").count() == 0
    linear = Q.score_with_linear(log, Q.registry_model(spark, tables_dir))
    assert answers.select("request_id", "status").exceptAll(linear.select("request_id", "status")).count() == 0
