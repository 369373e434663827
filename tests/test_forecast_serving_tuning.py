"""Next-day forecasts, the daily serving report and the choice of the forest's depth, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tickwise.plans import forecast, models, serving, tuning
from tickwise.plans import requests as Q
from tickwise.plans.ingest import ingest_price_files

DAY = dt.date(2020, 3, 2)


def elastic_net(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """The minimiser by coordinate descent on standardised columns."""
    z, zy = (x - x.mean(0)) / x.std(0), (y - y.mean()) / y.std()
    pull, b = 0.3 / y.std(), np.zeros(x.shape[1])
    for _ in range(5000):
        for j in range(len(b)):
            c = z[:, j] @ (zy - z @ b + z[:, j] * b[j]) / len(y)
            b[j] = np.sign(c) * max(abs(c) - 0.8 * pull, 0) / (1 + 0.2 * pull)
    weights = b * y.std() / x.std(0)
    return weights, y.mean() - weights @ x.mean(0)


def test_forecasts_match_a_plain_computation(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(s, DAY + dt.timedelta(days=i * (1 + j)), rng.randrange(1, 200), rng.uniform(1, 9), rng.uniform(1, 50)) for j, s in enumerate("AB") for i in range(60)]
    rows.append(("ONE", DAY, 70, 5.0, 20.0))
    table = spark.createDataFrame(rows, "Symbol string, Date date, Volume long, vol_moving_avg double, adj_close_rolling_med double")
    days = forecast.with_next_day(table.repartition(5))
    got = {r["Symbol"]: r for r in forecast.next_day_forecasts(days, scratch_dir).collect()}
    pairs = [(a, b[2]) for a, b in zip(rows, rows[1:]) if a[0] == b[0]]
    weights, base = elastic_net(np.array([a[3:] for a, _ in pairs]), np.array([float(v) for _, v in pairs]))
    for symbol in ("A", "B", "ONE"):
        last = max(r for r in rows if r[0] == symbol)
        assert got[symbol]["Date"] == last[1]
        assert got[symbol]["forecast"] == pytest.approx(base + weights @ np.array(last[3:]), abs=0.06)

    report = {r["forecast"]: r for r in forecast.later_days_report(days).collect()}
    late = [(a, v) for (a, v), b in zip(pairs, [b for a, b in zip(rows, rows[1:]) if a[0] == b[0]]) if b[1] >= report["model"]["from_day"]]
    assert report["model"]["rows"] == len(late) < len(pairs)
    assert report["moving average"]["mae"] == pytest.approx(np.mean([abs(a[3] - v) for a, v in late]))


def test_forecast_without_followed_days(spark):
    table = spark.createDataFrame([("A", DAY, 7, 1.0, 2.0)], "Symbol string, Date date, Volume long, vol_moving_avg double, adj_close_rolling_med double")
    assert [r["forecast"] for r in forecast.next_day_forecasts(forecast.with_next_day(table)).collect()] == [None]


def test_daily_report(spark):
    at = lambda day, hour: dt.datetime(2023, 1, day, hour)
    asked = lambda v, m: f"vol_moving_avg={v}&adj_close_rolling_med={m}"
    rows = [
        (1, at(1, 0), asked(5, 5)), (1, at(1, 0), asked(5, 5)), (2, at(1, 23), asked(11, 5)), (3, at(1, 5), asked(5, 0.5)), (4, at(1, 5), asked("", 5)),
        (5, at(2, 0), asked("abc", 5)), (6, at(2, 1), asked("1e300", 5)), (7, at(2, 2), None), (8, at(2, 3), asked(1, 10)),
    ]
    log = spark.createDataFrame(rows, "request_id long, received_at timestamp, query string")
    trained = spark.createDataFrame([(DAY, 1.0, 1.0), (DAY, 10.0, 10.0), (dt.date(2022, 1, 1), 99.0, 99.0)], "Date date, vol_moving_avg double, adj_close_rolling_med double")
    ranges = serving.trained_ranges(trained, DAY, DAY)
    model = Q.LinearVolumeModel(1, "m", (1.0, 1.0), 0.0)
    got = sorted(tuple(r)[1:] for r in serving.daily_report(log, model, ranges).collect())
    assert ranges == (1.0, 10.0, 1.0, 10.0) and got == [(4, 1, 1, 1, 1, 0), (4, 3, 1, 0, 0, 2)]
    assert serving.trained_ranges(trained, None, None) is None
    assert {r["beyond_training"] for r in serving.daily_report(log, model, None).collect()} == {None}


def test_folds_are_predicted_by_forests_that_have_not_seen_them(spark):
    # Equal features, so a forest predicts the mean of the volumes it has seen: 150, 100 and 50.
    rows = [(dt.date(1970, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 100 * (i % 3)) for i in range(-150, 150)]
    schema = "Date date, vol_moving_avg double, adj_close_rolling_med double, Volume long"
    table = tuning.with_folds(spark.createDataFrame(rows, schema))
    report = sorted(tuning.depth_errors(table, (4, 2)).collect())
    assert [(r["max_depth"], r["rows"], r["chosen"]) for r in report] == [(2, 300, True), (4, 300, False)]
    assert report[0]["rmse"] == pytest.approx(np.sqrt((150**2 + 0 + 150**2) / 3), rel=0.02)
    one_fold = tuning.with_folds(spark.createDataFrame([r for r in rows if r[-1] == 0], schema))
    assert [(r["rmse"], r["chosen"]) for r in sorted(tuning.depth_errors(one_fold, (4, 2)).collect())] == [(None, True), (None, False)]


def test_a_forests_rows_fill_all_their_partitions(spark):
    rows = spark.range(45_000).selectExpr("id / 7 as a", "id % 5 as b")
    sizes = [r["count"] for r in models.placed_by_content(rows).selectExpr("spark_partition_id() as p").groupBy("p").count().collect()]
    assert len(sizes) == models.forest_partitions(45_000) == 5 and max(sizes) < 1.1 * min(sizes)
    assert [models.forest_partitions(n) for n in (0, 9, 10**5, 10**9)] == [1, 1, 8, 1000]


def test_a_rerun_takes_the_place_of_the_days_snapshot(spark, data_root):
    first, second = (ingest_price_files(spark, f"{data_root}/odd") for _ in range(2))
    assert first.count() == second.count() and not set(first.inputFiles()) & set(second.inputFiles())
