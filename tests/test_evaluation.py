"""Time-based evaluation and the registry ranking."""

from __future__ import annotations

import datetime as dt

import pytest
from tickwise.plans import evaluation as E
from tickwise.plans.training import training_rows


def test_time_split_covers_all_rows_once(spark):
    # made-up rows over 100 consecutive days
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i), float(i % 5), float(3 * i + 2)) for i in range(100)]
    df = spark.createDataFrame(rows, "Date date, vol_moving_avg double, adj_close_rolling_med double, Volume double")
    cutoff = E.date_cutoff(df)
    assert cutoff == dt.date(2020, 1, 1) + dt.timedelta(days=80)
    out = {(r["model"], r["row_set"]): r["rows"] for r in E.time_split_metrics(df, cutoff).collect()}
    assert out[("linear", "before_cutoff")] + out[("linear", "after_cutoff")] == 100
    assert out[("forest", "before_cutoff")] == out[("linear", "before_cutoff")] == 80
