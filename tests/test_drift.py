"""Monthly feature drift against a plain computation."""

from __future__ import annotations

import datetime as dt
import math
import random

from tickwise.plans import drift


def _least(values: list[float], percent: int) -> float:
    return sorted(values)[max(0, math.ceil(percent * len(values) / 100) - 1)]


def _rows() -> list[tuple]:
    rng = random.Random(8)
    made = [(dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(150)), rng.gauss(0, 50), float(rng.randrange(5)), rng.randrange(10**6)) for _ in range(400)]
    return made + made[:40] * 3


SCHEMA = "Date date, vol_moving_avg double, adj_close_rolling_med double, Volume long"


def test_drift_matches_sorted_values(spark):
    rows, start, end = _rows(), dt.date(2020, 1, 20), dt.date(2020, 3, 10)
    got = {(r["month"], r["field"]): r for r in drift.monthly_drift(spark.createDataFrame(rows, SCHEMA), start, end).collect()}
    assert len(got) == 3 * len({r[0].replace(day=1) for r in rows})
    for (month, field), r in got.items():
        place = 1 + ["vol_moving_avg", "adj_close_rolling_med", "Volume"].index(field)
        values = [float(x[place]) for x in rows if x[0].replace(day=1) == month]
        trained = [float(x[place]) for x in rows if start <= x[0] <= end]
        low, high = _least(trained, 10), _least(trained, 90)
        assert (r["rows"], r["q10"], r["q50"], r["q90"]) == (len(values), *[_least(values, p) for p in (10, 50, 90)])
        assert (r["train_q10"], r["train_q50"], r["train_q90"]) == (low, _least(trained, 50), high)
        assert math.isclose(r["outside_share"], sum(not low <= v <= high for v in values) / len(values))


def test_no_training_rows(spark):
    for start in (None, dt.date(1990, 1, 1)):
        got = drift.monthly_drift(spark.createDataFrame(_rows(), SCHEMA), start, start).collect()
        assert got and all(r["q50"] is not None and r["train_q10"] is None and r["outside_share"] is None for r in got)
