"""Price versions, unusual days, models by symbol and promotion, on hand-built rows against plain loops."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from tickwise.plans import price_history, promotion, symbol_models, unusual_volume
from tickwise.plans.requests import LinearVolumeModel
from tickwise.sources import versions as V
from tests.test_forecast_serving_tuning import elastic_net

DAY = dt.date(2020, 3, 2)
MODEL_ROW = "Symbol string, Date date, Volume long, vol_moving_avg double, adj_close_rolling_med double"
LINE = "source_path string, date string, open string, high string, low string, close string, adj_close string, volume string, file_mtime timestamp"


def price_lines(rng: random.Random) -> list[tuple]:
    """Made-up lines: few values, so that deliveries repeat, correct and restore earlier ones; some can't be read."""
    at = lambda i: dt.datetime(2021, 1, 1 + i)
    paths = ["etfs/A.csv", "stocks/A.csv", "stocks/B.csv"]
    days = [str(DAY), str(DAY + dt.timedelta(days=1)), "2031-05-05"]
    return [
        (rng.choice(paths), rng.choice(days), "1", "1", "1", "1", "1", rng.choice(["5", "6", "n/a"]), at(rng.randrange(8)))
        for _ in range(150)
    ]


def test_versions_give_the_prices_of_every_past_moment(spark, scratch_dir):
    lines = price_lines(random.Random(4))
    table = lambda rows: spark.createDataFrame(rows, LINE)
    whole, stepwise = (price_history.PriceHistory(spark, f"{scratch_dir}/{name}") for name in ("whole", "stepwise"))
    whole.take_in(table(lines))
    for late in (1, 0):  # the newer half arrives first, and again at the end
        stepwise.take_in(table([r for r in lines if (r[-1].day % 2) == late]))
    stepwise.take_in(table(lines))
    found = whole.versions().collect()
    assert sorted(found, key=str) == sorted(stepwise.versions().collect(), key=str)
    for i in range(9):
        moment = dt.datetime(2021, 1, 1 + i)
        want = {}
        for path, day, *_, volume, at in sorted(lines, key=lambda r: (r[-1], r[-2])):
            if volume != "n/a" and at <= moment:
                want[path.split("/")[1][0], dt.date.fromisoformat(day)] = int(volume)
        assert {(r["Symbol"], r["Date"]): r["Volume"] for r in whole.as_of(moment).collect()} == want
    current = [(r["Symbol"], r["Date"]) for r in found if r["valid_to"] is None]
    assert len(current) == len(set(current)) == len({(r["Symbol"], r["Date"]) for r in found})


def test_unusual_days_match_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(s, DAY + dt.timedelta(days=i), rng.choice([0, 10, 20, 300])) for s in "ABCDE" for i in range(0, 420) if rng.random() < 0.4]
    rows += [("ONE", DAY, 7), ("NONE", DAY, None)]
    ratios, usual = {}, {}
    for s, d, v in rows:
        before = [w for t, e, w in rows if t == s and 1 <= (d - e).days <= 29]
        if before and statistics.median(before) > 0:
            usual[s, d] = statistics.median(before)
            ratios[s, d] = v / usual[s, d]
    want = {}
    for (s, d), ratio in ratios.items():
        market = statistics.median(x for (_, e), x in ratios.items() if e == d)
        if market > 0 and ratio / market >= 2.9:
            want[s, d] = (usual[s, d], market, ratio / market)
    got = unusual_volume.busy_days(spark.createDataFrame(rows, "Symbol string, Date date, Volume long"), 2.9).collect()
    assert len(got) == len(want) > 20
    for r in got:
        assert (r["usual_volume"], r["market_ratio"], r["excess"]) == pytest.approx(want[r["Symbol"], r["Date"]])


def feature_rows(rng: random.Random, symbol: str, days: int, slope: float, base: float = 100) -> list[tuple]:
    rows = []
    for i in range(days):
        a, m = rng.uniform(1, 90), rng.uniform(1, 50)
        rows.append((symbol, DAY + dt.timedelta(days=i), int(base + slope * a - m + rng.uniform(0, 9)), a, m))
    return rows


def test_models_by_symbol_match_a_plain_fit(spark, scratch_dir):
    rng = random.Random(6)
    rows = feature_rows(rng, "UP", 200, 3) + feature_rows(rng, "DOWN", 150, -1) + feature_rows(rng, "NEW", 20, 1)
    rows += [("FLAT", DAY + dt.timedelta(days=i), 50, float(i), 2.0) for i in range(120)]
    rows += [("TWO", DAY, 5, 1.0, 2.0), ("TWO", DAY + dt.timedelta(days=200), 9, 1.0, 2.0)]
    shared = LinearVolumeModel(1, "m", (1.0, 0.5), 2.0)
    got = {r["Symbol"]: r for r in symbol_models.compared(spark.createDataFrame(rows, MODEL_ROW), shared, 90, f"{scratch_dir}/models").collect()}
    assert spark.read.parquet(f"{scratch_dir}/models").count() == 4
    for symbol, r in got.items():
        own = [x for x in rows if x[0] == symbol]
        last = max(x[1] for x in own)
        test, train = ([x for x in own if ((last - x[1]).days < 90) == side] for side in (True, False))
        assert (r["train_rows"], r["test_rows"]) == (len(train), len(test))
        x, y = np.array([t[3:] for t in test]), np.array([t[2] for t in test], float)
        assert r["shared_rmse"] == pytest.approx(np.sqrt(np.mean((y - x @ [1.0, 0.5] - 2) ** 2)))
        if symbol in ("UP", "DOWN"):
            weights, base = elastic_net(np.array([t[3:] for t in train]), np.array([t[2] for t in train], float))
            assert r["own_rmse"] == pytest.approx(np.sqrt(np.mean((y - x @ weights - base) ** 2)), rel=1e-6)
    assert got["NEW"]["own_rmse"] is None and got["FLAT"]["own_rmse"] == 0 and got["TWO"]["own_rmse"] == 4


def test_only_a_better_model_is_promoted(spark, scratch_dir):
    rows = feature_rows(random.Random(7), "A", 100, 3)
    model = lambda number, weights, base: (number, "old", "linear_regression", dt.datetime(2020, 1, number), ["a", "b"], weights, base, 0.3, 0.8, 10)
    bad, good = model(1, [0.0, 0.0], 0.0), model(2, [3.0, -1.0], 104.5)
    for old, better in ((bad, True), (good, False)):
        root = f"{scratch_dir}/{old[0]}"
        V.replace(spark.createDataFrame([old], promotion.REGISTRY_SCHEMA), root, "registry")
        report = promotion.retrain(spark.createDataFrame(rows, MODEL_ROW), root).first()
        assert (report["old_model_id"], report["train_rows"], report["test_rows"], report["promoted"]) == (old[0], 70, 30, better)
        assert (report["trained_from"], report["trained_through"]) == (rows[0][1], rows[69][1])
        weights, base = elastic_net(np.array([r[3:] for r in rows[:70]]), np.array([r[2] for r in rows[:70]], float))
        errors = [r[2] - base - weights @ r[3:] for r in rows[70:]]
        assert report["new_rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-3)
        stored = {r["model_id"]: r for r in promotion.stored_registry(spark, root).collect()}
        assert len(stored) == 1 + better and (not better or stored[2]["coefficients"] == pytest.approx(weights, rel=1e-3))


def test_promotion_without_rows_to_train_on(spark, scratch_dir):
    old = (4, "old", "linear_regression", dt.datetime(2020, 1, 1), ["a", "b"], [1.0, 0.0], 0.0, 0.3, 0.8, 10)
    V.replace(spark.createDataFrame([old], promotion.REGISTRY_SCHEMA), scratch_dir, "registry")
    one = spark.createDataFrame([("A", DAY, 7, 4.0, 2.0)], MODEL_ROW)
    assert tuple(promotion.retrain(one, scratch_dir).first()) == (4, 0, 1, None, None, 3.0, None, False)
    assert tuple(promotion.retrain(one.limit(0), scratch_dir).first()) == (4, 0, 0, None, None, None, None, False)
