"""Volume models: the elastic net against an independent solution, forest laws, save and reload."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duckdb_rows
from tickwise.plans import models as M
from tickwise.plans import reference_sql as R
from tickwise.plans import training as TR


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return TR.training_rows(spark, f"{data_root}/sf0.01").cache()


def test_elastic_net_matches_coordinate_descent(spark, data_root, rows):
    got = TR.fit_elastic_net(spark, f"{data_root}/sf0.01").first()
    _, [(c1, c2, b)] = duckdb_rows(f"{data_root}/sf0.01", R.ELASTIC_NET_SQL)
    sd = rows.agg(F.stddev_pop("Volume"), F.stddev_pop("vol_moving_avg"), F.stddev_pop("adj_close_rolling_med")).first()
    for mine, ref, s_j in [(got["coef_avg"], c1, sd[1]), (got["coef_median"], c2, sd[2])]:
        if ref == 0:
            assert abs(mine) <= 1e-6 * sd[0] / s_j
        else:
            assert mine == pytest.approx(ref, rel=1e-3)
    assert got["intercept"] == pytest.approx(b, rel=1e-3, abs=1e-3 * sd[0])


def test_planted_coefficients(spark):
    # made-up points exactly on volume = 5 + 2 * avg + 3 * median
    pts = [(float(a), float(m), float(5 + 2 * a + 3 * m)) for a in range(1, 30) for m in range(1, 8)]
    df = spark.createDataFrame(pts, "vol_moving_avg double, adj_close_rolling_med double, Volume double")
    fit = M.linear_fit(M.fit_linear(df, reg_param=0.0, max_iter=100))
    assert fit.coef_avg == pytest.approx(2.0, rel=1e-6)
    assert fit.coef_median == pytest.approx(3.0, rel=1e-6)
    assert fit.intercept == pytest.approx(5.0, rel=1e-5)


def test_training_summary_and_residuals(spark, data_root, rows):
    tables_dir = f"{data_root}/sf0.01"
    s = TR.training_summary(spark, tables_dir).first()
    assert s["rows"] == rows.count() and 0 < s["iterations"] <= 10 and s["r2"] <= 1
    res = TR.training_residuals(spark, tables_dir)
    m = res.agg(F.avg("residual"), F.avg(F.abs("prediction")), F.sqrt(F.avg(F.col("residual") ** 2))).first()
    assert abs(m[0]) <= 1e-3 * m[1]
    assert m[2] == pytest.approx(s["rmse"], rel=1e-9)
    hist = TR.objective_history(spark, tables_dir).collect()
    assert len(hist) >= 1 and [r["iteration"] for r in hist] == list(range(len(hist)))


def test_forest_laws(spark, rows):
    train = rows.select(*TR.MODEL_COLUMNS)
    model = M.fit_forest(train, max_depth=5, trees=20)
    assert len(model.stages[-1].trees) == 20
    scored = M.score(model, train)
    lo, hi = train.agg(F.min("Volume"), F.max("Volume")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    again = M.score(M.fit_forest(train, max_depth=5, trees=20), train)
    assert scored.select("prediction").exceptAll(again.select("prediction")).count() == 0
    per_input = scored.groupBy(*M.FEATURE_NAMES).agg(F.count_distinct("prediction").alias("n"))
    assert per_input.where("n > 1").count() == 0


def test_forest_beats_the_mean_on_held_out_rows(spark):
    # made-up rows: volume is a step function of the average plus a small wobble
    pts = [(float(a), float(a % 7), float((a // 50) * 1000 + (a % 3))) for a in range(1, 2000)]
    df = spark.createDataFrame(pts, "vol_moving_avg double, adj_close_rolling_med double, Volume double")
    r = TR.holdout(df, kind="forest", seed=1).first()
    assert r["model"] == "forest" and r["r2"] > 0.9


def test_holdout_on_tables(spark, data_root):
    for kind in ["linear", "forest"]:
        r = TR.holdout_evaluation(spark, f"{data_root}/sf0.01", model=kind).first()
        assert r["model"] == kind and r["rows"] > 0 and r["r2"] <= 1


def test_save_refuses_overwrite_and_reload_scores_the_same(spark, rows, scratch_dir):
    model = M.fit_linear(rows)
    path = M.save_model(model, scratch_dir, M.LINEAR_KIND, M.training_report(spark, model, rows))
    assert os.path.basename(path).endswith("-ps-lr-model") and os.path.isdir(f"{path}-report")
    with pytest.raises(Exception):
        model.write().save(path)
    before = M.score(model, rows).select("prediction")
    after = M.score(M.load_model(path), rows).select("prediction")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert M.load_model(f"{scratch_dir}/missing", fallback=path) is not None
