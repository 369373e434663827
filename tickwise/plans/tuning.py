"""Choosing the depth of the forest's trees by cross-validation over days."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans import models as M
from tickwise.plans.training import MODEL_COLUMNS, training_rows
from tickwise.schemas import LABEL
from tickwise.sources.sinks import materialize, run_dir

FOLDS = 3
DEPTHS = (3, 5, 10)


def with_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The model's columns and ``fold``. All rows of a day are in one fold, so no forest has seen the day it predicts."""
    return rows.select(*MODEL_COLUMNS, F.pmod(F.unix_date("Date"), F.lit(folds)).cast("int").alias("fold"))


def depth_errors(rows: DataFrame, depths: Sequence[int] = DEPTHS) -> DataFrame:
    """(max_depth, rows, rmse, chosen): how well trees of each depth predict the rows of folds that they weren't grown on.

    The depth with the least error is chosen, of several the least. With rows in
    fewer than two folds there is no error, and the least depth is chosen.
    """
    spark = rows.sparkSession
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}  # one row per fold
    squares = dict.fromkeys(sorted(depths), 0.0)
    for fold in sorted(sizes) if len(sizes) > 1 else []:
        held_out = rows.where(F.col("fold") == fold)
        for depth, model in M.fit_forests(rows.where(F.col("fold") != fold), sorted(depths)).items():
            off = F.col(LABEL) - F.col("prediction")
            squares[depth] += M.score(model, held_out).agg(F.sum(off * off)).first()[0]
    n = sum(sizes.values())
    rmse = {depth: math.sqrt(total / n) if len(sizes) > 1 else None for depth, total in squares.items()}
    best = min(rmse, key=lambda depth: (rmse[depth] or 0.0, depth))
    return spark.createDataFrame([(d, n, e, d == best) for d, e in rmse.items()], "max_depth int, rows bigint, rmse double, chosen boolean")


def tuned_forest(rows: DataFrame, report: DataFrame) -> PipelineModel:
    """The forest of the depth that a report of :func:`depth_errors` has chosen, grown on all rows."""
    return M.fit_forest(rows, max_depth=report.where("chosen").first()["max_depth"])


def tune_random_forest(spark: SparkSession, tables_dir: str, depths: Sequence[int] = DEPTHS) -> DataFrame:
    """Errors of forests of several depths on days they weren't grown on; the best depth's forest is grown on all rows and saved."""
    rows = materialize(spark, with_folds(training_rows(spark, tables_dir)), "forest-folds")
    report = depth_errors(rows, depths)
    if not rows.isEmpty():
        M.save_model(tuned_forest(rows, report), run_dir(spark, "models"), M.FOREST_KIND, report)
    return report
