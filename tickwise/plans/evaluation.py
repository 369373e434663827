"""Model evaluations beyond a random split: by time, and across the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.metrics import regression_metrics
from tickwise.plans import models as M
from tickwise.plans.training import MODEL_COLUMNS, stored_training_rows, training_rows
from tickwise.schemas import FEATURE_NAMES
from tickwise.sources.tables import read_table


def date_cutoff(rows: DataFrame, share: float = 0.8):
    """The first day after ``share`` of the rows, by date (exact: one count per distinct day)."""
    day = F.unix_date("Date")
    return rows.agg(F.date_from_unix_date(F.ceil(F.percentile(day, share)).cast("int")).alias("cutoff")).first()[0]


def time_split(rows: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Rows dated before ``cutoff`` and rows dated on or after it."""
    before = rows.where(F.col("Date") < F.lit(cutoff))
    return before, rows.where(F.col("Date") >= F.lit(cutoff))


def time_split_metrics(rows: DataFrame, cutoff) -> DataFrame:
    """Both models trained on the days before ``cutoff``; errors on those days and on the later ones."""
    before, after = time_split(rows, cutoff)
    if before.isEmpty():
        raise ValueError(f"no rows before {cutoff} to train on")
    out = None
    for name, fit in (("linear", M.fit_linear), ("forest", M.fit_forest)):
        model = fit(before.select(*MODEL_COLUMNS))
        for row_set, part in (("before_cutoff", before), ("after_cutoff", after)):
            scored = M.score(model, part.select(*MODEL_COLUMNS))
            m = regression_metrics(scored, metrics=("rows", "mae", "rmse", "r2")).select(
                F.lit(name).alias("model"), F.lit(row_set).alias("row_set"), F.lit(cutoff).alias("cutoff"), "*"
            )
            out = m if out is None else out.unionByName(m)
    return out


def registry_errors(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Errors of every registry model over the same rows, ranked by RMSE (1 = best).

    The models are rows of a join, so the plan doesn't grow with their number, and
    tasks add up the errors of each model before anything is shuffled.
    """
    weights = [F.col("coefficients")[i] * F.col(name) for i, name in enumerate(FEATURE_NAMES)]
    models = registry.select("model_id", "model_name", "coefficients", "intercept")
    scored = rows.select(*MODEL_COLUMNS).crossJoin(models).withColumn("prediction", sum(weights, F.col("intercept")))
    errors = regression_metrics(scored, metrics=("rows", "mae", "rmse", "r2"), group_by=("model_id", "model_name"))
    return errors.withColumn("rank", F.rank().over(_by_rmse()))


def _by_rmse() -> Window:
    # One row per registry model: a bounded window.
    return Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("model_id"))


# --- jobs over the source tables -------------------------------------------


def time_split_evaluation(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    """Both volume models trained on the days before a cutoff and judged on the days after it.

    Without a cutoff, the first day after 80% of the complete rows is used.
    """
    rows = stored_training_rows(spark, tables_dir)
    day = cutoff or date_cutoff(rows)
    return time_split_metrics(rows, day)


def registry_model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved registry model scored on the complete feature rows, ranked by RMSE."""
    return registry_errors(training_rows(spark, tables_dir), read_table(spark, tables_dir, "model_registry"))
