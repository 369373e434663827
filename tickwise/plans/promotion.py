"""Retrain the linear volume model and put it into service only if it predicts the latest days better.

The registry that scoring loads from is a stored table: a new model is saved with
its report in any case, and gets a registry row only when it is promoted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans import models as M
from tickwise.plans.requests import LinearVolumeModel, load_registry_model
from tickwise.plans.training import MODEL_COLUMNS, stored_training_rows
from tickwise.schemas import FEATURE_NAMES, LABEL
from tickwise.sources import versions as V
from tickwise.sources.sinks import run_dir
from tickwise.sources.tables import read_table

REGISTRY_SCHEMA = (
    "model_id bigint, model_name string, kind string, created_at timestamp, feature_names array<string>, "
    "coefficients array<double>, intercept double, reg_param double, elastic_net_param double, max_iter int"
)
REPORT_SCHEMA = (
    "old_model_id bigint, train_rows bigint, test_rows bigint, trained_from date, trained_through date, old_rmse double, new_rmse double, promoted boolean"
)


def stored_registry(spark: SparkSession, root: str) -> DataFrame:
    """The models that scoring may load, as stored below ``root``."""
    return V.newest(spark, root).read(spark, "registry", REGISTRY_SCHEMA)


def latest_days(rows: DataFrame, test_days: int) -> DataFrame:
    """The rows with ``is_test``: whether they are dated fewer than ``test_days`` days before the latest date of all."""
    last = rows.agg(F.max("Date")).first()[0]
    return rows.withColumn("is_test", F.date_diff(F.lit(last).cast("date"), F.col("Date")) < test_days)


def retrain(rows: DataFrame, registry: str, test_days: int = 30, model_id: int | None = None) -> DataFrame:
    """Fit a new model on all but the latest days, compare it on these with the serving one, and promote it if it is better.

    ``rows`` are complete feature rows and ``registry`` is the folder of the
    stored registry; the new model is saved in its folder ``models``. One row
    reports the days trained on and both errors. Without training rows there is
    no new model, its error is null and the old one stays.
    """
    spark = rows.sparkSession
    models = stored_registry(spark, registry)
    old = load_registry_model(models, model_id)
    split = latest_days(rows, test_days)
    train, test = split.where("not is_test"), split.where("is_test")
    trained = train.agg(F.count("*").alias("n"), F.min("Date").alias("first"), F.max("Date").alias("last")).first()
    fitted = M.fit_linear(train.select(*MODEL_COLUMNS)) if trained["n"] else None

    def error(model: LinearVolumeModel):
        return F.sqrt(F.avg(F.pow(F.col(LABEL) - model.predict(*map(F.col, FEATURE_NAMES)), F.lit(2))))

    new = None
    if fitted is not None:
        fit = M.linear_fit(fitted)
        new = LinearVolumeModel(0, "", (fit.coef_avg, fit.coef_median), fit.intercept)
    errors = test.agg(F.count("*").alias("n"), error(old).alias("old"), (error(new) if new else F.lit(None).cast("double")).alias("new")).first()
    better = new is not None and errors["new"] < errors["old"]
    report = spark.createDataFrame(
        [(old.model_id, trained["n"], errors["n"], trained["first"], trained["last"], errors["old"], errors["new"], better)], REPORT_SCHEMA
    )
    if new is None:
        return report
    path = M.save_model(fitted, f"{registry}/models", M.LINEAR_KIND, report)
    if better:
        settings = (M.LINEAR_REG_PARAM, M.LINEAR_ELASTIC_NET, M.LINEAR_MAX_ITER)
        next_id = models.agg(F.max("model_id")).first()[0] + 1
        row = (next_id, path.rsplit("/", 1)[-1], "linear_regression", _dt.datetime.now(), list(FEATURE_NAMES), list(new.coefficients), new.intercept, *settings)
        V.replace(models.unionByName(spark.createDataFrame([row], REGISTRY_SCHEMA)), registry, "registry")
    return M.model_report(spark, path)


# --- jobs over the source tables -------------------------------------------


def retrain_and_promote(spark: SparkSession, tables_dir: str, test_days: int = 30, model_id: int | None = None, registry: str | None = None) -> DataFrame:
    """Retrain on the feature rows of all price lines, and promote the new model in the stored registry if it is better.

    Without ``registry``, a new stored registry starts from the table ``model_registry``.
    """
    root = registry or run_dir(spark, "registry")
    if registry is None:
        V.replace(read_table(spark, tables_dir, "model_registry"), root, "registry")
    return retrain(stored_training_rows(spark, tables_dir), root, test_days, model_id)
