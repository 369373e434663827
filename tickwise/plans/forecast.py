"""Forecasts of a symbol's next trading day from what is known the day before.

The volume models of ``training`` explain a day's volume by averages that hold
that same volume. Here the label is the volume of the next day, so the model can
be used in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import deliveries as D
from tickwise.operators import prices as P
from tickwise.operators.metrics import regression_metrics
from tickwise.operators.rolling import add_rolling_features
from tickwise.plans import models as M
from tickwise.plans.evaluation import date_cutoff
from tickwise.plans.ingest import raw_lines
from tickwise.schemas import FEATURE_NAMES, LABEL
from tickwise.sources.sinks import materialize, run_dir


def with_next_day(features: DataFrame) -> DataFrame:
    """(Symbol, Date, both features, next_date, next_volume): each row with the symbol's next trading day, null for its last.

    A symbol's window holds one row for each day of its history.
    """
    after = Window.partitionBy("Symbol").orderBy("Date")
    return features.select("Symbol", "Date", *FEATURE_NAMES, F.lead("Date").over(after).alias("next_date"), F.lead(LABEL).over(after).alias("next_volume"))


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("next_date").isNotNull()).withColumn(LABEL, F.col("next_volume"))


def later_days_report(rows: DataFrame) -> DataFrame | None:
    """Errors on the last fifth of the days' rows, forecast by a model of the days before, beside the moving average taken as forecast.

    None if there is only one day to forecast.
    """
    days = _labelled(rows).select(F.col("next_date").alias("Date"), *FEATURE_NAMES, LABEL)
    cutoff = date_cutoff(days)
    train, test = days.where(F.col("Date") < F.lit(cutoff)), days.where(F.col("Date") >= F.lit(cutoff))
    if train.isEmpty() or test.isEmpty():
        return None
    scored = M.score(M.fit_linear(train), test)
    reports = [regression_metrics(scored, prediction=p).select(F.lit(name).alias("forecast"), "*") for name, p in (("model", "prediction"), ("moving average", FEATURE_NAMES[0]))]
    return reports[0].unionByName(reports[1]).withColumn("from_day", F.lit(cutoff))


def next_day_forecasts(rows: DataFrame, models_dir: str | None = None) -> DataFrame:
    """(Symbol, Date, forecast): the volume on the trading day after each symbol's last one.

    The elastic net is fitted on all rows that a later one follows, and saved
    with its report below ``models_dir``. Without such rows all forecasts are null.
    """
    last = rows.where(F.col("next_date").isNull()).select("Symbol", "Date", *FEATURE_NAMES)
    known = _labelled(rows)
    if known.isEmpty():
        return last.select("Symbol", "Date", F.lit(None).cast("double").alias("forecast"))
    model = M.fit_linear(known)
    if models_dir:
        M.save_model(model, models_dir, M.LINEAR_KIND, later_days_report(rows))
    return M.score(model, last).select("Symbol", "Date", F.col("prediction").alias("forecast"))


def forecast_next_day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's volume on its next trading day, from the clean lines of all deliveries."""
    clean = P.checked_price_lines(raw_lines(spark, tables_dir, with_mtime=True)).where(F.col("line").isNull())
    features = add_rolling_features(D.merge_deliveries(clean), unique_key=True)
    rows = materialize(spark, with_next_day(features), "next-day-rows")
    return next_day_forecasts(rows, run_dir(spark, "models"))
