"""Scoring feature rows with a registry model, and its error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.metrics import regression_metrics
from tickwise.plans.features import features_frame, latest_symbol_features
from tickwise.plans.requests import LinearVolumeModel, registry_model, truncated_volume
from tickwise.plans.training import training_rows
from tickwise.schemas import FEATURE_NAMES


def predict_features(features: DataFrame, model: LinearVolumeModel) -> DataFrame:
    """Add ``prediction`` from the two rolling features to rows that have both."""
    both = F.col(FEATURE_NAMES[0]).isNotNull() & F.col(FEATURE_NAMES[1]).isNotNull()
    return features.where(both).withColumn("prediction", model.predict(*[F.col(c) for c in FEATURE_NAMES]))


# --- jobs over the source tables -------------------------------------------


def score_features_table(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """A registry model's prediction for every feature row with both features."""
    model = registry_model(spark, tables_dir, model_id)
    scored = predict_features(features_frame(spark, tables_dir), model)
    return scored.select("Symbol", "Date", "Volume", "prediction")


def score_latest_features(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Predicted volume of each symbol's most recent trading day, truncated toward zero."""
    model = registry_model(spark, tables_dir, model_id)
    latest = latest_symbol_features(spark, tables_dir)
    prediction = model.predict(*[F.col(c) for c in FEATURE_NAMES])
    return latest.select("Symbol", "Date", truncated_volume(prediction).alias("predicted_volume"))


def registry_model_metrics(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """MAE, MSE, RMSE and R-squared of a registry model over all complete feature rows."""
    model = registry_model(spark, tables_dir, model_id)
    scored = training_rows(spark, tables_dir).withColumn(
        "prediction", model.predict(*[F.col(c) for c in FEATURE_NAMES])
    )
    return regression_metrics(scored)
