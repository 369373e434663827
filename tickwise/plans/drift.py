"""Feature drift: how far each month's feature values lie from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.plans.requests import registry_model
from tickwise.plans.training import MODEL_COLUMNS, training_rows
from tickwise.sources.sinks import materialize
from tickwise.sources.tables import read_table

QUANTILES = {"q10": 10, "q50": 50, "q90": 90}


def exact_quantiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: ``rows`` and the least value that at least 10, 50 and 90% of the rows don't exceed.

    ``counts`` has ``value`` and ``n``, its number of rows. Values are ranked
    within bands of similar size, then the bands among each other, so a large
    group is spread over many tasks.
    """
    band = F.round(F.signum("value") * F.log1p(F.abs("value")) * 64).cast("int")
    cells = counts.groupBy(*keys, band.alias("band"), "value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    bands = cells.groupBy(*keys, "band").agg(F.sum("n").alias("in_band"))
    bands = bands.select(
        *keys, "band", F.sum("in_band").over(group).alias("rows"), (F.sum("in_band").over(group.orderBy("band")) - F.col("in_band")).alias("below")
    )
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "band").orderBy("value"))
    ranked = cells.join(bands, [*keys, "band"]).withColumn("upto", upto)
    least = [F.min(F.when(100 * F.col("upto") >= percent * F.col("rows"), F.col("value"))).alias(name) for name, percent in QUANTILES.items()]
    return ranked.groupBy(*keys).agg(F.first("rows").alias("rows"), *least)


def monthly_drift(rows: DataFrame, trained_from, trained_through) -> DataFrame:
    """Quantiles of both features and the volume by calendar month, next to those of the training days.

    ``outside_share`` is the share of the month's rows outside the training
    rows' middle 80%. The training columns are null without training rows.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in MODEL_COLUMNS]))
    trained = F.coalesce(F.col("Date").between(F.lit(trained_from), F.lit(trained_through)), F.lit(False))
    counts = (
        rows.select(F.trunc("Date", "month").alias("month"), trained.alias("trained"), values.alias("v"))
        .groupBy("month", "trained", "v.field", "v.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = materialize(rows.sparkSession, counts, "feature-drift")
    months = exact_quantiles(counts, ["month", "field"])
    training = exact_quantiles(counts.where("trained"), ["field"]).select("field", *[F.col(q).alias(f"train_{q}") for q in QUANTILES])
    training = F.broadcast(training)  # one row per field
    outside = F.when((F.col("value") < F.col("train_q10")) | (F.col("value") > F.col("train_q90")), F.col("n")).otherwise(0)
    shares = (
        counts.join(training, "field").groupBy("month", "field").agg((F.sum(outside) / F.sum("n")).alias("outside_share"))
    )
    return (
        months.join(training, "field", "left")
        .join(shares, ["month", "field"], "left")
        .select("month", "field", "rows", *QUANTILES, *[f"train_{q}" for q in QUANTILES], "outside_share")
    )


def training_days(spark: SparkSession, tables_dir: str, model_id: int) -> tuple:
    """The first and the last day of a registry model's training data; both None if they aren't known."""
    days = read_table(spark, tables_dir, "training_runs").where(F.col("model_id") == model_id)
    return tuple(days.agg(F.min("trained_from"), F.max("trained_through")).first())


def feature_drift_by_month(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Each month's features and volumes against the serving model's training days, to see when retraining is due."""
    model = registry_model(spark, tables_dir, model_id)
    return monthly_drift(training_rows(spark, tables_dir), *training_days(spark, tables_dir, model.model_id))
