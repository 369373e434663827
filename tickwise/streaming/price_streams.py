"""Streaming jobs over price deliveries.

``ingest_stream`` appends every delivered line, typed and named, to the price
table. ``feature_update_stream`` merges each micro-batch into the stored price and
feature tables, where a delivery computes only the days anew that it can reach.

Both are exactly-once: progress is checkpointed, the file sink commits through its
own log, and merging a micro-batch again, after a stop between the switch to the
new tables and the end of the batch, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import prices as P
from tickwise.plans.price_tables import FEATURE_COLUMNS, PriceTables
from tickwise.schemas import RAW_PRICE_SCHEMA


def read_price_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Raw price lines as a stream of delivered Parquet files, oldest first."""
    return (
        spark.readStream.schema(RAW_PRICE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def ingest_stream(
    spark: SparkSession,
    source: str,
    symbols: DataFrame,
    output: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every delivered line, typed and named, to the Parquet price table at ``output``.

    ``symbols`` is the static symbol directory (symbol, security_name). Late
    deliveries add their lines; nothing is replaced.
    """
    raw = read_price_stream(spark, source, glob, files_per_batch)
    table = P.price_table(raw, symbols)
    writer = table.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def _with_prediction(model):
    def add(rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", model.predict(F.col("vol_moving_avg"), F.col("adj_close_rolling_med")))

    return add


def typed_lines(batch: DataFrame) -> DataFrame:
    """The lines of a delivery, typed by all cores: a file is read by one task for each of its row groups, often a single one."""
    return P.type_price_lines(batch.hint("rebalance", "source_path", "date"))


def feature_update_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
    model=None,
) -> StreamingQuery:
    """Keep the price and feature tables at ``output`` current with every delivery.

    With a linear registry ``model``, which is loaded once before the start, each
    feature row also holds its prediction. :func:`current_features` and
    :func:`current_predictions` read the result at any time.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        extra = {"extra": _with_prediction(model), "extra_schema": "prediction double"} if model else {}
        PriceTables(batch.sparkSession, output, **extra).merge(typed_lines(batch))

    raw = read_price_stream(spark, source, glob, files_per_batch)
    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_features(spark: SparkSession, output: str) -> DataFrame:
    """The current feature table of a stream: one row per symbol and day."""
    return PriceTables(spark, output).features().select(*FEATURE_COLUMNS)


def current_predictions(spark: SparkSession, output: str) -> DataFrame:
    """The current predictions of a stream that has a model: one row per symbol and day with both features."""
    stored = PriceTables(spark, output, extra_schema="prediction double").features()
    return stored.select("Symbol", "Date", "prediction").where(F.col("prediction").isNotNull())
