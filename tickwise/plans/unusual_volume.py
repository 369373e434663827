"""Days on which a symbol traded far more than usual, allowing for how busy the whole market was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import deliveries as D
from tickwise.operators import prices as P
from tickwise.operators.rolling import add_earlier_median
from tickwise.plans.ingest import raw_lines
from tickwise.sources.sinks import materialize


def busy_days(prices: DataFrame, factor: float = 5.0) -> DataFrame:
    """The rows whose volume is at least ``factor`` times what symbol and day lead one to expect.

    ``prices`` has one row per (Symbol, Date). ``usual_volume`` is the median of
    the symbol's volumes in the 29 days before; a row's ratio to it is compared with
    the median ratio of all symbols on that day (``market_ratio``). Rows without
    earlier volumes, or with a usual volume of zero, have no ratio and are not listed.
    """
    usual = add_earlier_median(prices.select("Symbol", "Date", "Volume"), "Volume", "usual_volume")
    rated = usual.where("usual_volume > 0 and Volume is not null").withColumn("ratio", F.col("Volume") / F.col("usual_volume"))
    rated = materialize(prices.sparkSession, rated, "volume-ratios")
    market = rated.groupBy("Date").agg(F.percentile("ratio", 0.5).alias("market_ratio")).where("market_ratio > 0")
    listed = rated.join(market, "Date").withColumn("excess", F.col("ratio") / F.col("market_ratio")).where(F.col("excess") >= factor)
    return listed.select("Symbol", "Date", "Volume", "usual_volume", "market_ratio", "excess")


# --- jobs over the source tables -------------------------------------------


def unusual_volume_days(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Busy days in the merged price table of all clean lines."""
    clean = P.checked_price_lines(raw_lines(spark, tables_dir, with_mtime=True)).where(F.col("line").isNull())
    return busy_days(D.merge_deliveries(clean), factor)
