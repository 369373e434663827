"""File deliveries: merging repeated and corrected price lines by (symbol, date)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import PRICE_FIELDS

VALUE_COLUMNS = [*PRICE_FIELDS, "Volume"]
MERGED_COLUMNS = ["Symbol", "Date", *VALUE_COLUMNS, "delivered_at"]


def latest_by_key(typed: DataFrame, keys: tuple[str, ...] = ("Symbol", "Date"), mtime: str = "file_mtime") -> DataFrame:
    """One row per key with the values of its latest delivery (``delivered_at``).

    Among rows of the latest ``file_mtime`` the greatest value tuple is taken,
    so the choice is deterministic and merging is order-independent and
    idempotent. The aggregate is combined map-side, so repeated lines of a hot
    key collapse before the shuffle.
    """
    packed = F.struct(F.col(mtime).alias("_t"), *[F.col(c) for c in VALUE_COLUMNS])
    best = typed.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in VALUE_COLUMNS], F.col("_best._t").alias("delivered_at"))


def merge_deliveries(typed: DataFrame) -> DataFrame:
    """The merged price table: typed lines with a date, latest delivery per (Symbol, Date)."""
    return latest_by_key(typed.where(F.col("Date").isNotNull()))


def upsert(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert typed delivery lines into a merged price table.

    ``current`` has the merged columns; a key's latest delivery wins, and
    applying the same delivery again changes nothing.
    """
    incoming = delivery.where(F.col("Date").isNotNull()).select(
        "Symbol", "Date", *VALUE_COLUMNS, F.col("file_mtime").alias("delivered_at")
    )
    return latest_by_key(current.select(*MERGED_COLUMNS).unionByName(incoming), mtime="delivered_at").select(
        *MERGED_COLUMNS
    )


def corrections(typed: DataFrame) -> DataFrame:
    """Symbol-days delivered at two or more times whose value tuples differ.

    Gives the first and last delivery times and the close and volume of each.
    Nulls count as equal when comparing tuples.
    """
    t = typed.where(F.col("Date").isNotNull())
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    first = F.struct(F.col("file_mtime").alias("t"), F.col("Close").alias("c"), F.col("Volume").alias("v"))
    last = first
    # Plain min/max aggregates only: combined map-side, no distinct aggregation.
    g = t.groupBy("Symbol", "Date").agg(
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
    )
    redelivered = F.col("_first.t") < F.col("_last.t")
    changed = redelivered & ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return g.where(changed).select(
        "Symbol",
        "Date",
        F.col("_first.t").alias("first_delivered"),
        F.col("_last.t").alias("last_delivered"),
        F.col("_first.c").alias("old_close"),
        F.col("_last.c").alias("new_close"),
        F.col("_first.v").alias("old_volume"),
        F.col("_last.v").alias("new_volume"),
    )


def duplicate_keys(typed: DataFrame) -> DataFrame:
    """(Symbol, Date) keys held by two or more lines: rows, files and distinct value tuples."""
    t = typed.where(F.col("Date").isNotNull())
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    g = t.groupBy("Symbol", "Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_path").alias("files"),
        F.count_distinct(values).alias("versions"),
    )
    return g.where(F.col("rows") >= 2)
