"""Every version of each symbol-day's prices, with the time it held.

Late deliveries correct earlier prices. A model or report made before such a
correction can only be explained with the prices known at its time, so the
versions are kept, and the price table of any past moment can be read.

Beside the versions, the stored tables hold what each delivery said about a day
(``observed``): a delivery that repeats the current values starts no version, but
counts again once an older delivery arrives after it.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import prices as P
from tickwise.operators.deliveries import VALUE_COLUMNS
from tickwise.plans.ingest import raw_lines
from tickwise.plans.price_tables import DELIVERIES_SCHEMA, PRICES_SCHEMA, part_number
from tickwise.sources import versions as V
from tickwise.sources.sinks import run_dir

_KEY = ["Symbol", "Date"]
HISTORY_COLUMNS = [*_KEY, *VALUE_COLUMNS, "valid_from", "valid_to"]
HISTORY_SCHEMA = PRICES_SCHEMA.replace("delivered_at timestamp", "valid_from timestamp, valid_to timestamp")


def observed_values(rows: DataFrame) -> DataFrame:
    """One row per symbol, day and delivery time: the greatest values among its lines."""
    best = rows.groupBy(*_KEY, "delivered_at").agg(F.max(F.struct(*VALUE_COLUMNS)).alias("best"))
    return best.select(*_KEY, "best.*", "delivered_at")


def held_versions(observed: DataFrame) -> DataFrame:
    """The unbroken stretches of time in which a symbol-day kept its values; ``valid_to`` is null for the current ones."""
    by_time = Window.partitionBy(*_KEY).orderBy("delivered_at")
    values = F.struct(*VALUE_COLUMNS)
    news = observed.withColumn("before", F.lag(values).over(by_time)).where(F.col("before").isNull() | (F.col("before") != values))
    return news.withColumnRenamed("delivered_at", "valid_from").select(
        *_KEY, *VALUE_COLUMNS, "valid_from", F.lead("valid_from").over(Window.partitionBy(*_KEY).orderBy("valid_from")).alias("valid_to")
    )


@dataclasses.dataclass
class PriceHistory:
    """The stored versions below ``root``."""

    spark: SparkSession
    root: str

    def versions(self) -> DataFrame:
        return V.newest(self.spark, self.root).read(self.spark, "history", HISTORY_SCHEMA)

    def as_of(self, moment: _dt.datetime) -> DataFrame:
        """The price table as the deliveries up to ``moment`` had made it."""
        at = F.lit(moment)
        held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        return self.versions().where(held).select(*_KEY, *VALUE_COLUMNS)

    def take_in(self, lines: DataFrame) -> None:
        """Add raw price lines; those of known deliveries and those with an unreadable field are passed over.

        Only the parts of the tables that the new lines touch are written anew.
        """
        spark, before = self.spark, V.newest(self.spark, self.root)
        known = before.read(spark, "deliveries", DELIVERIES_SCHEMA)
        checked = P.checked_price_lines(lines.join(known, ["source_path", "file_mtime"], "left_anti"))
        folder = V.new_folder("lines")
        checked.select("source_path", "file_mtime", *_KEY, *VALUE_COLUMNS, F.col("line").isNull().alias("clean")).write.parquet(f"{self.root}/{folder}")
        fresh = spark.read.parquet(f"{self.root}/{folder}")
        if fresh.isEmpty():
            return
        number = before.number + 1
        seen = V.write(fresh.select("source_path", "file_mtime", F.lit(number).alias("part")).distinct(), self.root, "deliveries")
        folders = {("deliveries", number): seen}
        clean = fresh.where("clean").select(*_KEY, *VALUE_COLUMNS, F.col("file_mtime").alias("delivered_at"))
        touched = {r[0] for r in clean.select(part_number()).distinct().collect()}  # one number per part
        if touched:
            rows = before.read(spark, "observed", PRICES_SCHEMA, touched).unionByName(clean)
            observed = V.write(observed_values(rows).withColumn("part", part_number()), self.root, "observed")
            stored = spark.read.schema(f"{PRICES_SCHEMA}, part int").parquet(f"{self.root}/{observed}")
            history = V.write(held_versions(stored).withColumn("part", part_number()), self.root, "history")
            folders |= {("observed", p): observed for p in touched} | {("history", p): history for p in touched}
        V.switch(spark, before, folders)


# --- jobs over the source tables -------------------------------------------


def price_table_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All versions of all symbol-days, after taking in the deliveries that ``root`` doesn't hold yet (default: a new folder)."""
    history = PriceHistory(spark, root or run_dir(spark, "price-history"))
    history.take_in(raw_lines(spark, tables_dir, with_mtime=True))
    return history.versions().select(*HISTORY_COLUMNS)
