"""The stored price and feature tables, kept up to date with new deliveries.

``prices`` has one row per symbol and day, ``features`` the rolling features of
the same rows. Both are split into parts by symbol and by decade, so a delivery of
the latest day rewrites one part in each row of symbols, whatever the length of
the histories. Features are computed anew only for days that a change can reach:
its own and the 29 days after it.

Taking in lines again changes nothing: of several lines for a day the latest
delivery counts, and among these the one with the greatest values.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import deliveries as D
from tickwise.operators import prices as P
from tickwise.operators.rolling import FRAME_DAYS, add_rolling_features
from tickwise.plans.ingest import raw_lines
from tickwise.schemas import PRICE_FIELDS
from tickwise.sources import versions as V
from tickwise.sources.sinks import run_dir

SYMBOL_PARTS = 8
PART_DAYS = 3653

_KEY = ["Symbol", "Date"]
_VALUES = ", ".join(f"{c} double" for c in PRICE_FIELDS) + ", Volume bigint"
PRICES_SCHEMA = f"Symbol string, Date date, {_VALUES}, delivered_at timestamp"
FEATURE_COLUMNS = ["Symbol", "Date", "Volume", "Adj_Close", "vol_moving_avg", "adj_close_rolling_med"]
FEATURES_SCHEMA = "Symbol string, Date date, Volume bigint, Adj_Close double, vol_moving_avg double, adj_close_rolling_med double"
DELIVERIES_SCHEMA = "source_path string, file_mtime timestamp"
QUARANTINE_SCHEMA = (
    "source_path string, date string, open string, high string, low string, close string, adj_close string, volume string, "
    "file_mtime timestamp, bad_fields array<string>"
)


def part_number(day: Column | str = "Date", symbol_parts: int = SYMBOL_PARTS, part_days: int = PART_DAYS) -> Column:
    """The part of a stored table that holds a symbol's rows around a day."""
    period = F.floor(F.unix_date(day) / part_days) + 1000
    return (period * symbol_parts + F.pmod(F.xxhash64("Symbol"), F.lit(symbol_parts))).cast("int")


@dataclasses.dataclass
class PriceTables:
    """The tables below ``root``. The layout is fixed when the tables are first written.

    ``extra`` adds columns to feature rows, such as a model's prediction; its
    columns are named and typed by ``extra_schema``.
    """

    spark: SparkSession
    root: str
    symbol_parts: int = SYMBOL_PARTS
    part_days: int = PART_DAYS
    extra: Callable[[DataFrame], DataFrame] | None = None
    extra_schema: str = ""

    @property
    def features_schema(self) -> str:
        return FEATURES_SCHEMA + (f", {self.extra_schema}" if self.extra_schema else "")

    def prices(self) -> DataFrame:
        return V.newest(self.spark, self.root).read(self.spark, "prices", PRICES_SCHEMA)

    def features(self) -> DataFrame:
        return V.newest(self.spark, self.root).read(self.spark, "features", self.features_schema)

    def quarantine(self) -> DataFrame:
        """All lines that could not be taken in, with the names of their bad fields."""
        return V.newest(self.spark, self.root).read(self.spark, "quarantine", QUARANTINE_SCHEMA)

    def deliveries(self) -> DataFrame:
        """The file deliveries taken in so far."""
        return V.newest(self.spark, self.root).read(self.spark, "deliveries", DELIVERIES_SCHEMA)

    def part(self, day: Column | str = "Date") -> Column:
        """The number of the part that holds a symbol's rows around a day."""
        return part_number(day, self.symbol_parts, self.part_days)

    def merge(self, typed: DataFrame, logs: dict[str, str] | None = None) -> DataFrame:
        """Bring both tables up to date with typed lines and return the feature rows that this has made or changed.

        ``typed`` has the columns of ``type_price_lines``; lines without a date
        are left out. ``logs`` names further data folders, whose part is the
        number of the next version; the same switch adds them.
        """
        spark = self.spark
        before = V.newest(spark, self.root)
        # Kept, since typing the lines is what takes longest.
        latest = D.merge_deliveries(typed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = before.read(spark, "prices", PRICES_SCHEMA, _numbers(latest.select(self.part())))
            values = F.struct("delivered_at", *D.VALUE_COLUMNS)
            old = stored.select(*_KEY, values.alias("old"))
            found = latest.withColumn("new", values).join(old, _KEY, "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
            moves = F.col("old").isNull() | ~(F.struct("Volume", "Adj_Close").eqNullSafe(F.struct("old.Volume", "old.Adj_Close")))
            accepted_folder = V.write(found.select(*D.MERGED_COLUMNS, moves.alias("moves"), self.part().alias("part")), self.root, "accepted")
        finally:
            latest.unpersist()
        accepted = spark.read.schema(f"{PRICES_SCHEMA}, moves boolean, part int").parquet(f"{self.root}/{accepted_folder}")

        parts = accepted.groupBy("part", "moves", self.part(F.date_sub("Date", FRAME_DAYS - 1)).alias("back"), self.part(F.date_add("Date", FRAME_DAYS - 1)).alias("on"))
        parts = parts.count().collect()  # a few rows per part
        folders = {(name, before.number + 1): folder for name, folder in (logs or {}).items()}
        if parts:
            touched = {r["part"] for r in parts}
            kept = before.read(spark, "prices", PRICES_SCHEMA, touched).join(accepted.select(*_KEY), _KEY, "left_anti")
            folder = V.write(kept.unionByName(accepted.drop("moves", "part")).withColumn("part", self.part()), self.root, "prices")
            folders |= {("prices", p): folder for p in touched}
        after = dataclasses.replace(before, folders=before.folders | folders)

        moved = [r for r in parts if r["moves"]]
        updates = spark.createDataFrame([], self.features_schema)
        if moved:
            near = after.read(spark, "prices", PRICES_SCHEMA, {r[k] for r in moved for k in ("back", "part", "on")})
            made = self._features_after(near, accepted.where("moves").select(*_KEY)).withColumn("part", self.part())
            updates_folder = V.write(made, self.root, "updates")
            updates = spark.read.schema(self.features_schema).parquet(f"{self.root}/{updates_folder}").drop("part")
            changed = {r[k] for r in moved for k in ("part", "on")}
            kept = before.read(spark, "features", self.features_schema, changed).join(updates.select(*_KEY), _KEY, "left_anti")
            rows = kept.unionByName(updates).withColumn("part", self.part())
            folder = V.write(rows, self.root, "features")
            # A change at the end of a part may reach no row of the next one.
            folders |= {("features", p): folder for p in changed if ("prices", p) in after.folders}
        if folders:
            V.switch(spark, before, folders)
        return updates

    def _features_after(self, prices: DataFrame, moved: DataFrame) -> DataFrame:
        """The feature rows of the days that changes reach; ``prices`` holds all days around them."""
        days = FRAME_DAYS - 1
        reach = moved.groupBy("Symbol").agg(F.date_sub(F.min("Date"), days).alias("first"), F.date_add(F.max("Date"), days).alias("last"))
        near = prices.join(reach, "Symbol").where(F.col("Date").between(F.col("first"), F.col("last")))
        marked = near.select(*_KEY, "Volume", "Adj_Close").join(moved.withColumn("moved", F.lit(1)), _KEY, "left")
        rows = add_rolling_features(marked, unique_key=True, reached_by="moved").where("reached").select(*FEATURE_COLUMNS)
        return self.extra(rows) if self.extra else rows

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Take in raw price lines of deliveries that haven't been taken in before.

        A delivery is a file at one delivery time. Lines with a missing or
        unreadable field go to the quarantine table with their reasons, all
        others to the price table. Returns the feature rows made or changed.
        """
        fresh = lines.join(self.deliveries(), ["source_path", "file_mtime"], "left_anti")
        folder = V.new_folder("lines")
        P.checked_price_lines(fresh).write.parquet(f"{self.root}/{folder}")
        checked = self.spark.read.parquet(f"{self.root}/{folder}")
        if checked.isEmpty():
            return self.spark.createDataFrame([], self.features_schema)
        number = F.lit(V.newest(self.spark, self.root).number + 1).alias("part")
        bad = checked.where("line is not null")
        logs = {"deliveries": checked.select("source_path", "file_mtime", number).distinct()}
        if not bad.isEmpty():
            logs["quarantine"] = bad.select("line.*", "bad_fields", number)
        return self.merge(checked.where("line is null"), {name: V.write(rows, self.root, name) for name, rows in logs.items()})


def _numbers(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.distinct().collect()}


# --- jobs over the source tables -------------------------------------------


def refresh_price_tables(spark: SparkSession, tables_dir: str, since: str = "2021-07-02 00:00:00", root: str | None = None) -> DataFrame:
    """Take the deliveries from ``since`` (UTC) on into the stored price and feature tables; the feature rows this has changed.

    ``root`` is the folder of the stored tables. Without it, new ones are first
    built from the deliveries before ``since``.
    """
    lines = raw_lines(spark, tables_dir, with_mtime=True)
    start = F.timestamp_micros(F.lit(int(_dt.datetime.fromisoformat(f"{since}+00:00").timestamp() * 1_000_000)))
    tables = PriceTables(spark, root or run_dir(spark, "price-tables"))
    if root is None:
        tables.refresh(lines.where(F.col("file_mtime") < start))
    return tables.refresh(lines.where(F.col("file_mtime") >= start)).select(*FEATURE_COLUMNS)
