"""Data-quality reports and delivery merging over the raw price lines.

The reports explain why the price table looks as it does: lines that cannot
be typed, repeated (symbol, date) keys, late corrections, symbols that miss a
name or are listed twice, and symbols with files in both folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.text import folder_from_path, symbol_from_path
from tickwise.operators import deliveries as D
from tickwise.operators import prices as P
from tickwise.plans.ingest import raw_lines, symbol_directory
from tickwise.sources.sinks import run_dir, write_parquet
from tickwise.sources.tables import read_table

RAW_WITH_MTIME = ["source_path", "date", "open", "high", "low", "close", "adj_close", "volume", "file_mtime"]


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw lines typed, keeping path and delivery time."""
    return P.type_price_lines(raw_lines(spark, tables_dir, with_mtime=True))


# --- jobs over the source tables -------------------------------------------


def validate_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of raw lines with a missing or unreadable field.

    Bad lines are written with their reasons to a quarantine table, clean
    lines, typed, to a price table; the quarantine is returned as read back.
    """
    checked = P.checked_price_lines(read_table(spark, tables_dir, "price_rows", RAW_WITH_MTIME))
    out = run_dir(spark, "validate")
    # One pass over the input writes both tables, parted by their status.
    checked.withColumn("clean", F.col("line").isNull()).write.partitionBy("clean").parquet(f"{out}/lines")
    # Read with the declared schema, so an input without lines gives an empty quarantine.
    stored = spark.read.schema(checked.schema.add("clean", "boolean")).parquet(f"{out}/lines")
    return stored.where("not clean").select("line.*", "bad_fields")


def duplicate_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Symbol, Date) keys held by two or more lines, with files and distinct versions."""
    return D.duplicate_keys(typed_lines(spark, tables_dir))


def merge_price_deliveries(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """The price table keyed by (Symbol, Date) with the latest delivery's values.

    ``stored`` names a merged table of an earlier run, to which the lines are
    added; without it the table is built from these lines alone.
    """
    typed = typed_lines(spark, tables_dir)
    merged = D.upsert(spark.read.parquet(stored), typed) if stored else D.merge_deliveries(typed)
    path = write_parquet(merged, f"{run_dir(spark, 'merged')}/prices")
    return spark.read.parquet(path)


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of symbol-days whose later delivery changed earlier values."""
    log = D.corrections(typed_lines(spark, tables_dir))
    path = write_parquet(log, f"{run_dir(spark, 'corrections')}/change_log")
    return spark.read.parquet(path)


def symbols_without_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price symbols absent from the symbol directory, with their line counts."""
    symbols = read_table(spark, tables_dir, "price_rows", ["source_path"]).select(
        symbol_from_path("source_path").alias("Symbol")
    )
    listed = symbol_directory(spark, tables_dir).select(F.col("symbol").alias("Symbol"))
    counts = symbols.groupBy("Symbol").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(listed, "Symbol", "left_anti")


def duplicate_metadata_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols the directory lists more than once, with their distinct names."""
    meta = symbol_directory(spark, tables_dir)
    g = meta.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("security_name").alias("names"),
    )
    return g.where(F.col("listings") >= 2)


def symbols_in_both_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with lines in both the etfs and the stocks folder, and their line counts."""
    paths = read_table(spark, tables_dir, "price_rows", ["source_path"])
    tagged = paths.select(symbol_from_path("source_path").alias("Symbol"), folder_from_path("source_path").alias("f"))
    g = tagged.groupBy("Symbol").agg(
        F.count_if(F.col("f") == "etfs").alias("etf_rows"),
        F.count_if(F.col("f") == "stocks").alias("stock_rows"),
    )
    return g.where((F.col("etf_rows") > 0) & (F.col("stock_rows") > 0))


def history_coverage(merged: DataFrame) -> DataFrame:
    """Per symbol: first and last day, days present and the longest gap between consecutive days.

    Runs over the merged table (one row per symbol and day), so a symbol's
    window holds at most one row per calendar day of its history.
    """
    w = Window.partitionBy("Symbol").orderBy("Date")
    gaps = merged.select("Symbol", "Date", F.date_diff("Date", F.lag("Date").over(w)).alias("gap"))
    return gaps.groupBy("Symbol").agg(
        F.min("Date").alias("first_day"),
        F.max("Date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.max("gap").alias("longest_gap_days"),
    )


def symbol_history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each symbol's merged price history is."""
    merged = D.merge_deliveries(typed_lines(spark, tables_dir)).select("Symbol", "Date")
    return history_coverage(merged)
