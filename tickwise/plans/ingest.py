"""Ingest: raw price lines and the symbol directory to the typed price table.

Each public function of the form ``f(spark, tables_dir)`` is a complete job
over the stored source tables in ``tables_dir`` (``price_rows``,
``symbol_meta``) and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.text import folder_from_path, parse_volume, symbol_from_path
from tickwise.operators import prices as P
from tickwise.schemas import PRICE_COLUMNS
from tickwise.sources.sinks import dated_name, run_dir, source_dir, write_parquet
from tickwise.sources.tables import read_table
from tickwise.sources.versions import replace

RAW_COLUMNS = ["source_path", "date", "open", "high", "low", "close", "adj_close", "volume"]


def raw_lines(
    spark: SparkSession, tables_dir: str, with_mtime: bool = False, where: Column | None = None
) -> DataFrame:
    """The raw price lines, pruned to the columns a job needs.

    ``where`` is applied at the scan (pushed down to Parquet).
    """
    cols = RAW_COLUMNS + (["file_mtime"] if with_mtime else [])
    df = read_table(spark, tables_dir, "price_rows", cols)
    if where is not None:
        df = df.where(where)
    return df


def symbol_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol directory pruned to symbol and security name."""
    return read_table(spark, tables_dir, "symbol_meta", ["symbol", "security_name"])


def build_price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed price table (not stored)."""
    return P.price_table(raw_lines(spark, tables_dir), symbol_directory(spark, tables_dir))


def run_ingest(
    prices: DataFrame,
    out_dir: str,
    run_date: _dt.date | None = None,
    prefix: str = "prices",
) -> str:
    """Store a price table as ``<out_dir>/<YYYY-MM-DD>-<prefix>.parquet``.

    A rerun on the same day overwrites that snapshot. Returns its path.
    """
    path = f"{out_dir.rstrip('/')}/{dated_name(prefix, run_date)}"
    return write_parquet(prices, path)


# --- jobs over the source tables -------------------------------------------


def ingest_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price lines of both folders as one typed table with security names.

    The table is stored as the snapshot of the day and returned as read back. A
    rerun on the same day takes its place.
    """
    return replace(build_price_table(spark, tables_dir), source_dir(spark, "prices", tables_dir), dated_name("prices"))


def ingest_reference_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price table with narrow types (text dates, 32-bit floats and integers), stored as a dated snapshot."""
    table = P.price_table_narrow(raw_lines(spark, tables_dir), symbol_directory(spark, tables_dir))
    path = run_ingest(table, run_dir(spark, "ingest-narrow"), prefix="prices-narrow")
    return spark.read.parquet(path)


def cast_price_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed: path, symbol, date, five prices, volume and delivery time."""
    return P.type_price_lines(raw_lines(spark, tables_dir, with_mtime=True))


def volume_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-null volume text and the whole number of shares it denotes."""
    texts = read_table(spark, tables_dir, "price_rows", ["volume"]).where(F.col("volume").isNotNull()).distinct()
    return texts.select(F.col("volume").alias("volume_text"), parse_volume("volume").alias("Volume"))


def scan_symbol_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol directory reduced to ``Symbol`` and ``Security_Name``, rows unchanged."""
    return P.security_names(symbol_directory(spark, tables_dir))


def source_file_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct price file path with its folder and symbol."""
    paths = read_table(spark, tables_dir, "price_rows", ["source_path"]).distinct()
    return paths.select(
        "source_path",
        folder_from_path("source_path").alias("folder"),
        symbol_from_path("source_path").alias("Symbol"),
    )


def source_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct price files per folder."""
    paths = read_table(spark, tables_dir, "price_rows", ["source_path"])
    return (
        paths.select(folder_from_path("source_path").alias("folder"), "source_path")
        .groupBy("folder")
        .agg(F.count_distinct("source_path").alias("files"))
    )


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the typed price table."""
    table = build_price_table(spark, tables_dir)
    return table.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(table.columns)).alias("columns"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the typed price table ordered by its nine columns.

    Spark plans this as a distributed top-k: each task keeps its best ``n`` rows.
    """
    table = build_price_table(spark, tables_dir)
    return table.orderBy(*[F.col(c).asc_nulls_last() for c in PRICE_COLUMNS]).limit(n)
