"""Readers of the stored tables and of folders of per-symbol price CSV files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.text import url_component_decode
from tickwise.schemas import PRICE_CSV_SCHEMA

log = logging.getLogger("tickwise.sources")


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored Parquet table; ``columns`` prunes the scan to those columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet from any path, optionally only some columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def hidden_price_files(spark: SparkSession, root: str, folders: Iterable[str] = ("etfs", "stocks")) -> list[str]:
    """The ``*.csv`` files that Spark's readers pass over, since their names begin with ``_`` or a point."""
    found = []
    for folder in folders:
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{folder}/[_.]*.csv")
        files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        found += [f"{folder}/{f.getPath().getName()}" for f in files or []]
    return sorted(found)


def read_price_csv_folders(spark: SparkSession, root: str, folders: Iterable[str] = ("etfs", "stocks")) -> DataFrame:
    """Read every ``<root>/<folder>/<SYMBOL>.csv`` file as raw price lines.

    The files are read with a declared all-text schema and their header is
    checked against it (a file with reordered columns fails the read instead of
    being misread). The result has the shape of the raw price line table:
    ``source_path`` is ``<folder>/<file name>`` with the name decoded exactly as
    written, and ``file_mtime`` is the file's modification time. Files that Spark
    passes over are named in a warning.
    """
    folders = list(folders)
    if hidden := hidden_price_files(spark, root, folders):
        log.warning("not read, as their names begin with '_' or '.': %s", ", ".join(hidden))
    parts = []
    for folder in folders:
        df = (
            spark.read.schema(PRICE_CSV_SCHEMA)
            .option("header", True)
            .option("enforceSchema", False)
            .option("pathGlobFilter", "*.csv")
            .option("mode", "PERMISSIVE")
            .csv(f"{root.rstrip('/')}/{folder}")
        )
        # _metadata.file_name is URI-encoded; '+' must survive the decoding.
        name = url_component_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
        parts.append(
            df.select(
                F.concat(F.lit(f"{folder}/"), name).alias("source_path"),
                F.col("Date").alias("date"),
                F.col("Open").alias("open"),
                F.col("High").alias("high"),
                F.col("Low").alias("low"),
                F.col("Close").alias("close"),
                F.col("Adj Close").alias("adj_close"),
                F.col("Volume").alias("volume"),
                F.col("_metadata.file_modification_time").alias("file_mtime"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_symbol_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the symbol directory CSV (all columns text) with the table's column names."""
    df = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    renamed = {c: c.strip().lower().replace(" ", "_") for c in df.columns}
    return df.withColumnsRenamed(renamed)


def price_file_counts(spark: SparkSession, root: str, folders: Iterable[str] = ("etfs", "stocks")) -> DataFrame:
    """Count the ``*.csv`` files directly inside each folder of ``root``.

    Only file paths are listed (no content is read).
    """
    parts = []
    for folder in folders:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", False)
            .load(f"{root.rstrip('/')}/{folder}")
            .select("path")
        )
        parts.append(files.select(F.lit(folder).alias("folder"), "path"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("folder").agg(F.count("*").alias("files"))
