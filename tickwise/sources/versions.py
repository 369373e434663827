"""Stored tables that change as a whole: new files first, then one switch to them.

A folder holds data folders, which are never changed once written, and a small
table ``versions`` that names the current data folder of each part of each table.
A run writes its data folders and then adds a version. Readers take the newest
one, so they never see half a run, and a run that stops halfway leaves files that
nothing refers to. A part that a run doesn't touch keeps its files.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "version long, name string, part int, folder string"


@dataclasses.dataclass
class Version:
    """The current data folder of each ``(table name, part)`` below ``root``."""

    root: str
    number: int
    folders: dict[tuple[str, int], str]

    def read(self, spark: SparkSession, name: str, schema, parts: set[int] | None = None) -> DataFrame:
        """A table, or some of its parts; without rows if none of them is stored."""
        paths = [f"{self.root}/{folder}/part={part}" for (n, part), folder in sorted(self.folders.items()) if n == name and (parts is None or part in parts)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest(spark: SparkSession, root: str) -> Version:
    """The newest version below ``root``; number 0 without tables if there is none."""
    root = root.rstrip("/")
    try:
        versions = spark.read.schema(_SCHEMA).parquet(f"{root}/versions")
        rows = versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).collect()  # one row per part
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return Version(root, rows[0]["version"] if rows else 0, {(r["name"], r["part"]): r["folder"] for r in rows})


def new_folder(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex}"


def write(rows: DataFrame, root: str, name: str) -> str:
    """Write rows with their ``part`` number to a new data folder, which no version names yet."""
    folder = new_folder(name)
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{root.rstrip('/')}/{folder}")
    return folder


def switch(spark: SparkSession, before: Version, folders: dict[tuple[str, int], str]) -> Version:
    """Make the next version: ``before`` with some parts in other folders.

    Fails if another run has made that version in the meantime.
    """
    after = Version(before.root, before.number + 1, before.folders | folders)
    rows = [(name, part, folder) for (name, part), folder in after.folders.items()]
    table = spark.createDataFrame(rows, "name string, part int, folder string").coalesce(1)
    table.write.mode("error").parquet(f"{after.root}/versions/version={after.number}")
    return after


def replace(table: DataFrame, root: str, name: str) -> DataFrame:
    """Store a whole table under ``name`` in place of what stood there, and read it back."""
    spark = table.sparkSession
    folder = new_folder(name)
    table.write.parquet(f"{root.rstrip('/')}/{folder}/part=0")
    return switch(spark, newest(spark, root), {(name, 0): folder}).read(spark, name, table.schema)
