"""Writers: dated Parquet snapshots, single-file exports and model folders."""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options for files meant for tools outside the cluster: RFC 4180 quoting
# (a quote inside a field is doubled), values written with their spaces intact.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and saved models of the jobs
    live below it, so every executor can reach them and a lost executor loses
    nothing. Only a local-mode session without the setting gets a scratch
    folder of its own; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    context = getattr(spark, "sparkContext", None) if _has_context(spark) else None
    if not d and context is not None:
        d = context.getCheckpointDir()
    if not d:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="tickwise-")
        if context is not None:
            context.setCheckpointDir(d)
            d = context.getCheckpointDir()
    return d.rstrip("/")


def _has_context(spark: SparkSession) -> bool:
    """Whether the session exposes a SparkContext (a remote client session does not)."""
    try:
        spark.sparkContext
    except Exception:
        return False
    return True


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    stamp = _dt.datetime.now().strftime("%Y%m%d-%H%M%S")
    return f"{shared_dir(spark)}/tickwise/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def source_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder below the shared one where every run of ``job`` on ``source`` keeps its tables."""
    return f"{shared_dir(spark)}/tickwise/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared folder and read it back.

    Cuts the lineage of a result that a job reads several times (fit, then
    score), so it is computed once and a lost executor re-reads the files
    instead of recomputing the whole plan.
    """
    path = f"{run_dir(spark, job)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)


def dated_name(prefix: str, run_date: _dt.date | None = None) -> str:
    """``<YYYY-MM-DD>-<prefix>.parquet``: the name of a snapshot written on ``run_date``."""
    day = run_date or _dt.date.today()
    return f"{day.isoformat()}-{prefix}.parquet"


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet; a rerun to the same path replaces it.

    By default every partition writes its own part file in parallel;
    ``files=n`` shuffles into exactly ``n`` part files first.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, files: int | None = 1, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV with a header line; by default as one part file.

    A single file is produced by one writer task, so the upstream plan should
    already be materialised (see :func:`export_csv`).
    """
    out = df.coalesce(files) if files else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV written by :func:`write_csv` back with the given schema.

    Without line breaks in its texts, a file can be read with ``multi_line=False``, in parallel.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", multi_line).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text of ``df`` holds a line break."""
    texts = [F.col(f.name).rlike("[\\r\\n]") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return bool(texts) and not df.where(F.coalesce(*[F.when(t, True) for t in texts], F.lit(False))).isEmpty()


def export_csv(spark: SparkSession, df: DataFrame, path: str, staging: str) -> DataFrame:
    """Export ``df`` as one CSV file with a header and return the file read back.

    The rows are first written in parallel to ``staging`` (Parquet), so the
    whole upstream plan runs distributed; only the final copy into one file
    runs in a single task. The file is read back in parallel unless a text
    holds a line break. A rerun overwrites the file.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(staging)  # one task reads all of it
    staged = spark.read.parquet(staging)
    write_csv(staged, path, files=1)
    return read_csv(spark, path, df.schema, multi_line=has_line_breaks(staged))
