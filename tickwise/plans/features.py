"""Feature jobs: the rolling volume and price features of the price table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import deliveries as D
from tickwise.operators import prices as P
from tickwise.operators import rolling as R
from tickwise.plans.ingest import build_price_table, raw_lines, run_ingest, symbol_directory
from tickwise.schemas import FEATURE_COLUMNS
from tickwise.sources.sinks import dated_name, export_csv, run_dir, write_parquet

# The rolling features as one SQL statement over a view of the price table.
# Lines are first reduced to one row per (Symbol, Date, Adj_Close) so repeated
# lines are counted, not carried, through the window; the exact median weighs
# each value by its count. The window runs per symbol and 366-day bucket, the
# last 29 days of a bucket repeated in the next one as context, so no task
# holds a whole symbol history.
FEATURES_SQL = """
WITH cells AS (
  SELECT Symbol, Date, Adj_Close,
         sum(CAST(Volume AS DOUBLE)) AS vol_sum,
         count(Volume) AS vol_n,
         count(*) AS n,
         unix_date(Date) AS dn,
         floor(unix_date(Date) / 366) AS bucket
  FROM {prices}
  GROUP BY Symbol, Date, Adj_Close
),
parts AS (
  SELECT *, explode(CASE WHEN pmod(dn, 366) >= 337 THEN array(bucket, bucket + 1) ELSE array(bucket) END) AS part
  FROM cells
),
framed AS (
  SELECT Symbol, Date, Adj_Close, dn, bucket, part,
         try_divide(sum(vol_sum) OVER w, sum(vol_n) OVER w) AS vol_moving_avg,
         percentile(Adj_Close, 0.5, n) OVER w AS adj_close_rolling_med
  FROM parts
  WINDOW w AS (PARTITION BY Symbol, part ORDER BY dn RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT p.Symbol, p.Security_Name, p.Date, p.Open, p.High, p.Low, p.Close, p.Adj_Close, p.Volume,
       f.vol_moving_avg, f.adj_close_rolling_med
FROM {prices} AS p
LEFT JOIN (SELECT * FROM framed WHERE dn IS NULL OR part = bucket) AS f
  ON p.Symbol = f.Symbol AND p.Date <=> f.Date AND p.Adj_Close <=> f.Adj_Close
"""


def feature_table(prices: DataFrame) -> DataFrame:
    """The price table plus ``vol_moving_avg`` and ``adj_close_rolling_med``."""
    return R.add_rolling_features(prices).select(*FEATURE_COLUMNS)


def run_features(
    spark: SparkSession,
    prices_path: str,
    out_dir: str,
    run_date: _dt.date | None = None,
    files: int | None = None,
) -> str:
    """Read a stored price table, add the features and store the feature table.

    Written as ``<out_dir>/<YYYY-MM-DD>-features.parquet``, in parallel part
    files, or as exactly ``files`` files when asked (``files=1``: one file).
    """
    path = f"{out_dir.rstrip('/')}/{dated_name('features', run_date)}"
    return write_parquet(feature_table(spark.read.parquet(prices_path)), path, files=files)


def stored_feature_table(spark: SparkSession, tables_dir: str, files: int | None = None) -> str:
    """Ingest and feature jobs in sequence; returns the path of the stored feature table."""
    out = run_dir(spark, "features")
    prices_path = run_ingest(build_price_table(spark, tables_dir), out)
    return run_features(spark, prices_path, out, files=files)


def features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed from the source tables, not stored."""
    return feature_table(build_price_table(spark, tables_dir))


def merged_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged price table: latest delivery per (Symbol, Date)."""
    return D.merge_deliveries(P.type_price_lines(raw_lines(spark, tables_dir, with_mtime=True)))


def merged_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling features over the merged price table (one row per symbol and day)."""
    return R.add_rolling_features(merged_prices(spark, tables_dir), unique_key=True)


# --- jobs over the source tables -------------------------------------------


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table: prices ingested and stored, features added and stored."""
    return spark.read.parquet(stored_feature_table(spark, tables_dir))


def feature_table_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed by one SQL statement over the price table as a view."""
    return spark.sql(FEATURES_SQL, prices=build_price_table(spark, tables_dir))


def rolling_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price row: its frame's adjusted closes, ascending, and their median."""
    prices = build_price_table(spark, tables_dir).select("Symbol", "Date", "Adj_Close")
    return R.add_rolling_price_list(prices)


def rolling_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price row: a middle-rank adjusted close of its frame."""
    prices = build_price_table(spark, tables_dir).select("Symbol", "Date", "Adj_Close")
    return R.add_rolling_median_approx(prices)


def volume_moving_avg_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean volume over each symbol's last 30 trading rows of the merged table."""
    merged = merged_prices(spark, tables_dir).select("Symbol", "Date", "Volume")
    return R.add_trailing_rows_average(merged)


def features_for_dates(
    spark: SparkSession,
    tables_dir: str,
    from_date: str = "2020-01-01",
    to_date: str = "2020-12-31",
    days: int = R.FRAME_DAYS,
) -> DataFrame:
    """Feature rows dated ``from_date`` through ``to_date``, frames reaching back before the range.

    Only lines dated within the range or the ``days - 1`` days before it are
    read: ISO date text sorts like the date, so the range is pushed to the scan
    as a text predicate.
    """
    lo = (_dt.date.fromisoformat(from_date) - _dt.timedelta(days=days - 1)).isoformat()
    raw = raw_lines(spark, tables_dir, where=(F.col("date") >= lo) & (F.col("date") <= to_date))
    prices = P.price_table(raw, symbol_directory(spark, tables_dir))
    feats = feature_table(prices)
    return feats.where(F.col("Date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))


def latest_symbol_features(spark: SparkSession, tables_dir: str, days: int = R.FRAME_DAYS) -> DataFrame:
    """Each symbol's most recent day of the merged table with volume and features.

    Only the frame of that day is needed, so the window runs over each
    symbol's last ``days`` calendar days instead of its whole history.
    """
    merged = merged_prices(spark, tables_dir).select("Symbol", "Date", "Volume", "Adj_Close")
    last = merged.groupBy("Symbol").agg(F.max("Date").alias("_last"))
    recent = merged.join(last, "Symbol").where(F.col("Date") >= F.date_sub("_last", days - 1))
    feats = R.add_rolling_features(recent, unique_key=True, days=days).where(F.col("Date") == F.col("_last"))
    return feats.select("Symbol", "Date", "Volume", "vol_moving_avg", "adj_close_rolling_med")


def export_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table exported as one CSV file with a header, read back."""
    out = run_dir(spark, "export")
    return export_csv(spark, features_frame(spark, tables_dir), f"{out}/features.csv", f"{out}/staging")

