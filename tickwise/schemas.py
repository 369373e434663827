"""Column names and schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Header of one per-symbol price CSV file, in file order.
PRICE_CSV_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

PRICE_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PRICE_CSV_COLUMNS])

# Raw price lines: one row per line of a per-symbol CSV file.
RAW_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("open", T.StringType(), True),
        T.StructField("high", T.StringType(), True),
        T.StructField("low", T.StringType(), True),
        T.StructField("close", T.StringType(), True),
        T.StructField("adj_close", T.StringType(), True),
        T.StructField("volume", T.StringType(), True),
        T.StructField("file_mtime", T.TimestampType(), True),
    ]
)

RAW_VALUE_FIELDS = ["date", "open", "high", "low", "close", "adj_close", "volume"]

PRICE_FIELDS = ["Open", "High", "Low", "Close", "Adj_Close"]

# The typed price table.
PRICE_COLUMNS = ["Symbol", "Security_Name", "Date", *PRICE_FIELDS, "Volume"]

# The feature table: the price table plus the two rolling features.
FEATURE_NAMES = ["vol_moving_avg", "adj_close_rolling_med"]
FEATURE_COLUMNS = [*PRICE_COLUMNS, *FEATURE_NAMES]

FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("Symbol", T.StringType(), True),
        T.StructField("Security_Name", T.StringType(), True),
        T.StructField("Date", T.DateType(), True),
        *[T.StructField(c, T.DoubleType(), True) for c in PRICE_FIELDS],
        T.StructField("Volume", T.LongType(), True),
        T.StructField("vol_moving_avg", T.DoubleType(), True),
        T.StructField("adj_close_rolling_med", T.DoubleType(), True),
    ]
)

LABEL = "Volume"

# Prediction request log.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("query", T.StringType(), True),
    ]
)
