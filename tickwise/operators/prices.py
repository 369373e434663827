"""Typing raw price lines and attaching security names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import (
    decimal_or_null,
    finite,
    folder_from_path,
    parse_float32,
    parse_int32_volume,
    parse_iso_date,
    symbol_from_path,
    strip_space,
    whole_shares_or_null,
)
from tickwise.schemas import PRICE_COLUMNS

_RAW_PRICE = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj_Close": "adj_close"}


def type_price_lines(raw: DataFrame, keep: Sequence[str] = ("source_path", "file_mtime")) -> DataFrame:
    """Type every raw price line; unreadable text becomes null, no line is dropped.

    Output: ``source_path``, ``Symbol``, ``Date``, the five prices as double,
    ``Volume`` as bigint and ``file_mtime`` (the names in ``keep`` are copied).
    Fields are trimmed once, parsed once and checked for finiteness in
    successive projections, so no text is scanned twice.
    """
    kept = [F.col(c) for c in keep]
    trimmed = raw.select(
        *kept,
        symbol_from_path("source_path").alias("Symbol"),
        parse_iso_date("date").alias("Date"),
        *[strip_space(raw_name).alias(f"_t_{name}") for name, raw_name in _RAW_PRICE.items()],
        strip_space("volume").alias("_t_Volume"),
    )
    parsed = trimmed.select(
        *keep,
        "Symbol",
        "Date",
        *[decimal_or_null(f"_t_{name}").alias(f"_d_{name}") for name in _RAW_PRICE],
        whole_shares_or_null("_t_Volume").alias("Volume"),
    )
    cols = [F.col("source_path")] if "source_path" in keep else []
    cols += [
        F.col("Symbol"),
        F.col("Date"),
        *[finite(f"_d_{name}").alias(name) for name in _RAW_PRICE],
        F.col("Volume"),
    ]
    cols += [F.col(c) for c in keep if c != "source_path"]
    return parsed.select(*cols)


def type_price_lines_narrow(raw: DataFrame) -> DataFrame:
    """Type price lines with narrow types: text dates, 32-bit floats and integers.

    ``Date`` stays text, prices are 32-bit floats (NaN and infinities kept) and
    ``Volume`` is a 32-bit integer read from plain digits only.
    """
    return raw.select(
        symbol_from_path("source_path").alias("Symbol"),
        F.col("date").alias("Date"),
        *[parse_float32(raw_name).alias(name) for name, raw_name in _RAW_PRICE.items()],
        parse_int32_volume("volume").alias("Volume"),
    )


def security_names(meta: DataFrame) -> DataFrame:
    """The symbol directory reduced to ``Symbol`` and ``Security_Name``, unchanged."""
    return meta.select(F.col("symbol").alias("Symbol"), F.col("security_name").alias("Security_Name"))


def attach_security_names(typed: DataFrame, names: DataFrame) -> DataFrame:
    """Left join of security names on the exact symbol text.

    A symbol listed k times yields k rows; an unlisted one keeps a null name.
    No broadcast is forced: Spark broadcasts the directory when its size
    estimate is under the broadcast threshold and falls back to a shuffle join
    otherwise, and adaptive execution splits skewed symbols.
    """
    return typed.join(names, on="Symbol", how="left")


def price_table(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """The typed price table: nine columns, one row per raw line and name listing."""
    typed = type_price_lines(raw, keep=())
    return attach_security_names(typed, security_names(meta)).select(*PRICE_COLUMNS)


def price_table_narrow(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """The price table with text dates, 32-bit float prices and 32-bit volume."""
    typed = type_price_lines_narrow(raw)
    return attach_security_names(typed, security_names(meta)).select(*PRICE_COLUMNS)


def with_folder(raw: DataFrame) -> DataFrame:
    """Add the folder (text before the first '/') of each raw line's path."""
    return raw.withColumn("folder", folder_from_path("source_path"))


def checked_price_lines(raw: DataFrame) -> DataFrame:
    """Typed price lines with ``bad_fields``, the names of the fields that are null or unreadable, in field order.

    ``line`` holds the raw line where there is such a field, else null.
    """
    fields = {"Date": "date", **_RAW_PRICE, "Volume": "volume"}
    line = F.struct("source_path", *fields.values(), "file_mtime")
    typed = type_price_lines(raw.withColumn("line", line), keep=("source_path", "file_mtime", "line"))
    flags = F.array(*[F.when(F.col(name).isNull(), F.lit(field)) for name, field in fields.items()])
    checked = typed.withColumn("bad_fields", F.array_compact(flags))
    return checked.withColumn("line", F.when(F.size("bad_fields") > 0, F.col("line")))
