"""Parsing of raw text fields into typed columns.

All parsers are plain Spark SQL expressions, so they run inside whole-stage
codegen and never fail a job: text that does not fit the grammar becomes null.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as price and volume fields write it: optional sign, digits
# with an optional point and fraction (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Calendar date as the price files write it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Words that a 32-bit float field may hold besides decimal numbers.
FLOAT_WORD_PATTERN = r"(?i)^([+-]?(inf|infinity)|nan)\z"

# Integer part of a plain (non-exponent) number, as the narrow volume type reads it.
PLAIN_INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"

# White space characters trimmed from the fields of price files: those of ASCII and of Unicode.
WHITE_SPACE = " \t\n\r\f\u000b\u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends of a text column."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def finite(c: Column | str) -> Column:
    """The value if it is a finite double, else null."""
    return _finite(_col(c))


def decimal_or_null(trimmed: Column | str) -> Column:
    """Already trimmed text to double if it is a decimal number (may be infinite on overflow)."""
    t = _col(trimmed)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_shares_or_null(trimmed: Column | str) -> Column:
    """Already trimmed text to a 64-bit whole number, truncated toward zero, or null."""
    t = _col(trimmed)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    # With an exponent, the point is moved within the digits; what then stands before it is the whole part.
    before, after = F.regexp_extract(t, "^[+-]?([0-9]*)", 1), F.regexp_extract(t, r"\.([0-9]*)", 1)
    digits = F.ltrim(F.concat(before, after), F.lit("0"))
    moved = F.regexp_extract(t, "[eE](.*)", 1).try_cast("double") + F.length(before) - (F.length(before) + F.length(after) - F.length(digits))
    kept = F.rpad(digits, F.least(moved, F.lit(20)).cast("int"), F.lit("0"))
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    shifted = F.when((moved <= 0) | (digits == ""), F.lit(0).cast("bigint")).otherwise(F.concat(sign, kept).try_cast("decimal(38,0)").try_cast("bigint"))
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("decimal(38,0)").try_cast("bigint"))
    return F.when(t.rlike(DECIMAL_PATTERN), F.when(t.rlike("[eE]"), shifted).otherwise(plain))


def parse_decimal(c: Column | str) -> Column:
    """Text to double: null unless the trimmed text is a finite decimal number."""
    return _finite(decimal_or_null(strip_space(c)))


def parse_volume(c: Column | str) -> Column:
    """Text to a whole number of shares (bigint), truncated toward zero.

    The number is read exactly as a decimal, so '123.9' gives 123 and
    '1.2345e+06' gives 1234500; values outside the 64-bit range give null.
    """
    return whole_shares_or_null(strip_space(c))


def parse_iso_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' text naming a real day to a date; anything else to null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_float32(c: Column | str) -> Column:
    """Text to the nearest 32-bit float; NaN and infinity words are kept."""
    t = strip_space(c)
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(FLOAT_WORD_PATTERN)
    return F.when(ok, t.try_cast("float"))


def parse_int32_volume(c: Column | str) -> Column:
    """Text to a 32-bit volume: plain digits, fraction dropped, no exponent."""
    t = strip_space(c)
    whole = F.regexp_extract(t, PLAIN_INTEGER_PATTERN, 1)
    return F.when(t.rlike(PLAIN_INTEGER_PATTERN), whole.try_cast("int"))


def symbol_from_path(c: Column | str) -> Column:
    """File name after the last '/' without its final '.csv'; '' if not a .csv path."""
    return F.regexp_extract(_col(c), r"([^/]*)\.csv\z", 1)


def folder_from_path(c: Column | str) -> Column:
    """Text before the first '/' of a path."""
    return F.substring_index(_col(c), "/", 1)


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the Unicode database."""
    src = []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
    dst = [str(unicodedata.digit(ch)) for ch in src]
    return "".join(src), "".join(dst)


_UNICODE_DIGITS, _ASCII_DIGITS = _decimal_digit_tables()


def ascii_digits(c: Column | str) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    text = _col(c)
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(F.translate(text, _UNICODE_DIGITS, _ASCII_DIGITS))


def parse_request_number(c: Column | str) -> Column:
    """A request value to a finite double, or null.

    Surrounding white space is ignored and any Unicode decimal digit counts by
    its value; 'nan', 'inf', '1,000', '12k' and overflowing exponents give null.
    """
    t = ascii_digits(strip_space(c))
    return _finite(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def url_component_decode(c: Column | str) -> Column:
    """Decode one query-string component: '+' is a space, %XX a byte, bytes UTF-8.

    A '%' that does not start a two-digit hex escape is kept as it stands, and
    invalid UTF-8 byte runs become U+FFFD.
    """
    text = _col(c)
    escaped = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    # Most components have nothing to decode, and decoding takes far longer than looking.
    plain = ~F.contains(text, F.lit("%")) & ~F.contains(text, F.lit("+")) & F.is_valid_utf8(text)
    return F.when(plain, text).otherwise(F.try_url_decode(escaped))


def query_param(query: Column | str, name: str) -> Column:
    """Decoded value of the first '&'-separated piece whose decoded name equals ``name``.

    A piece without '=' has an empty value. Null if no piece has that name or
    the query is null.
    """
    pieces = F.split(_col(query), "&", -1)

    def piece_name(p: Column) -> Column:
        return url_component_decode(F.substring_index(p, "=", 1))

    def piece_value(p: Column) -> Column:
        after = F.substring(p, F.locate("=", p) + 1, F.length(p))
        return F.when(F.locate("=", p) > 0, url_component_decode(after)).otherwise(F.lit(""))

    hits = F.filter(pieces, lambda p: piece_name(p) == F.lit(name))
    # The first hit is bound to a name, so that it is searched for once.
    return F.get(F.transform(F.slice(hits, 1, 1), piece_value), 0)
