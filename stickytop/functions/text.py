"""Column expressions for the fixed-layout text records the jobs exchange.

The records are tab-separated lines with no quoting and no header. These helpers
reproduce the field rules the jobs rely on, entirely with built-in Spark
expressions so that they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what a Java-style trim removes at both ends
# (space, tab, carriage return, line feed and the other control characters).
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# An integer literal: optional sign followed by ASCII digits, nothing else.
# (\A and \z anchor at the very ends; "$" would also match before a final
# line break.)
INT_LITERAL = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tabs(line: Column | str) -> Column:
    """Split on every tab, keeping empty fields, including trailing ones."""
    return F.split(_col(line), "\t", -1)


def split_tabs_dropping_trailing(line: Column | str) -> Column:
    """Split on tabs after removing trailing empty fields (trailing tabs)."""
    return F.split(F.regexp_replace(_col(line), r"\t+\z", ""), "\t", -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field of a split line; null when absent (never raises)."""
    return F.get(fields, i)


def control_trim(c: Column | str) -> Column:
    """Trim every character from U+0000 to U+0020 at both ends.

    Spark's plain ``trim`` removes spaces only, so carriage returns and other
    control characters would survive it.
    """
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts twice."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("long")


def parse_int32(c: Column | str) -> Column:
    """Parse a signed 32-bit decimal integer literal, as written.

    Accepts an optional sign and ASCII digits (leading zeros allowed). Anything
    else, including padding, fractions and out-of-range values, gives null.
    """
    c = _col(c)
    return F.when(c.rlike(INT_LITERAL), c.try_cast("int")).cast("long")


def is_int32(c: Column | str) -> Column:
    """True when ``parse_int32`` succeeds; false (never null) otherwise."""
    return F.coalesce(parse_int32(c).isNotNull(), F.lit(False))


def has_non_ascii(c: Column | str) -> Column:
    """True when the text holds a character above U+007F."""
    return _col(c).rlike(r"[^\x00-\x7F]")
