"""Strict text-to-number parsing as column expressions.

Spark's own casts are lenient in places (they trim tabs, accept '1.' or
'1e3' for doubles) and, under ANSI mode, raise on bad input.  These
expressions check the exact accepted shape with a regular expression and
convert with ``try_cast``, so bad text becomes null and never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: an optionally signed run of ASCII digits; the same with an
# optional fractional part; the decimal form with surrounding spaces.
# They end in \z, since $ also matches before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
MINUS_INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
PADDED_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally, for ``split``."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def parse_long(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    """Signed 64-bit integer from text of digits with an optional sign; else null.

    ``pattern`` narrows the accepted shape (for example no '+' sign).
    Values beyond the 64-bit range are null as well.
    """
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Double from 'digits[.digits]' with an optional sign and nothing else; else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_padded_decimal(text: Column) -> Column:
    """Double from a decimal number with optional surrounding spaces; else null."""
    return F.when(text.rlike(PADDED_DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def to_double(col: Column, is_text: bool) -> Column:
    """A numeric or text column as double; text is parsed with ``parse_padded_decimal``."""
    return parse_padded_decimal(col) if is_text else col.cast("double")
