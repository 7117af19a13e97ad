"""Text formatting for outbound files: trimmed fields, amount masks and date masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(value: Column | str, leading_zero: bool = True) -> Column:
    """A decimal as plain text with at most two decimals and no trailing zeros or point.

    100.00 gives '100' and -0.50 '-0.5'. Without ``leading_zero`` a zero integer part is dropped
    (0.50 gives '.5', -0.50 '-.5'); zero stays '0'.
    """
    raw = _col(value).cast(T.DecimalType(38, 2)).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(raw, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    trimmed = F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
    if not leading_zero:
        trimmed = F.regexp_replace(trimmed, r"^(-?)0\.", "$1.")
    return trimmed


def integer_text(value: Column | str) -> Column:
    return _col(value).cast("bigint").cast("string")


def feed_text(value: Column | str, trim: bool = True, separator: str = "|", one_line: bool = False) -> Column:
    """A string field for a separated file: optionally trimmed, separators (and line breaks) replaced by spaces."""
    c = _col(value)
    if trim:
        c = F.trim(c)
    if one_line:
        c = F.translate(c, "\r\n", "  ")
    return F.replace(c, F.lit(separator), F.lit(" "))


def null_as_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def capture(value: Column | str, pattern: str, group: int = 1) -> Column:
    """One regex group, NULL when the pattern does not match."""
    c = _col(value)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))
