"""Column functions for delimited text: splitting, unquoting, null tokens and typed reads.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits: the only text accepted as an integer.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number with a point as separator; no exponent, no decimal comma.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strip_cr(line: Column) -> Column:
    """Drop one final carriage return (Windows line ends)."""
    return F.regexp_replace(line, "\r$", "")


def split_delimited(line: Column, sep: str = ",", quote: str = '"') -> Column:
    """Split at every separator that lies outside quotes; returns the raw fields, quotes kept.
    A line without a quote takes a plain split; only quoted lines pay for the look-ahead."""
    s, q = re.escape(sep), re.escape(quote)
    pattern = f"{s}(?=(?:[^{q}]*{q}[^{q}]*{q})*[^{q}]*$)"
    return F.when(F.instr(line, quote) == 0, F.split(line, s, -1)).otherwise(F.split(line, pattern, -1))


def unquote(field: Column, quote: str = '"') -> Column:
    """Remove enclosing quotes and read a doubled quote inside them as one quote."""
    enclosed = field.startswith(quote) & field.endswith(quote) & (F.length(field) >= 2)
    inner = F.substring(field, 2, 1 << 30)
    inner = F.substr(inner, F.lit(1), F.length(inner) - 1)
    return F.when(enclosed, F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(field)


def null_if(value: Column, tokens: Sequence[str]) -> Column:
    """Null when the text equals one of the null tokens."""
    if not tokens:
        return value
    return F.when(value.isin(list(tokens)), F.lit(None).cast("string")).otherwise(value)


def to_bigint(value: Column) -> Column:
    """The integer the text holds (spaces trimmed), else null."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def to_decimal0(value: Column) -> Column:
    """Text to decimal(38,0), rounding half away from zero; null unless a plain decimal number."""
    trimmed = F.trim(value)
    exact = trimmed.try_cast("decimal(38,12)")
    return F.when(trimmed.rlike(DECIMAL_TEXT), F.round(exact, 0).cast("decimal(38,0)"))
