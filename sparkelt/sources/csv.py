"""Delimited text formats and the positional parse of staged lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import null_if, split_delimited, strip_cr, unquote


@dataclass(frozen=True)
class CsvFormat:
    """Reader options: separator, optional enclosing quote, header lines to skip, null tokens."""

    sep: str = ","
    quote: str = '"'
    skip_header: int = 1
    null_if: tuple[str, ...] = ("",)

    def with_options(self, **overrides) -> "CsvFormat":
        """Per-load options override a named format."""
        values = {**self.__dict__, **overrides}
        return CsvFormat(**values)


def parse_lines(lines: DataFrame, fmt: CsvFormat) -> DataFrame:
    """Data lines (after the header) with ``_record`` (the line without a final CR), ``_nfields`` and
    ``_fields`` (unquoted text, null tokens as null). No shuffle: one pass over the scan.

    The split runs inside a one-row generator, so filters on the checked fields stay above it and
    each line is split once, not once per field reference.
    """
    data = lines.where(F.col("line_number") > F.lit(fmt.skip_header)).withColumn("_record", strip_cr(F.col("line")))
    raw = split_delimited(F.col("_record"), fmt.sep, fmt.quote)
    split = data.select("*", F.inline(F.array(F.struct(raw.alias("_raw")))))
    fields = F.transform("_raw", lambda f: null_if(unquote(f, fmt.quote), fmt.null_if))
    parsed = split.select("*", F.inline(F.array(F.struct(F.size("_raw").alias("_nfields"), fields.alias("_fields")))))
    return parsed.drop("_raw")


def split_record(record, n: int, fmt: CsvFormat = CsvFormat(null_if=())) -> list:
    """The first ``n`` fields of a record as columns: unquoted, untrimmed, empty kept as empty text;
    null past the end of a short record."""
    fields = F.transform(split_delimited(record, fmt.sep, fmt.quote), lambda f: unquote(f, fmt.quote))
    return [F.get(fields, i) for i in range(n)]
