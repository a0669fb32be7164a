"""Sinks: delimited exports that read back into the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import TableSpec
from .csv import CsvFormat


def unload_csv(df: DataFrame, path: str, fmt: CsvFormat = CsvFormat(), *, overwrite: bool = False) -> None:
    """Export as delimited files with a header per file. A field is quoted when it holds the
    separator, the quote or a line break, inner quotes are doubled, null is an empty field and
    text keeps its spaces. ``overwrite`` replaces the files already in ``path``."""
    (df.write.mode("overwrite" if overwrite else "errorifexists")
     .option("header", True).option("sep", fmt.sep).option("quote", fmt.quote).option("escape", fmt.quote)
     .option("lineSep", "\n").option("nullValue", "").option("emptyValue", fmt.quote * 2)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, table: TableSpec, fmt: CsvFormat = CsvFormat()) -> DataFrame:
    """Read exported files back into the rows that were exported, line breaks within fields included.
    A file is read by one task, as it was written by one. A field that does not fit its type is an error;
    a text of one NUL character comes back as null."""
    return (spark.read.schema(table.ddl()).option("header", True).option("multiLine", True).option("mode", "FAILFAST")
            .option("sep", fmt.sep).option("quote", fmt.quote).option("escape", fmt.quote)
            .option("lineSep", "\n")  # given, or a field's first line break would be taken for it
            .option("nullValue", "\0").option("emptyValue", "")  # apart, so that empty text is not null
            .csv(path))
