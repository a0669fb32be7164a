"""Size estimates that decide how many tasks and files share a frame's rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType


def row_bytes(df: DataFrame) -> tuple[int, int]:
    """The number of rows and their bytes in memory, both measured in one pass. Repeated values make a file
    many times smaller than the rows that a sort or an aggregation holds."""
    fixed = 16 + 8 * len(df.columns)
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.octet_length(df[field.name]))
        elif not isinstance(field.dataType, NumericType):
            sizes.append(F.octet_length(df[field.name].cast("string")))
    width = sum((F.coalesce(size, F.lit(0)) for size in sizes), F.lit(fixed).cast("bigint"))
    rows, size = df.agg(F.count("*"), F.sum(width)).first()
    return rows, size or 0


def tasks_for(size: int, task_bytes: int, least: int = 1) -> int:
    """How many tasks share ``size`` bytes of rows so that each holds about ``task_bytes``."""
    return max(least, math.ceil(size / task_bytes))


def distinct_rows(df: DataFrame, task_bytes: int = 128 << 20) -> DataFrame:
    """``df`` without repeated rows. Equal rows meet in one of as many tasks as keep each task's rows
    at about ``task_bytes``, before any task collects different rows."""
    tasks = tasks_for(row_bytes(df)[1], task_bytes, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *df.columns).dropDuplicates()
