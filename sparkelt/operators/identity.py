"""Generated row numbers (autoincrement) without a global window over rows.

Rows are grouped into ordered buckets, buckets are counted, the counts' prefix sums give each
bucket's offset, and a row number inside the bucket finishes the job. Only the bucket table (one
row per bucket) passes through an unpartitioned window; every row-level step is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ..workspace import stored

BUCKET_ROWS = 1 << 20


def _bucket(df: DataFrame, order_by: Sequence[str], width: int) -> list[Column]:
    last = order_by[-1]
    if isinstance(df.schema[last].dataType, IntegralType):
        return [F.col(c) for c in order_by[:-1]] + [F.floor(F.col(last) / F.lit(width)).alias("_b")]
    return [F.col(c) for c in order_by]


def with_identity(df: DataFrame, name: str, order_by: Sequence[str], *, start: int = 1, step: int = 1,
                  after: Column | int | None = None, bucket_width: int = BUCKET_ROWS) -> DataFrame:
    """Add ``name``: ``start, start+step, ...`` in ``order_by`` order, continuing after ``after``
    (the last number already used, e.g. a scalar subquery over the existing table)."""
    keyed = df.withColumn("_bkt", F.struct(*_bucket(df, order_by, bucket_width)))
    counts = keyed.groupBy("_bkt").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bkt", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bkt").orderBy(*order_by))
    first = F.lit(start) if after is None else (
        (after if isinstance(after, Column) else F.lit(after)) + F.lit(step))
    base = F.coalesce(first, F.lit(start))
    numbered = keyed.join(stored(offsets, "number_offsets"), "_bkt").withColumn(
        name, (base + F.lit(step) * (F.col("_before") + within - 1)).cast("bigint"))
    return numbered.drop("_bkt", "_before")
