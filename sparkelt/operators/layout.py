"""Table layouts that let filters read less: files clustered by key ranges, or directories
per derived key.

File counts follow the size of the rows in memory. A key holding more rows than one file should take is spread
over several files by a secondary column, so no write task receives a hot key whole; files of
other keys keep strictly non-overlapping key ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..partitioning import row_bytes, tasks_for
from ..workspace import stored

#: Of rows in memory, where the write sorts them; files are smaller.
TARGET_FILE_BYTES = 256 << 20
MIN_FILES = 8


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], *, spread_by: Sequence[str] = (),
                    files: int | None = None, target_bytes: int = TARGET_FILE_BYTES,
                    mode: str = "errorifexists") -> None:
    """Write ``df`` range-partitioned and sorted by ``keys``: each file covers a narrow key range
    and files of different key values never overlap.

    A key value with more rows than ``target_bytes`` hold in memory is split further by
    ``spread_by``, so no write task receives a hot key whole. The counts come from one aggregation
    over the keys (partial aggregation, a row per key value); at most ``bytes / target_bytes`` key
    values can be that large, so the list of hot keys is bounded and broadcast.
    """
    total, size = row_bytes(df)
    n = files or tasks_for(size, target_bytes, MIN_FILES)
    columns = df.columns
    ordered: list[Column] = [F.col(k) for k in keys]
    if spread_by:
        counts = stored(df.groupBy(*keys).agg(F.count("*").alias("_n")), "key_counts")
        per_file = max(1, math.ceil(total * target_bytes / max(size, 1)))
        hot = counts.where(F.col("_n") > per_file).select(*keys, F.lit(True).alias("_hot"))
        df = df.join(F.broadcast(hot), list(keys), "left")
        df = df.withColumn("_spread", F.when(F.col("_hot"), F.struct(*spread_by)))
        ordered.append(F.col("_spread"))
    out = df.repartitionByRange(n, *ordered).sortWithinPartitions(*ordered)
    out.select(*columns).write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, key: str, derive: Column, *, cluster: Sequence[str] = (),
                      files: int | None = None, target_bytes: int = TARGET_FILE_BYTES,
                      mode: str = "errorifexists") -> None:
    """Store a derived key as a column and lay out one directory per value, so filters on it
    prune whole directories. Range partitioning on the key and the ``cluster`` columns spreads a large
    key value over several tasks, each of which sorts about ``target_bytes`` in memory; let these columns
    together tell rows apart, so that no value is too large."""
    n = files or tasks_for(row_bytes(df)[1], target_bytes, MIN_FILES)
    keyed = df.withColumn(key, derive)
    (keyed.repartitionByRange(n, key, *cluster).sortWithinPartitions(key, *cluster)
     .write.mode(mode).partitionBy(key).parquet(path))
