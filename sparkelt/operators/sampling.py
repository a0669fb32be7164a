"""Seeded, repeatable sampling of rows and of whole files, and group shares.

The keep decision hashes the seed with the row's values (or the file's path), so identical rows
share it and the result does not depend on partitioning, reruns or cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import stored

UNIT = float(1 << 53)  # the upper 53 bits of a 64-bit hash, scaled to [0, 1)


def hash_unit(cols: Sequence[Column | str], seed: int) -> Column:
    """A value in [0, 1) determined by the seed and the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(UNIT)


def sample_rows(df: DataFrame, percent: float, seed: int, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``percent``/100, decided by the seed and its values."""
    return df.where(hash_unit(list(keys) if keys else df.columns, seed) < F.lit(percent / 100.0))


def sample_files(files: DataFrame, percent: float, seed: int) -> DataFrame:
    """Keep each file with probability ``percent``/100, decided by the seed and its path; callers
    then read only the lines of the chosen files."""
    return files.where(hash_unit(["file_path"], seed) < F.lit(percent / 100.0))


def group_share(df: DataFrame, keys: Sequence[str], count_name: str = "row_count",
                share_name: str = "share_pct") -> DataFrame:
    """Each group's row count and percentage of all rows. The total is taken over the grouped
    result (one row per group), never over the rows themselves."""
    counts = df.groupBy(*keys).agg(F.count("*").alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn(share_name, F.lit(100.0) * F.col(count_name) / total)


def linked_sample(root: DataFrame, key: str, percent: float, seed: int, links: Sequence[tuple[DataFrame, str, str]]) -> list[DataFrame]:
    """A sample of ``root`` by its key, and of every linked table the rows that belong to it: each of
    ``links`` is a table, its column that refers to the table before it, and its own key. Each table is
    stored, and only the keys of one decide about the next, so joins on the samples find what joins on the
    full tables would."""
    tables = [stored(sample_rows(root, percent, seed, [key]), "linked_sample")]
    for table, reference, own_key in links:
        parents = tables[-1].select(F.col(key).alias(reference)).distinct()
        tables.append(stored(table.join(parents, reference, "left_semi").select(*table.columns), "linked_sample"))
        key = own_key
    return tables
