"""Parquet files queried in place, and file metadata columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stage import plain_path


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Query Parquet where it lies: later projections and filters reach the scan."""
    return spark.read.parquet(path)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``file_name`` (without folders) and ``file_row_number`` (position in the file, from 1)."""
    return df.withColumns({"file_name": plain_path(F.col("_metadata.file_name")),
                           "file_row_number": F.col("_metadata.row_index") + F.lit(1)})
