"""Chained loads: rows flow from one table to the next, each hop copying only rows it has not
copied before and filling its own defaults. Each hop is a file-source stream with its own
checkpoint and a Parquet file sink, which commits files exactly once through its metadata log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def copy_new_rows(spark: SparkSession, source: str, target: str, checkpoint: str,
                  defaults: Mapping[str, str] | None = None, *, columns: list[str] | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start one hop from ``source`` (a Parquet folder) to ``target``; ``defaults`` maps new
    columns to SQL expressions."""
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    if columns is not None:
        stream = stream.select(*columns)
    for name, expr in (defaults or {}).items():
        stream = stream.withColumn(name, F.expr(expr))
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
