"""Shared inputs of the jobs: a stage kept as two tables, and the load ledger."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.load import LoadTarget
from ..tables import read_table
from ..workspace import new_workspace, table_path


@dataclass
class Stage:
    files: DataFrame
    lines: DataFrame


def stage(spark: SparkSession, data_dir: str) -> Stage:
    return Stage(read_table(spark, data_dir, "stage_files"), read_table(spark, data_dir, "stage_lines"))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_ledger")


def load_target(spark: SparkSession, job: str, schema_name: str, table_name: str,
                workspace: str | None = None) -> LoadTarget:
    ws = workspace or new_workspace(spark, job)
    return LoadTarget(table=table_path(ws, table_name), quarantine=table_path(ws, f"{table_name}_quarantine"),
                      reports=table_path(ws, f"{table_name}_load_report"), ledger=table_path(ws, "load_ledger"),
                      schema_name=schema_name, table_name=table_name)


def record_failure(spark: SparkSession, job: str, error: str, **details) -> None:
    """Keep what stopped a statement that wrote nothing, in the job's ``run_errors`` table."""
    row = {"job": job, "error": error, "failed_at": datetime.now(timezone.utc).replace(tzinfo=None), **details}
    types = {"failed_at": "timestamp_ntz"} | {name: "bigint" for name, value in details.items() if isinstance(value, int)}
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in row)
    spark.createDataFrame([tuple(row.values())], schema).write.parquet(table_path(new_workspace(spark, job), "run_errors"))


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def utc(ts: str):
    """A zoneless UTC timestamp literal."""
    return F.lit(ts).cast("timestamp_ntz")
