"""Operational reports over log tables: loads, ingestion errors and backlog, task runs, storage,
query usage and compute usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GIB = float(1 << 30)


def load_history(ledger: DataFrame, schema_name: str, table_name: str, errors_only: bool = True,
                 since: Column | None = None) -> DataFrame:
    """Loads into one table, newest first (by load time, then load id); with ``since`` only those
    from that time on."""
    rows = ledger.where((F.col("schema_name") == schema_name) & (F.col("table_name") == table_name))
    if errors_only:
        rows = rows.where(F.col("error_count") > 0)
    if since is not None:
        rows = rows.where(F.col("last_load_time") >= since)
    return rows.orderBy(F.col("last_load_time").desc(), F.col("load_id").desc())


def backlog(pending: DataFrame) -> DataFrame:
    """One row: pending files, their bytes (0 when none) and the oldest modification time."""
    return pending.agg(F.count("*").alias("pending_files"),
                       F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("pending_bytes"),
                       F.min("modified_at").alias("oldest_pending"))


def run_history(runs: DataFrame, name: str, start: Column, end: Column, limit: int) -> DataFrame:
    """The latest ``limit`` runs of one task scheduled in ``[start, end)`` (a top-k report)."""
    chosen = runs.where((F.col("name") == name) & (F.col("scheduled_time") >= start) & (F.col("scheduled_time") < end))
    return chosen.orderBy(F.col("scheduled_time").desc(), F.col("run_id").desc()).limit(limit)


def storage_report(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Bytes in GiB per table with their total, largest first; with ``by`` (for example
    ``["table_catalog"]``), the sums per group instead."""
    kinds = ("active", "time_travel", "failsafe")
    if by:
        sums = metrics.groupBy(*by).agg(*[(F.sum(f"{k}_bytes") / F.lit(GIB)).alias(f"{k}_gib") for k in kinds])
        total = F.col("active_gib") + F.col("time_travel_gib") + F.col("failsafe_gib")
        return sums.withColumn("total_gib", total).orderBy(F.col("total_gib").desc(), *by)
    gib = {c: F.col(f"{c}_bytes") / F.lit(GIB) for c in kinds}
    return (metrics.select("id", "table_catalog", "table_schema", "table_name", "is_transient", "deleted",
                           *[v.alias(f"{k}_gib") for k, v in gib.items()])
            .withColumn("total_gib", F.col("active_gib") + F.col("time_travel_gib") + F.col("failsafe_gib"))
            .orderBy(F.col("total_gib").desc(), F.col("id")))


def usage(log: DataFrame, by: str, measure: str, count_name: str, sum_name: str) -> DataFrame:
    """Count and sum per group (null is its own group)."""
    return log.groupBy(by).agg(F.count("*").alias(count_name), F.sum(measure).alias(sum_name))


def usage_rollup(metering: DataFrame, time_col: str = "start_time", pool_col: str = "pool_name",
                 measure: str = "credits_used") -> DataFrame:
    """Credits by day, by pool and by pool and day in one aggregation (grouping sets) over
    distinct metering rows."""
    rows = metering.dropDuplicates().withColumn("usage_date", F.to_date(F.col(time_col)))
    sets = rows.groupingSets([["usage_date"], [pool_col], ["usage_date", pool_col]], "usage_date", pool_col)
    out = sets.agg(F.sum(measure).alias("credits"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 1, F.lit("day")).when(F.col("_gid") == 2, F.lit("pool"))
             .otherwise(F.lit("day_pool")))
    return out.select(level.alias("level"), "usage_date", F.col(pool_col).alias("pool_name"), "credits")
