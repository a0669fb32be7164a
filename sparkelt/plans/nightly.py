"""The scheduled warehouse chain, and inserts through bound parameters.

``nightly_run`` runs the daily jobs in dependency order: load pending order files once, fold item
batches into the type 2 dimension, capture the retail changes and merge them into the enriched
target, rebuild the store summary by refresh, publish the masked customer dataset, and record one
run row per step.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import masking as m
from ..operators.changes import last_images
from ..operators.load import commit
from ..operators.summary import refresh_from_log, summarize
from ..tables import read_table
from ..workspace import new_workspace, table_path
from . import items, orders, people, retail
from .common import load_target


class BadParameter(ValueError):
    """A bound value that is not of the expected kind; the call changes nothing."""


INSERT_BOUND = """
SELECT CAST(coalesce(max(id), 0) + 1 AS BIGINT) AS id,
       CAST('Jane' AS STRING) AS first_name,
       CAST(try_cast(:created AS TIMESTAMP) AS DATE) AS create_date
FROM customer_rows
"""


def insert_bound(spark: SparkSession, current: DataFrame, created: str) -> DataFrame:
    """One call: a new customer numbered after the greatest id, with the default first name and
    ``created`` bound as a parameter (never pasted into the statement text)."""
    current.select("id").createOrReplaceTempView("customer_rows")
    row = spark.sql(INSERT_BOUND, args={"created": created})
    value = row.collect()[0]
    if value["create_date"] is None:
        raise BadParameter(f"not a date or timestamp: {created!r}")
    return spark.createDataFrame([value], row.schema)


BOUND_VALUES = ("2024-03-01", "2024-03-02 10:15:00", "2024-03-03'); DELETE FROM people_pii; --")


def insert_bound_rows(spark: SparkSession, data_dir: str, values=BOUND_VALUES) -> DataFrame:
    """Three calls into the customer table; a call with a bad value fails and adds nothing."""
    base = read_table(spark, data_dir, "people_pii").select("id", "first_name", "create_date")
    added = table_path(new_workspace(spark, "insert_bound_row"), "customers_added")
    current = base
    for value in values:
        try:
            row = insert_bound(spark, current, value)
        except BadParameter:
            continue
        row.write.mode("append").parquet(added)
        current = base.unionByName(spark.read.parquet(added))
    return spark.read.parquet(added)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain and return its run log: one row per step with the rows it produced. A step that fails
    is logged with its error, and the steps after it are skipped."""
    ws = new_workspace(spark, "nightly_warehouse_run")
    log = []

    def step(name: str, table: str, fn) -> DataFrame:
        if any(state != "SUCCEEDED" for _, _, _, state, _, _ in log):
            log.append((name, table, 0, "SKIPPED", None, None))
            return None
        started = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            out = fn()
            rows, state = out.count(), "SUCCEEDED"
        except Exception as exc:
            out, rows, state = None, 0, f"FAILED: {type(exc).__name__}: {exc}"
        log.append((name, table, rows, state, started, datetime.now(timezone.utc).replace(tzinfo=None)))
        return out

    def load_orders() -> DataFrame:
        _, result = orders._load(spark, data_dir)
        target = load_target(spark, "nightly_orders", orders.SCHEMA_NAME, orders.TABLE_NAME, workspace=ws)
        commit(spark, result, target, read_table(spark, data_dir, "load_ledger"))
        return target.committed(spark, target.table)

    def item_dimension() -> DataFrame:
        path = table_path(ws, "items_dim_scd2")
        dim = items.scd.fold_scd2(items.versions(spark, data_dir), items.KEYS, items.BATCH, "modified_at", items.ATTRS)
        dim.write.parquet(path)
        return spark.read.parquet(path)

    log_rows = retail.change_log(spark, data_dir)
    last = int(log_rows.frame.agg(F.max("_version")).collect()[0][0])

    def retail_target() -> DataFrame:
        st = retail.stores(spark, data_dir)
        path = table_path(ws, "retail_enriched")
        images = last_images(log_rows.frame.where(F.col("_version") <= last))
        retail.target_rows(st)(images).where("_live").select(*retail.ENRICHED).write.parquet(path)
        return spark.read.parquet(path)

    def store_summary() -> DataFrame:
        half = last // 2
        first = table_path(ws, "store_summary_built")
        summarize(log_rows.snapshot(half), retail.STORE_SUMMARY).write.parquet(first)
        fresh = refresh_from_log(spark.read.parquet(first), log_rows, half, last, retail.STORE_SUMMARY)
        path = table_path(ws, "store_summary")
        fresh.write.parquet(path)
        return spark.read.parquet(path)

    def masked_customers() -> DataFrame:
        path = table_path(ws, "customers_masked")
        m.apply_masks(people.customers(spark, data_dir).select(*people.VIEW_COLUMNS), people.CUSTOMER_MASKS,
                      m.MASKED_ACCESS).write.parquet(path)
        return spark.read.parquet(path)

    step("load_orders", "orders_raw", load_orders)
    step("merge_item_dimension", "items_dim_scd2", item_dimension)
    step("sync_retail_changes", "retail_enriched", retail_target)
    step("refresh_store_summary", "store_summary", store_summary)
    step("publish_masked_customers", "customers_masked", masked_customers)
    runs = spark.createDataFrame(log, "step string, table_name string, rows bigint, state string, "
                                      "started_at timestamp_ntz, finished_at timestamp_ntz")
    runs.write.parquet(table_path(ws, "run_log"))
    return spark.read.parquet(table_path(ws, "run_log"))


INSERT_BOUND_ROW_SQL = ("SELECT max(id) + 1 AS id, 'Jane' AS first_name, DATE '2024-03-01' AS create_date FROM people_pii "
                        "UNION ALL SELECT max(id) + 2, 'Jane', DATE '2024-03-02' FROM people_pii")
