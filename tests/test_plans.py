"""Physical plans: built-in expressions only, pruned and pushed-down scans, no global sort
exchanges over row data where none is needed."""

import pytest
from pyspark.sql import functions as F

from sparkelt.plans import orders, retail, unit_sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [orders.load_report,
                                 orders.validate_errors, retail.net_changes, retail.merge_upsert,
                                 retail.apply_updates, unit_sales.store_day_totals])
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = unit_sales.parquet_scan(spark, small_dir).where(F.col("store_id") == "TX_2").select("store_id", "value")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,TX_2)]" in plan
    assert "ReadSchema: struct<value:bigint,store_id:string>" in plan


def test_snapshot_is_one_aggregation_per_row_identity(spark, small_dir):
    plan = plan_of(retail.change_log(spark, small_dir).snapshot(300))
    assert plan.count("Exchange hashpartitioning(_row_id") == 1
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_restore_computes_both_states_in_one_pass(spark, small_dir):
    plan = plan_of(retail.restore.__globals__["restore_changes"](retail.change_log(spark, small_dir), 430, 480))
    assert plan.count("Exchange hashpartitioning(_row_id") == 1 and "Join" not in plan


def test_store_day_totals_dedupes_on_whole_rows_then_aggregates_partially(spark, small_dir):
    plan = plan_of(unit_sales.store_day_totals(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum(value" in plan


def test_merge_on_unique_source_shuffles_each_side_once(spark, small_dir):
    plan = plan_of(retail.merge_upsert(spark, small_dir))
    assert "Window" not in plan and plan.count("Exchange hashpartitioning(_row_id") == 2


def test_block_sample_filters_the_scan_to_the_chosen_files(spark, small_dir):
    df = orders.block_sample(spark, small_dir, percent=60.0)  # so that this small stage has chosen files
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = [i for i, line in enumerate(lines) if "Relation" in line and "line_number" in line and "line#" in line][0]
    above = lines[at - 1]
    assert "Filter" in above and "file_path" in above and (" IN (" in above or " = " in above)


@pytest.mark.parametrize("job", [orders.load_report, orders.validate_errors,
                                 retail.net_changes, retail.merge_upsert, retail.apply_updates, retail.update_rows,
                                 unit_sales.store_day_totals, unit_sales.parquet_scan])
def test_no_single_partition_exchange_or_cartesian_product(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
