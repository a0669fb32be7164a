"""Jobs without reference SQL, checked by invariants: real files end to end, JSON quarantine,
Parquet loads with file metadata, bound parameters and the nightly chain."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sparkelt.operators.load import load
from sparkelt.plans import nightly, unit_sales
from sparkelt.plans.orders import ORDERS, ORDERS_CSV
from sparkelt.sources.stage import list_files, read_lines, select_files
from sparkelt.tables import read_table


def test_real_files_listed_chosen_and_loaded(spark, scratch):
    import os
    os.makedirs(f"{scratch}/stage/orders/2024", exist_ok=True)
    with open(f"{scratch}/stage/orders/2024/a.csv", "w") as out:
        out.write("order_id,amount,profit,quantity,category,subcategory\nA,1,2,3,c,s\r\nB,x,2,3,c,s\n")
    with open(f"{scratch}/stage/orders/2024/notes.json", "w") as out:
        out.write("{}\n")
    files = list_files(spark, f"{scratch}/stage")
    assert files.count() == 2 and set(files.columns) == {"file_path", "file_name", "file_size", "modified_at"}
    base = files.select(F.min("file_path")).collect()[0][0].rsplit("/stage/", 1)[0] + "/stage/"
    chosen = select_files(files, base, r".*[.]csv")
    assert [r["file_name"] for r in chosen.collect()] == ["a.csv"]
    lines = read_lines(spark, [r["file_path"] for r in chosen.collect()])
    result = load(lines, chosen, ORDERS, ORDERS_CSV)
    assert [(r["order_id"], r["row_number"]) for r in result.rows.collect()] == [("A", 2)]
    assert [(r["row_number"], r["column_name"]) for r in result.rejects.collect()] == [(3, "amount")]


def test_parquet_load_numbers_rows_within_the_file(spark, small_dir):
    df = unit_sales.parquet_load(spark, small_dir)
    n = read_table(spark, small_dir, "unit_sales_daily").count()
    stats = df.agg(F.count("*"), F.countDistinct("file_row_number"), F.min("file_row_number"), F.max("file_row_number"),
                   F.countDistinct("load_date"), F.countDistinct("file_name")).collect()[0]
    assert tuple(stats)[:4] == (n, n, 1, n) and stats[4] == 1 and stats[5] == 1
    assert df.select("file_name").first()[0] == "unit_sales_daily.parquet"


def test_bound_parameter_is_never_statement_text(spark, small_dir):
    base = read_table(spark, small_dir, "people_pii").select("id", "first_name", "create_date")
    row = nightly.insert_bound(spark, base, "2024-03-02 10:15:00").collect()[0]
    assert row["create_date"] == dt.date(2024, 3, 2) and row["first_name"] == "Jane"
    with pytest.raises(nightly.BadParameter):
        nightly.insert_bound(spark, base, "2024-03-03'); DELETE FROM people_pii; --")
    assert read_table(spark, small_dir, "people_pii").count() == base.count()


def test_nightly_chain_logs_every_step(spark, small_dir):
    runs = {r["step"]: r for r in nightly.nightly_run(spark, small_dir).collect()}
    assert set(runs) == {"load_orders", "merge_item_dimension", "sync_retail_changes", "refresh_store_summary",
                         "publish_masked_customers"}
    assert all(r["state"] == "SUCCEEDED" and r["rows"] > 0 for r in runs.values())


def test_files_chosen_by_name_list_or_pattern(spark):
    files = spark.createDataFrame(
        [("st/o/2024/a.csv", "a.csv"), ("st/o/2024/b.csv", "b.csv"), ("st/o/m.json", "m.json"), ("st/x/a.csv", "a.csv")],
        "file_path string, file_name string")
    by_name = {r[0] for r in select_files(files, "st/o/", names=["a.csv", "m.json"]).collect()}
    by_pattern = {r[0] for r in select_files(files, "st/o/", r"2024/.*[.]csv").collect()}
    case = {r[0] for r in select_files(files, "st/o/", r".*[.]CSV").collect()}
    assert by_name == {"st/o/2024/a.csv", "st/o/m.json"}
    assert by_pattern == {"st/o/2024/a.csv", "st/o/2024/b.csv"} and case == set()


def test_storage_report_by_group_sums_the_tables(spark, small_dir):
    from sparkelt.operators.reports import storage_report
    metrics = read_table(spark, small_dir, "table_storage")
    per_table = storage_report(metrics)
    per_catalog = storage_report(metrics, by=["table_catalog"])
    assert abs(sum(r["total_gib"] for r in per_table.collect()) - sum(r["total_gib"] for r in per_catalog.collect())) < 1e-9
    assert per_catalog.count() == metrics.select("table_catalog").distinct().count()
