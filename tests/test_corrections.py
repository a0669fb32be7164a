"""Hand-worked cases: odd change images, odd file names, reads before a cutoff, hidden columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkelt.operators.history import ChangeLog, HistoryUnavailable
from sparkelt.operators.reports import load_history
from sparkelt.plans import retail
from sparkelt.sources.stage import read_lines

LOG = ("_row_id bigint, _version bigint, _commit_ts timestamp_ntz, _statement_id string, _action string, _is_update boolean, "
       "id string, product string, price string, amount string, store_id string")


def change(row, version, action, update, store, product="pen"):
    return row, version, dt.datetime(2024, 1, version), f"v{version}", action, update, "1", product, "2", "3", store


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([(1, "North", 5)], "store_id bigint, location string, employees bigint")


def test_delete_with_an_unknown_store_still_deletes(spark, stores):
    log = ChangeLog(spark.createDataFrame([change(1, 1, "INSERT", False, "1"), change(2, 1, "INSERT", False, "1"),
                                           change(1, 2, "DELETE", False, None)], LOG))
    left = retail.without_deleted(retail.enrich(log.snapshot(1), stores), log.net_changes(1, 2))
    assert [row._row_id for row in left.collect()] == [2]


def test_update_to_an_unknown_store_takes_the_new_values(spark, stores):
    log = ChangeLog(spark.createDataFrame([change(1, 1, "INSERT", False, "1"), change(1, 2, "DELETE", True, "1"),
                                           change(1, 2, "INSERT", True, "9", "ink")], LOG))
    row, = retail.updated(retail.enrich(log.snapshot(1), stores), log.net_changes(1, 2), stores).collect()
    assert (row.product, row.store_id, row.location) == ("ink", 9, None)


def test_reads_by_time_before_the_cutoff_fail(spark):
    log = ChangeLog(spark.createDataFrame([change(1, 5, "INSERT", False, "1")], LOG), floor=5)
    with pytest.raises(HistoryUnavailable):
        log.at_time(F.lit("2024-01-04").cast("timestamp_ntz"))
    assert log.at_time(F.lit("2024-01-06").cast("timestamp_ntz")).count() == 1


def test_lines_carry_the_listed_path(spark, scratch):
    path = f"{scratch}/new hires+1.csv"
    with open(path, "w") as file:
        file.write("a\nb\n")
    rows = read_lines(spark, path).collect()
    assert sorted((row.file_path.removeprefix("file:").replace("//", "/"), row.line) for row in rows) == [(path, "a"), (path, "b")]


def test_load_history_from_a_time_on(spark):
    rows = [(1, "s", "t", 1, dt.datetime(2024, 1, 1)), (2, "s", "t", 0, dt.datetime(2024, 1, 3)), (3, "s", "t", 2, dt.datetime(2024, 1, 2)),
            (4, "s", "t", 1, dt.datetime(2024, 1, 4)), (5, "s", "other", 1, dt.datetime(2024, 1, 4))]
    ledger = spark.createDataFrame(rows, "load_id int, schema_name string, table_name string, error_count int, last_load_time timestamp_ntz")
    since = F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")
    assert [row.load_id for row in load_history(ledger, "s", "t", since=since).collect()] == [4, 3]
    assert [row.load_id for row in load_history(ledger, "s", "t", errors_only=False, since=since).collect()] == [4, 2, 3]
