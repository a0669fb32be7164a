"""Cost splits, undone writes, log audits, repeated files, folder loads, exports and role audits, each
against a result worked out by hand."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from sparkelt.functions.dates import utc_instant
from sparkelt.operators import changes as ch
from sparkelt.operators.history import ChangeLog, undo
from sparkelt.operators.intervals import overlapping, split_cost
from sparkelt.plans import orders
from sparkelt.plans.common import load_target
from sparkelt.plans.retail import lag
from sparkelt.schema import Field, conform, spec
from sparkelt.sources.sinks import read_csv_export, unload_csv
from sparkelt.sources.stage import repeated_files
from tests.conftest import stage_frames


def at(hour, minute=0, second=0):
    return dt.datetime(2024, 5, 1, hour, minute, second)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_costs_are_split_by_running_time(spark):
    metered = spark.createDataFrame([("p", at(1), at(2), 6.0), ("p", at(2), at(3), 1.0), ("p", at(3), at(4), 2.0), ("q", at(1), at(2), 4.0)],
                                    "pool string, s timestamp_ntz, e timestamp_ntz, credits double")
    queries = spark.createDataFrame([
        ("p", "ann", at(1, 0), at(1, 20)), ("p", "bob", at(1, 10), at(1, 20)), ("p", "bob", at(1, 50), at(2, 30)),  # two hours share it
        ("p", "cy", at(3, 5), at(3, 5)),  # no time at all
        ("P", "cy", at(1), at(2)), (None, "cy", at(1), at(2)), ("q", "cy", at(5), at(6))], "pool string, who string, a timestamp_ntz, z timestamp_ntz")
    found = {r[0]: r[1:] for r in rows(split_cost(metered, queries, "pool", ("s", "e"), "credits", ("a", "z"), "who"))}
    assert found == {"ann": (pytest.approx(3.0), 1200.0), "bob": (pytest.approx(3.0 + 1.0), 3000.0), None: (6.0, 0.0)}


def test_overlaps_equal_brute_force(spark):
    spans = [(i % 3, at(i % 20, (i * 7) % 60), at(i % 20 + (i % 4), (i * 13) % 60)) for i in range(60)]
    left = spark.createDataFrame([(k, i, a, b) for i, (k, a, b) in enumerate(spans)], "k int, i int, a timestamp_ntz, b timestamp_ntz")
    right = left.select("k", F.col("i").alias("j"), F.col("a").alias("c"), F.col("b").alias("d"))
    wanted = sorted((i, j, (min(b, d) - max(a, c)).total_seconds()) for i, (k, a, b) in enumerate(spans) for j, (m, c, d) in enumerate(spans)
                    if k == m and a < b and c < d and max(a, c) < min(b, d))
    pairs = overlapping(left, right, ["k"], ("a", "b"), ("c", "d")).select("i", "j", F.col("_overlap").cast("double"))
    assert sorted(map(tuple, pairs.collect())) == wanted


def log_of(spark, events):
    """A log of (row, version, action, is_update, a, b)."""
    return spark.createDataFrame([(r, v, at(1), f"s{v}", action, update, a, b) for r, v, action, update, a, b in events],
                                 "_row_id bigint, _version bigint, _commit_ts timestamp_ntz, _statement_id string, _action string, "
                                 "_is_update boolean, a string, b string")


def write(row, version, old, new):
    return [(row, version, "DELETE", True, *old), (row, version, "INSERT", True, *new)]


def test_undo_takes_back_columns_that_nobody_wrote_since(spark):
    events = [(r, 1, "INSERT", False, "a", None if r == 5 else "b") for r in range(1, 8)]
    for r in range(1, 7):
        events += write(r, 2, ("a", None if r == 5 else "b"), ("a", "0"))  # the bad write
    events += write(2, 3, ("a", "0"), ("A", "0"))  # another column: kept, b is repaired
    events += write(3, 3, ("a", "0"), ("a", "new"))  # written anew
    events += write(4, 3, ("a", "0"), ("a", None)) + write(4, 4, ("a", None), ("a", "0"))  # written anew, then equal again
    events += [(6, 3, "DELETE", False, "a", "0"), (8, 2, "INSERT", False, "x", "0")]
    log = ChangeLog(log_of(spark, events + events[:5]))
    fixes = undo(log, 2, 4)
    assert {r["_row_id"] for r in fixes.collect()} == {1, 2, 5} and fixes.where("not _is_update").count() == 0
    repaired = {r["_row_id"]: (r["a"], r["b"]) for r in fixes.where("_action = 'INSERT'").collect()}
    assert repaired == {1: ("a", "b"), 2: ("A", "b"), 5: ("a", None)}


def test_log_faults_name_the_first_broken_rule(spark):
    sound = [(1, 1, "INSERT", False, "a", None), *write(1, 2, ("a", None), ("a", "b")), (1, 3, "DELETE", False, "a", "b"), (1, 4, "INSERT", False, "c", "c")]
    broken = [(2, 1, "INSERT", False, "a", "a"), (2, 2, "INSERT", True, "a", "b"), (2, 3, "DELETE", False, "a", None), (2, 4, "DELETE", False, "a", "b"),
              (3, 5, "DELETE", True, "a", "a"), (4, 1, "INSERT", True, "a", "a"), (5, 1, "INSERT", False, "a", "a"), (5, 2, "DELETE", True, "a", "a")]
    assert ch.log_faults(log_of(spark, sound + sound)).count() == 0
    assert rows(ch.log_faults(log_of(spark, (broken + sound)[::-1]))) == [
        (2, 2, "INSERT", "ROW_EXISTS"), (2, 3, "DELETE", "WRONG_IMAGE"), (2, 4, "DELETE", "NO_ROW"), (3, 5, "DELETE", "NO_ROW"),
        (4, 1, "INSERT", "HALF_UPDATE"), (5, 2, "DELETE", "HALF_UPDATE")]


def test_lag_counts_net_changes_for_all_positions_in_one_pass(spark):
    events = [(1, 1, "INSERT", False, "a", "a"), *write(1, 3, ("a", "a"), ("b", "a")), (2, 2, "INSERT", False, "a", "a"), (2, 4, "DELETE", False, "a", "a"),
              *write(3, 4, ("x", "x"), ("x", "x"))]
    log = log_of(spark, events + events[:3])
    positions = spark.createDataFrame([("A", 2), ("B", 0), ("C", 4), ("D", 2)], "consumer string, position bigint")
    wanted = {p: ch.net_changes(log, p, 4).count() for p in (0, 2, 4)}
    assert wanted == {0: 1, 2: 3, 4: 0}
    assert rows(lag(log, positions, 4)) == [("A", 2, 4, 3), ("B", 0, 4, 1), ("C", 4, 4, 0), ("D", 2, 4, 3)]


def test_repeated_files_are_found_whatever_order_lines_are_stored_in(spark):
    files, lines = stage_frames(spark, {"b.csv": ["h", "1", "2"], "a.csv": ["h", "1", "2"], "c.csv": ["h", "2", "1"], "d.csv": ["h", "1", "2 "],
                                        "e.csv": ["h", "1", "2\r"], "x/f.csv": ["h", "1", "2"], "empty1.csv": [], "empty2.csv": []})
    again = lines.unionByName(lines.where("file_path = 'a.csv'")).orderBy(F.desc("line_number")).repartition(5)
    found = rows(repeated_files(files, again).select("file_path", "original_path", "line_count"))
    assert found == [("a.csv", "b.csv", 3), ("x/f.csv", "b.csv", 3)]


def test_a_folder_is_loaded_once_whatever_its_files_are_called(spark, scratch):
    root, names = f"{scratch}/in", ["a b.csv", "x/50%25 + c.csv", "x/y/[1]{2}.csv", "same.csv", "none.csv"]
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as out:
            out.write("" if name == "none.csv" else "head\no1,1,2,3,c,s\nbad\n")
    with open(f"{root}/x/notes.txt", "w") as out:
        out.write("head\no9,1,2,3,c,s\n")
    target = load_target(spark, "folder", "landing", "orders_raw", f"{scratch}/out")
    assert (orders.load_folder(spark, root, target), orders.load_folder(spark, root, target)) == (5, 0)
    loaded = target.committed(spark, target.table)
    assert rows(loaded.select("file_path", "row_number", "order_id")) == sorted((name, 2, "o1") for name in names if name != "none.csv")
    assert {r[0] for r in target.read_ledger(spark).select("file_path").collect()} == set(names)
    assert target.committed(spark, target.quarantine).count() == 4


ODD_TEXTS = ["a\rb", "a\r\nb", "\nline\n", ' "q" ', "\\", '\\"', "x,y", "", None, "  ", "#", "'", "tab\t", "naïve 東京 \U0001F600", '"', ",", "a\\,b\\"]


def test_exports_are_plain_quoted_csv_and_read_back(spark, scratch):
    table = spec("t", Field("i", "bigint"), Field("t"), Field("u"))
    data = [(i, text, ODD_TEXTS[-i]) for i, text in enumerate(ODD_TEXTS)] + [(None, None, None)]
    df = spark.createDataFrame(data, table.ddl()).repartition(3)
    unload_csv(df, f"{scratch}/csv")
    assert rows(read_csv_export(spark, f"{scratch}/csv", table)) == sorted(data, key=str)
    unload_csv(df.where("i < 3"), f"{scratch}/csv", overwrite=True)
    assert read_csv_export(spark, f"{scratch}/csv", table).count() == 3
    unload_csv(df, f"{scratch}/csv", overwrite=True)
    read = []
    for name in glob.glob(f"{scratch}/csv/part-*"):
        with open(name, newline="", encoding="utf-8") as file:
            read += list(csv.reader(file))[1:]
    assert sorted(read) == sorted([str("" if i is None else i), t or "", u or ""] for i, t, u in data)


GRANTS = [("ROLE", "root_admin", "sys_admin"), ("ROLE", "sys_admin", "Kept"), ("ROLE", "kept", "below"), ("ROLE", "root_admin", "apart"),
          ("ROLE", "apart", "deep"), ("ROLE", "deep", "APART"), ("ROLE", "public", "common"), ("USER", "ann", "apart"), ("USER", "bob", "deep"),
          ("USER", "bob", "apart"), ("USER", "cy", "root_admin"), ("USER", "dee", "kept")]


def grants(spark, more=()):
    made = [(kind, who, "USAGE", "ROLE", role, None) for kind, who, role in GRANTS] + [("ROLE", "lone", "USAGE", "ROLE", "gone", at(1)), *more]
    return spark.createDataFrame(made + made[:3], "grantee_type string, grantee string, privilege string, object_type string, object_name string, revoked_at timestamp_ntz")


def test_offsets_in_text_fix_the_instant_in_any_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = spark.range(1).select(utc_instant(F.lit("2024-11-30 16:00:00.000 -0800")).cast("string")).first()[0]
            assert found == "2024-12-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_the_latest_delivery_of_an_order_counts(spark):
    made = [("o1", 1, 1, 1, "c", "s", "f1", 2, at(1)), ("o1", 5, 1, 1, "c ", "s", "f2", 2, at(2)), ("o1", 6, 1, 1, " c", "s", "f2", 3, at(2)),
            (None, 1, None, 1, "c", "s", "f1", 4, at(1)), (None, 1, None, 1, "c", "s", "f1", 5, at(1)), ("o2", 0, 3, 1, None, "", "f1", 6, at(1))]
    df = spark.createDataFrame(made, "order_id string, amount bigint, profit bigint, quantity bigint, category string, subcategory string, "
                                     "file_path string, row_number bigint, modified_at timestamp_ntz")
    report = rows(orders.profit_by_category(orders.latest_orders(df)))
    assert report == [("c", "s", 3, 8, 1, 3, 12.5), (None, "", 1, 0, 3, 1, None)]


def test_inserts_convert_to_the_target_types(spark):
    table = spec("t", Field("id"), Field("day", "date"), Field("kind", default="'new'"))
    df = spark.createDataFrame([(7, at(3)), (None, None)], "n bigint, x timestamp_ntz")
    assert rows(conform(df, table, ["id", "day"])) == [("7", dt.date(2024, 5, 1), "new"), (None, None, "new")]
