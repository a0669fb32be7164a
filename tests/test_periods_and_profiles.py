"""Running periods, access over time, validity periods, linked samples and JSON profiles on small tables
made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from sparkelt.operators.history import ChangeLog, row_history
from sparkelt.operators.intervals import merged, running_periods
from sparkelt.operators.sampling import linked_sample
from tests.test_reports_and_repairs import log_of

DAY = dt.datetime(2024, 5, 1)


def after(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_running_periods_equal_a_plain_walk_through_the_uses(spark):
    pick, runs = random.Random(3), []
    for pool in ("a", "b", None):
        at = 0.0
        for _ in range(80):
            at += pick.choice([0, 1, 4, 5, 30, 700])
            runs.append((pool, after(at), after(at + pick.choice([-1, 0, 2, 9, 3000 if pick.random() < 0.05 else 1]))))
    wanted = []
    for pool in ("a", "b"):
        period = None
        for _, start, end in sorted((r for r in runs if r[0] == pool), key=lambda r: r[1:]):
            end = max(start, end)
            if period is None or start > period[1] + dt.timedelta(minutes=5):
                period = [start, start, 0, 0.0]
                wanted.append((pool, period))
            period[3] += max((end - max(start, period[1])).total_seconds(), 0)
            period[1], period[2] = max(end, period[1]), period[2] + 1
    used = spark.createDataFrame(runs, "pool string, s timestamp_ntz, e timestamp_ntz").repartition(4)
    found = running_periods(used, "pool", ("s", "e"), 300).select("pool", "started_at", "stopped_at", "uses", "busy_seconds")
    assert sorted(map(tuple, found.collect())) == [
        (pool, start, end + dt.timedelta(minutes=5), uses, pytest.approx(busy)) for pool, (start, end, uses, busy) in wanted]


def test_merged_periods(spark):
    spans = [("a", after(0), after(5)), ("a", after(3), after(4)), ("a", after(5), after(6)), ("a", after(8), None), ("a", after(9), after(10)), ("b", after(1), after(2))]
    df = spark.createDataFrame(spans, "k string, s timestamp_ntz, e timestamp_ntz")
    assert sorted(map(tuple, merged(df, ["k"], "s", "e").collect())) == [("a", after(0), after(6)), ("a", after(8), None), ("b", after(1), after(2))]


def test_history_rows_give_every_past_state(spark):
    pick, events, live = random.Random(4), [], {}
    for version in range(1, 25):
        for row in pick.sample(range(6), 2):
            new = None if row in live and pick.random() < 0.3 else (pick.choice("ab"), pick.choice(["x", None]))
            if row in live:
                events.append((row, version, "DELETE", new is not None, *live.pop(row)))
            if new:
                events.append((row, version, "INSERT", len(events) > 0 and events[-1][:3] == (row, version, "DELETE"), *new))
                live[row] = new
    log = log_of(spark, events + events[::3]).repartition(3)
    history = row_history(log).collect()
    for version in range(0, 25):
        state = sorted((r._row_id, r.a, r.b) for r in history if r.valid_from <= version and (r.valid_to is None or r.valid_to > version))
        assert state == sorted(map(tuple, ChangeLog(log).snapshot(version).collect()))
    turns = {}
    for r in sorted(history, key=lambda r: r.valid_from):
        last = turns.get(r._row_id)
        assert last is None or last.valid_to < r.valid_from or (last.valid_to == r.valid_from and (last.a, last.b) != (r.a, r.b))
        turns[r._row_id] = r


def test_linked_samples_keep_whole_families(spark):
    parents = spark.range(2000).withColumnRenamed("id", "p")
    children = spark.range(6000).select(F.when(F.col("id") % 50 > 0, F.col("id") % 2000).alias("parent"), F.col("id").alias("c"))
    leaves = spark.range(9000).select((F.col("id") % 6000).alias("child"), F.col("id").alias("leaf"))
    one, two, three = linked_sample(parents, "p", 5.0, 1, [(children, "parent", "c"), (leaves, "child", "leaf")])
    chosen = {r.p for r in one.collect()}
    assert abs(len(chosen) - 100) <= 41
    assert {r.c for r in two.collect()} == {r.c for r in children.collect() if r.parent in chosen}
    assert {r.leaf for r in three.collect()} == {r.leaf for r in leaves.join(two, leaves.child == two.c).collect()}
