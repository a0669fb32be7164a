"""Layouts prune files, samples repeat under any partitioning, shares add up."""

from pyspark.sql import functions as F

from sparkelt.operators.layout import write_clustered, write_partitioned
from sparkelt.operators.sampling import group_share, sample_files, sample_rows
from sparkelt.partitioning import distinct_rows


def _data(spark, n=20000, hot="S0"):
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.concat(F.lit("S"), (F.col("id") % 40).cast("string"))).alias("store_id"),
        (F.lit(1704067200) + (F.col("id") % 366) * 86400).alias("date"), F.col("id").alias("v"))
    return df


def test_clustered_files_have_disjoint_store_ranges(spark, scratch):
    df = _data(spark)
    write_clustered(df, f"{scratch}/c", ["store_id"], spread_by=["date"], files=8)
    back = spark.read.parquet(f"{scratch}/c")
    assert back.count() == df.count() and back.columns == df.columns
    ranges = sorted((r[1], r[2]) for r in back.groupBy(F.input_file_name()).agg(F.min("store_id"), F.max("store_id")).collect())
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2
    files_for_one = back.where(F.col("store_id") == "S7").select(F.input_file_name()).distinct().count()
    assert files_for_one == 1


def test_hot_store_is_spread_but_rows_are_whole(spark, scratch):
    df = _data(spark)
    write_clustered(df, f"{scratch}/h", ["store_id"], spread_by=["date"], files=8, target_bytes=4096)
    back = spark.read.parquet(f"{scratch}/h")
    assert sorted(r["v"] for r in back.collect()) == list(range(20000))
    assert back.where("store_id = 'S0'").select(F.input_file_name()).distinct().count() > 1


def test_partitioned_layout_prunes_months(spark, scratch):
    df = _data(spark, 5000)
    write_partitioned(df, f"{scratch}/m", "month", F.month(F.timestamp_seconds("date")), files=4)
    back = spark.read.parquet(f"{scratch}/m")
    q = back.where(F.col("month") == 11)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "= 11)" in plan
    assert {r[0].split("month=")[1].split("/")[0] for r in q.select(F.input_file_name()).distinct().collect()} == {"11"}


def test_a_dominant_month_and_store_is_written_by_several_tasks(spark, scratch):
    hot = spark.range(20_000).select(F.lit(1).alias("month_no"), F.lit("S1").alias("store_id"), "id")
    rest = spark.range(2_000).select((2 + F.col("id") % 11).cast("int").alias("month_no"), F.lit("S2").alias("store_id"), "id")
    write_partitioned(hot.unionByName(rest), f"{scratch}/d", "month", F.col("month_no"), cluster=["store_id", "id"], files=8)
    back = spark.read.parquet(f"{scratch}/d")
    rows = back.where("month = 1").groupBy(F.input_file_name()).count().collect()
    assert len(rows) >= 6 and max(row["count"] for row in rows) < 5_000 and back.count() == 22_000


def _repetitive(spark, scratch, n=60_000):
    """A stored table whose file is many times smaller than its rows in memory."""
    rows = spark.range(n, numPartitions=1).select(
        (F.col("id") % 12 + 1).cast("int").alias("month_no"), (F.col("id") % 100).alias("date"),
        F.format_string("store %d, one of a chain with a long name", F.col("id") % 3).alias("store_id"), "id")
    rows.write.parquet(f"{scratch}/repetitive")
    return spark.read.parquet(f"{scratch}/repetitive")


def _rows_per_file(spark, path):
    return [row["count"] for row in spark.read.parquet(path).groupBy(F.spark_partition_id(), F.input_file_name()).count().collect()]


def test_month_layout_gets_as_many_tasks_as_its_rows_need(spark, scratch):
    df = _repetitive(spark, scratch)
    write_partitioned(df, f"{scratch}/p", "month", F.col("month_no"), cluster=["store_id", "id"], target_bytes=200_000)
    counts = _rows_per_file(spark, f"{scratch}/p")
    assert sum(counts) == 60_000 and max(counts) < 4_000


def test_store_layout_gets_as_many_tasks_as_its_rows_need(spark, scratch):
    df = _repetitive(spark, scratch)
    write_clustered(df, f"{scratch}/s", ["store_id"], spread_by=["date", "id"], target_bytes=200_000)
    counts = _rows_per_file(spark, f"{scratch}/s")
    assert sum(counts) == 60_000 and max(counts) < 6_000


def test_distinct_rows_are_shared_by_as_many_tasks_as_they_need(spark, scratch):
    df = _repetitive(spark, scratch)
    nulls = spark.createDataFrame([(None, None, None, None)] * 3, df.schema)
    found = distinct_rows(df.unionByName(df).unionByName(nulls), task_bytes=200_000)
    counts = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 60_001 and max(counts) < 4_000


def test_row_sample_repeats_under_any_partitioning(spark):
    df = _data(spark)
    a = {tuple(r) for r in sample_rows(df.repartition(3), 5.0, 7).collect()}
    b = {tuple(r) for r in sample_rows(df.repartition(11), 5.0, 7).collect()}
    assert a == b and abs(len(a) - 1000) <= 4 * 1000 ** 0.5
    dup = df.limit(50).unionAll(df.limit(50))
    kept = sample_rows(dup, 50.0, 1).groupBy(*dup.columns).count().collect()
    assert all(r["count"] == 2 for r in kept)


def test_file_sample_is_all_or_nothing(spark):
    files = spark.createDataFrame([(f"f{i}.csv",) for i in range(400)], "file_path string")
    chosen = sample_files(files, 10.0, 23)
    k = chosen.count()
    assert abs(k - 40) <= 4 * 40 ** 0.5 + 1
    assert {r[0] for r in chosen.collect()} == {r[0] for r in sample_files(files.repartition(7), 10.0, 23).collect()}


def test_group_share_sums_to_100(spark):
    shares = group_share(_data(spark), ["store_id"]).collect()
    assert abs(sum(r["share_pct"] for r in shares) - 100.0) < 1e-9


def test_sampling_jobs_meet_their_bounds_on_the_tables(spark, odd_dir):
    import math
    from sparkelt.plans import orders, unit_sales
    from sparkelt.tables import read_table
    full = read_table(spark, odd_dir, "unit_sales_daily")
    n_all, sample = full.count(), unit_sales.row_sample(spark, odd_dir)
    m = sample.count()
    assert abs(m - n_all / 100) <= 4 * math.sqrt(n_all / 100)
    assert sample.subtract(full).count() == 0
    true = {r["state_id"]: r["share_pct"] for r in unit_sales.state_share(spark, odd_dir).collect()}
    for r in unit_sales.sampled_state_share(spark, odd_dir).collect():
        s = true[r["state_id"]] / 100
        assert abs(r["share_pct"] - 100 * s) <= 400 * math.sqrt(s * (1 - s) / m) + 0.5
    files = orders.order_files(orders.stage(spark, odd_dir))
    f_all = files.count()
    chosen = orders.block_sample(spark, odd_dir).select("file_path").distinct().count()
    picked = orders.sample_files(files, 10.0, 23).count()
    assert chosen <= picked and abs(picked - f_all * 0.1) <= 4 * math.sqrt(f_all * 0.1) + 1
