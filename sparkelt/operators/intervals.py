"""Joins of overlapping time intervals, costs split by the time used within them, and runs of intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import elapsed_seconds
from ..workspace import stored


def _with_buckets(df: DataFrame, start: str, end: str, seconds: int, first: str) -> DataFrame:
    """One row for each time bucket that the interval touches; empty and reversed intervals have none."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    begin = F.floor(elapsed_seconds(epoch, F.col(start)) / seconds).cast("bigint")
    last = F.ceil(elapsed_seconds(epoch, F.col(end)) / seconds).cast("bigint") - 1
    return (df.where(F.col(start) < F.col(end)).withColumn(first, begin)
            .withColumn("_bucket", F.explode(F.sequence(F.col(first), last))))


def overlapping(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str],
                right_span: tuple[str, str], bucket_seconds: int = 3600) -> DataFrame:
    """Every pair of rows with equal ``keys`` whose intervals overlap, once, with ``_overlap`` in seconds.

    An interval meets others only in the time buckets that it touches, so the join is an equality join on
    keys and bucket, spread over time even where one key has most rows. A pair that shares several
    buckets counts in the first. Apart from ``keys`` the column names must differ.
    """
    pairs = (_with_buckets(left, *left_span, bucket_seconds, "_first_left")
             .join(_with_buckets(right, *right_span, bucket_seconds, "_first_right"), [*keys, "_bucket"]))
    start, end = F.greatest(left_span[0], right_span[0]), F.least(left_span[1], right_span[1])
    return (pairs.where((F.col("_bucket") == F.greatest("_first_left", "_first_right")) & (start < end))
            .withColumn("_overlap", elapsed_seconds(start, end)).drop("_bucket", "_first_left", "_first_right"))


def split_cost(metered: DataFrame, used: DataFrame, resource: str, span: tuple[str, str], cost: str,
               used_span: tuple[str, str], payer: str) -> DataFrame:
    """Split each metered interval's cost among those who used the resource during it, in proportion to
    their time: ``payer, cost, seconds``. The cost of intervals that nobody used is one row with a null
    payer and 0 seconds. ``metered`` has one row per resource and start; costs add up to those metered."""
    meter = metered.select(resource, F.col(span[0]).alias("_from"), F.col(span[1]).alias("_until"), F.col(cost).alias("_cost"))
    runs = used.select(resource, F.col(used_span[0]).alias("_start"), F.col(used_span[1]).alias("_end"), F.col(payer).alias("payer"))
    shares = stored(overlapping(runs, meter.drop("_cost"), [resource], ("_start", "_end"), ("_from", "_until"))
                    .groupBy(resource, "_from", "payer").agg(F.sum("_overlap").alias("seconds")), "cost_shares")
    totals = shares.groupBy(resource, "_from").agg(F.sum("seconds").alias("_total"))
    priced = meter.join(totals, [resource, "_from"], "left")
    charged = (shares.join(priced, [resource, "_from"]).groupBy("payer")
               .agg(F.sum(F.col("_cost") * F.col("seconds").cast("double") / F.col("_total").cast("double")).alias("cost"),
                    F.sum("seconds").cast("double").alias("seconds")))
    idle = (priced.where(F.col("_total").isNull()).agg(F.sum("_cost").alias("cost"), F.count("*").alias("n")).where("n > 0")
            .select(F.lit(None).cast("string").alias("payer"), "cost", F.lit(0.0).alias("seconds")))
    return charged.unionByName(idle)


def running_periods(used: DataFrame, resource: str, span: tuple[str, str], idle_seconds: int) -> DataFrame:
    """When a resource runs if its first use starts it and it stops ``idle_seconds`` after the last use has
    ended: ``resource, started_at, stopped_at, uses, busy_seconds``. A use that starts at the moment of
    stopping extends the period; one that ends before it starts takes no time. Null resources are left out.

    A use needs to know only the latest end and the latest period start before it. Both are found within
    its day, and carried over from earlier days in a table with a row per resource and day, so a resource
    with most of the uses is worked on by as many tasks as it has days.
    """
    runs = used.where(F.col(resource).isNotNull()).select(
        resource, F.col(span[0]).alias("_start"), F.greatest(*span).alias("_end"), F.to_date(span[0]).alias("_day"))
    day = Window.partitionBy(resource, "_day").orderBy("_start", "_end")
    earlier_days = Window.partitionBy(resource).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, value: str, name: str) -> DataFrame:
        """``rows`` with the greatest ``value`` of the resource's earlier days."""
        days = rows.groupBy(resource, "_day").agg(F.max(value).alias("_most"))
        days = stored(days.select(resource, "_day", F.max("_most").over(earlier_days).alias(name)), "carried")
        return rows.join(days, [resource, "_day"])

    runs = carried(runs, "_end", "_carried")
    before = F.greatest("_carried", F.max("_end").over(day.rowsBetween(Window.unboundedPreceding, -1)))
    stops = F.col("_before") + F.make_dt_interval(secs=F.lit(idle_seconds))
    runs = runs.withColumn("_before", before).withColumn("_opens", F.when(F.col("_before").isNull() | (F.col("_start") > stops), F.col("_start")))
    runs = carried(stored(runs.drop("_carried"), "running_periods"), "_opens", "_opened")
    opened = F.greatest("_opened", F.max("_opens").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    new_time = F.greatest(elapsed_seconds(F.greatest("_start", F.col("_before")), F.col("_end")), F.lit(0))
    periods = runs.select(resource, opened.alias("started_at"), "_end", new_time.alias("_busy")).groupBy(resource, "started_at")
    return periods.agg((F.max("_end") + F.make_dt_interval(secs=F.lit(idle_seconds))).alias("stopped_at"),
                       F.count("*").alias("uses"), F.sum("_busy").cast("double").alias("busy_seconds"))


def merged(spans: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The intervals of each key with overlapping and touching ones made one; a null end never ends."""
    by_start = Window.partitionBy(*keys).orderBy(start)
    never = F.lit("9999-12-31").cast("timestamp_ntz")
    rows = spans.select(*keys, start, F.coalesce(end, never).alias(end)).distinct()
    before = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("_opens", F.when(before.isNull() | (F.col(start) > before), F.col(start)))
    first = F.max("_opens").over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    return opened.withColumn("_first", first).groupBy(*keys, F.col("_first").alias(start)).agg(F.nullif(F.max(end), never).alias(end))
