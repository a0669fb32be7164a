"""Versioned tables kept as change logs: as-of reads, appends, restore, branches and retention.

``ChangeLog`` pairs the log's rows with the earliest version still readable. Appends write one
folder per version (``<path>/_version=<n>``); a version already committed there is kept as it is,
so replaying an append is harmless. Branches read their parent's log up to a point and keep
their own log beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import committed
from . import changes as ch


class HistoryUnavailable(ValueError):
    """A read before the retention cutoff, or of a statement the log does not hold."""


@dataclass
class ChangeLog:
    frame: DataFrame
    floor: int = 0

    @property
    def payload(self) -> list[str]:
        return ch.payload_of(self.frame)

    def _check(self, version) -> None:
        if isinstance(version, int) and version < self.floor:
            raise HistoryUnavailable(f"version {version} is before the retention cutoff {self.floor}")

    def snapshot(self, version) -> DataFrame:
        self._check(version)
        return ch.snapshot(self.frame, version, self.payload)

    def at_time(self, ts: Column, inclusive: bool = True) -> DataFrame:
        """The state as of ``ts`` (the last version committed at or, if not inclusive, before it)."""
        version = ch.version_at(self.frame, ts, inclusive)
        if self.floor:
            self._check(int(self.frame.sparkSession.range(1).select(version).first()[0]))
        return self.snapshot(version)

    def before_statement(self, statement_id: str) -> DataFrame:
        """The state just before the write with this statement id; an unknown id raises."""
        found = self.frame.where(F.col("_statement_id") == statement_id).select("_version").limit(1).collect()
        if not found:
            raise HistoryUnavailable(f"statement {statement_id!r} is not in the log")
        return self.snapshot(int(found[0][0]) - 1)

    def net_changes(self, after, until) -> DataFrame:
        self._check(after)
        return ch.net_changes(self.frame, after, until, self.payload)

    def append(self, spark: SparkSession, changes: DataFrame, version: int, path: str,
               commit_ts: Column | None = None, statement_id: str | None = None) -> "ChangeLog":
        """Write ``changes`` as version ``version`` into ``path`` and return the longer log."""
        rows = changes.select(
            "_row_id", F.lit(version).cast("bigint").alias("_version"),
            (commit_ts if commit_ts is not None else F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()))
            .cast("timestamp_ntz").alias("_commit_ts"),
            F.lit(statement_id or f"v{version}").alias("_statement_id"),
            "_action", "_is_update", *self.payload)
        folder = f"{path}/_version={version}"
        if not committed(spark, folder):
            rows.write.mode("append").parquet(folder)
        written = spark.read.parquet(folder).withColumn("_version", F.lit(version).cast("bigint"))
        return ChangeLog(self.frame.unionByName(written.select(*self.frame.columns)), self.floor)


def restore(log: ChangeLog, to_version: int, current: int) -> DataFrame:
    """Change rows that bring the state after ``current`` back to the state after ``to_version``
    (one aggregation computes both states)."""
    pairs = ch.snapshot_pair(log.frame, current, to_version, log.payload)
    return ch.change_rows(pairs, "_a", "_b", log.payload)


def undo(log: ChangeLog, bad_version: int, current: int) -> DataFrame:
    """Change rows that take back what the write ``bad_version`` did, column by column, and keep all that
    was written since. A column of a row gets its former value back if the write changed it and no later
    image up to ``current`` holds another value than the write's. Rows that the write added or removed,
    or that are gone by now, stay as they are.

    One aggregation by row: whether a column was written again follows from the least and greatest value
    and the number of nulls among its later images."""
    version, order, payload = F.col("_version"), ch.event_order(), log.payload
    image = F.struct("_action", *payload)
    later = (version > bad_version) & (F.col("_action") == ch.INSERT)
    rewritten = [column for at, c in enumerate(payload) for column in (
        F.min(F.when(later, F.col(c))).alias(f"_least{at}"), F.max(F.when(later, F.col(c))).alias(f"_most{at}"),
        F.count_if(later & F.col(c).isNull()).alias(f"_nulls{at}"))]
    states = log.frame.where(version <= current).groupBy("_row_id").agg(
        F.max_by(image, F.when(version < bad_version, order)).alias("_before"),
        F.max_by(image, F.when(version <= bad_version, order)).alias("_bad"),
        F.max_by(image, order).alias("_now"), *rewritten)
    present = [F.col(f"{state}._action") == ch.INSERT for state in ("_before", "_bad", "_now")]

    def repaired(at: int, c: str) -> Column:
        before, bad = F.col("_before")[c], F.col("_bad")[c]
        kept = (F.col(f"_least{at}").isNull() | (F.col(f"_least{at}").eqNullSafe(bad) & F.col(f"_most{at}").eqNullSafe(bad))) \
            & ((F.col(f"_nulls{at}") == 0) | bad.isNull())
        return F.when(kept & ~before.eqNullSafe(bad), before).otherwise(F.col("_now")[c]).alias(c)

    pairs = states.where(present[0] & present[1] & present[2]).select(
        "_row_id", F.struct(*[F.col("_now")[c].alias(c) for c in payload]).alias("_old"),
        F.struct(*[repaired(at, c) for at, c in enumerate(payload)]).alias("_new"))
    return ch.change_rows(pairs, "_old", "_new", payload)


def row_history(log: DataFrame) -> DataFrame:
    """The log as a table with validity periods: ``_row_id, valid_from, valid_to`` (null while it lasts) and
    the image that held from one version until before the other. ``valid_from <= v and (valid_to is null or
    valid_to > v)`` is the state after version v. Updates that change nothing start no new row."""
    payload = ch.payload_of(log)
    image = F.when(F.col("_action") == ch.INSERT, F.struct(*payload))
    states = log.repartition("_row_id").groupBy("_row_id", "_version").agg(F.max_by(F.struct(image.alias("image")), ch.event_order()).alias("_state"))
    states = states.select("_row_id", "_version", F.col("_state.image").alias("_image"))
    by_version = Window.partitionBy("_row_id").orderBy("_version")
    changed = ~F.col("_image").eqNullSafe(F.lag("_image").over(by_version))
    turns = states.withColumn("_changed", changed).where("_changed")
    return (turns.withColumn("valid_to", F.lead("_version").over(by_version)).where("_image is not null")
            .select("_row_id", F.col("_version").alias("valid_from"), "valid_to", "_image.*"))


def branch(parent: ChangeLog, at_version: int, own: DataFrame | None = None) -> ChangeLog:
    """A branch: the parent's log up to ``at_version`` plus the branch's own changes. Nothing of
    the parent is copied or changed."""
    base = parent.frame.where(F.col("_version") <= F.lit(at_version))
    frame = base if own is None else base.unionByName(own.select(*base.columns))
    return ChangeLog(frame, parent.floor)


def expire(log: ChangeLog, cutoff_version) -> tuple[ChangeLog, DataFrame]:
    """Drop history before ``cutoff_version``: its state becomes INSERT rows at that version and
    every later change row is kept once. Reads before the cutoff raise afterwards."""
    frame = log.frame
    base = ch.snapshot(frame, cutoff_version, log.payload)
    cutoff_ts = frame.where(F.col("_version") == cutoff_version).select(F.max("_commit_ts")).scalar()
    seeded = base.select("_row_id", F.lit(cutoff_version).cast("bigint").alias("_version"),
                         cutoff_ts.alias("_commit_ts"), F.lit(None).cast("string").alias("_statement_id"),
                         F.lit(ch.INSERT).alias("_action"), F.lit(False).alias("_is_update"), *log.payload)
    later = ch.distinct_changes(frame.where(F.col("_version") > cutoff_version))
    retained = seeded.unionByName(later.select(*seeded.columns))
    return ChangeLog(retained, cutoff_version if isinstance(cutoff_version, int) else log.floor), retained


def record_cutoff(spark: SparkSession, path: str, cutoff_version: int) -> None:
    """Store the retention cutoff beside a retained log, so later readers refuse older reads."""
    spark.createDataFrame([(cutoff_version,)], "cutoff_version bigint").write.mode("append").parquet(path)


def open_retained(spark: SparkSession, log: DataFrame, cutoff_path: str) -> ChangeLog:
    """A retained log with its recorded cutoff as the earliest readable version."""
    floor = spark.read.parquet(cutoff_path).agg(F.max("cutoff_version")).collect()[0][0]
    return ChangeLog(log, int(floor or 0))
