"""Change logs: snapshots, net changes between versions, appended rows and snapshot diffs.

A change log has the payload columns plus ``_row_id`` (row identity), ``_version`` (statement
number), ``_commit_ts``, ``_statement_id``, ``_action`` (``INSERT`` or ``DELETE``) and
``_is_update``. An update is a ``DELETE`` of the old image and an ``INSERT`` of the new one in one
version. Within a version a ``DELETE`` comes before an ``INSERT``. Rows delivered twice are
identical and never change a result.

Every operator here is one aggregation by ``_row_id`` with partial (map-side) aggregation, so a
row identity with very many events does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, DELETE = "INSERT", "DELETE"
LOG_COLUMNS = ["_row_id", "_version", "_commit_ts", "_statement_id", "_action", "_is_update"]
CHANGE_COLUMNS = ["_row_id", "_action", "_is_update"]


def payload_of(log: DataFrame) -> list[str]:
    return [c for c in log.columns if c not in LOG_COLUMNS]


def event_order() -> Column:
    """Order of events of one row: by version, a DELETE before an INSERT."""
    return F.struct(F.col("_version"), F.when(F.col("_action") == DELETE, F.lit(0)).otherwise(F.lit(1)))


def _image(payload: Sequence[str]) -> Column:
    return F.struct(F.col("_action"), *[F.col(c) for c in payload])


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per change: copies agree on ``_row_id, _version, _action``."""
    return log.dropDuplicates(["_row_id", "_version", "_action"])


def snapshot(log: DataFrame, version, payload: Sequence[str] | None = None) -> DataFrame:
    """The table after ``version``: each row's last event up to it, kept if it is an INSERT."""
    payload = list(payload or payload_of(log))
    last = (log.where(F.col("_version") <= _lit_or_col(version))
            .groupBy("_row_id").agg(F.max_by(_image(payload), event_order()).alias("_e")))
    return last.where(F.col("_e._action") == INSERT).select("_row_id", *[F.col(f"_e.{c}").alias(c) for c in payload])


def snapshot_pair(log: DataFrame, first, second, payload: Sequence[str] | None = None) -> DataFrame:
    """Both snapshots in one pass: ``_row_id, _a, _b`` with each image (null when absent)."""
    payload = list(payload or payload_of(log))
    v = F.col("_version")

    def upto(x) -> Column:
        return F.when(v <= _lit_or_col(x), event_order())

    agg = (log.where(v <= F.greatest(_lit_or_col(first), _lit_or_col(second)))
           .groupBy("_row_id").agg(F.max_by(_image(payload), upto(first)).alias("_ea"),
                                   F.max_by(_image(payload), upto(second)).alias("_eb")))
    return agg.select("_row_id", _kept(payload, "_ea", INSERT).alias("_a"), _kept(payload, "_eb", INSERT).alias("_b"))


def _kept(payload: Sequence[str], event: str, action: str) -> Column:
    """The payload of an event as a struct when the event has the given action, else null."""
    return F.when(F.col(f"{event}._action") == action,
                  F.struct(*[F.col(f"{event}.{c}").alias(c) for c in payload]))


def same_image(a: Column, b: Column, payload: Sequence[str]) -> Column:
    """Images equal field by field, nulls equal."""
    cond = F.lit(True)
    for c in payload:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def change_rows(pairs: DataFrame, old: str, new: str, payload: Sequence[str]) -> DataFrame:
    """From ``old``/``new`` images per ``_row_id`` to change rows: DELETE old, INSERT new, both
    flagged as an update when both exist; nothing when the images are equal."""
    o, n = F.col(old), F.col(new)
    both = o.isNotNull() & n.isNotNull()
    changed = ~(both & same_image(o, n, payload))

    def row(action: str, img: Column) -> Column:
        return F.when(img.isNotNull() & changed, F.struct(
            F.lit(action).alias("_action"), both.alias("_is_update"), *[img[c].alias(c) for c in payload]))

    return (pairs.select("_row_id", F.explode(F.array(row(DELETE, o), row(INSERT, n))).alias("_c"))
            .where(F.col("_c").isNotNull()).select("_row_id", "_c.*"))


def net_changes(log: DataFrame, after, until, payload: Sequence[str] | None = None) -> DataFrame:
    """Changes in versions ``after < v <= until`` netted per row: the first event's old image (if
    a DELETE) against the last event's new image (if an INSERT)."""
    payload = list(payload or payload_of(log))
    v = F.col("_version")
    events = log.where((v > _lit_or_col(after)) & (v <= _lit_or_col(until)))
    ends = events.groupBy("_row_id").agg(F.min_by(_image(payload), event_order()).alias("_first"),
                                         F.max_by(_image(payload), event_order()).alias("_last"))
    pairs = ends.select("_row_id", _kept(payload, "_first", DELETE).alias("_old"),
                        _kept(payload, "_last", INSERT).alias("_new"))
    return change_rows(pairs, "_old", "_new", payload)


def final_images(log: DataFrame, after, until, payload: Sequence[str] | None = None) -> DataFrame:
    """Per row identity changed in ``after < v <= until``: ``_new``, its image after the range
    (null when its last event is a DELETE). Applying these by row identity moves any state at
    ``after`` to the state at ``until`` without trusting the DELETE images."""
    payload = list(payload or payload_of(log))
    v = F.col("_version")
    events = log.where((v > _lit_or_col(after)) & (v <= _lit_or_col(until)))
    last = events.groupBy("_row_id").agg(F.max_by(_image(payload), event_order()).alias("_last"))
    return last.select("_row_id", _kept(payload, "_last", INSERT).alias("_new"))


def last_images(events: DataFrame, payload: Sequence[str] | None = None) -> DataFrame:
    """Per row identity among ``events``: ``_new``, its last image (null after a DELETE), and ``_order``, a
    number that grows with the events of a row, so that later ones can be told from late ones."""
    payload = list(payload or payload_of(events))
    order = 2 * F.col("_version") + (F.col("_action") == INSERT).cast("bigint")
    last = events.groupBy("_row_id").agg(F.max_by(_image(payload), event_order()).alias("_last"), F.max(order).alias("_order"))
    return last.select("_row_id", "_order", _kept(payload, "_last", INSERT).alias("_new"))


def diff(old: DataFrame, new: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Change rows that turn snapshot ``old`` into snapshot ``new`` (full outer join on row id)."""
    o = old.select("_row_id", F.struct(*payload).alias("_old"))
    n = new.select("_row_id", F.struct(*payload).alias("_new"))
    return change_rows(o.join(n, "_row_id", "full_outer"), "_old", "_new", payload)


def appended(log: DataFrame, after, until, payload: Sequence[str] | None = None) -> DataFrame:
    """Rows inserted in ``after < v <= until`` as inserted, ignoring later updates or deletes."""
    payload = list(payload or payload_of(log))
    v = F.col("_version")
    ins = log.where((v > _lit_or_col(after)) & (v <= _lit_or_col(until))
                    & (F.col("_action") == INSERT) & ~F.col("_is_update"))
    return distinct_changes(ins).select(*CHANGE_COLUMNS, *payload)


def unread_counts(log: DataFrame, positions: Sequence[int], until: int) -> DataFrame:
    """How many rows ``net_changes`` has from each position up to ``until``, as ``position, unread_rows``.

    One pass over the log serves all positions: they share each row's last event, and every position
    adds only the first event after it. The log is read from the least position on."""
    payload, version = payload_of(log), F.col("_version")
    starts = sorted(set(positions))
    if not starts:
        return log.sparkSession.createDataFrame([], "position bigint, unread_rows bigint")
    events = log.where((version > starts[0]) & (version <= until))
    ends = events.groupBy("_row_id").agg(
        F.max_by(_image(payload), event_order()).alias("_last"), F.max("_version").alias("_latest"),
        *[F.min_by(_image(payload), F.when(version > start, event_order())).alias(f"_first{at}") for at, start in enumerate(starts)])

    def unread(at: int, start: int) -> Column:
        old, new = F.col(f"_first{at}._action") == DELETE, F.col("_last._action") == INSERT
        same = old & new & same_image(F.col(f"_first{at}"), F.col("_last"), payload)
        return F.when((F.col("_latest") > start) & ~same, old.cast("bigint") + new.cast("bigint")).otherwise(0)

    counts = ends.agg(*[F.coalesce(F.sum(unread(at, start)), F.lit(0)).alias(f"n{at}") for at, start in enumerate(starts)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(start).cast("bigint").alias("position"), F.col(f"n{at}").alias("unread_rows"))
        for at, start in enumerate(starts)])))


def log_faults(log: DataFrame) -> DataFrame:
    """Events that contradict the log itself, as ``_row_id, _version, _action, fault``: an INSERT after an
    INSERT (``ROW_EXISTS``), a DELETE without a row (``NO_ROW``) or of another image than the last one
    (``WRONG_IMAGE``), and half of an update without the other half (``HALF_UPDATE``).

    Each event is compared with its neighbours in its row's history. Copies count once, whatever order
    the log is stored in. The log is shuffled once, by row; a row's history streams through its task.
    """
    payload = payload_of(log)
    event = F.struct("_version", "_action", "_is_update", *payload)
    history = Window.partitionBy("_row_id").orderBy("_version", F.col("_action") == INSERT)
    events = (log.repartition("_row_id").dropDuplicates(["_row_id", "_version", "_action"])
              .withColumns({"_before": F.lag(event).over(history), "_after": F.lead(event).over(history)}))
    inserted, before = F.col("_action") == INSERT, F.col("_before")
    existed = F.coalesce(before["_action"] == INSERT, F.lit(False))
    other = F.when(inserted, before).otherwise(F.col("_after"))
    whole = F.coalesce((other["_version"] == F.col("_version")) & other["_is_update"] & (other["_action"] != F.col("_action")), F.lit(False))
    same = F.lit(True)
    for c in payload:
        same = same & before[c].eqNullSafe(F.col(c))
    fault = (F.when(inserted & existed, "ROW_EXISTS").when(~inserted & ~existed, "NO_ROW")
             .when(~inserted & ~same, "WRONG_IMAGE").when(F.col("_is_update") & ~whole, "HALF_UPDATE"))
    return events.select("_row_id", "_version", "_action", fault.alias("fault")).where(F.col("fault").isNotNull())


def version_at(log: DataFrame, ts: Column, inclusive: bool = True) -> Column:
    """Scalar subquery: the highest version committed at (or strictly before) ``ts``, else 0."""
    cond = F.col("_commit_ts") <= ts if inclusive else F.col("_commit_ts") < ts
    return log.where(cond).select(F.coalesce(F.max("_version"), F.lit(0))).scalar()


def last_version(log: DataFrame) -> Column:
    return log.select(F.coalesce(F.max("_version"), F.lit(0))).scalar()
