"""Jobs over the retail staging table's change log: change capture, as-of reads, row changes,
merges into an enriched target, restore, branches, retention and a refreshed summary.

The staging payload is text (``id, product, price, amount, store_id``). Typing follows one rule
everywhere: ``id`` and ``amount`` are integers when their trimmed text is one; ``price`` is
``decimal(38,0)`` rounded half away from zero when it is a plain decimal number; ``store_id``
joins ``store_sites`` when its trimmed text is an integer. Rows without a store are left out of
the enriched target.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import to_bigint, to_decimal0
from ..operators import changes as ch
from ..operators.history import ChangeLog, expire, open_retained, record_cutoff
from ..operators.history import branch as branch_log
from ..operators.history import restore as restore_changes
from ..operators.history import row_history, undo
from ..operators.merge import When, delete, merge, merge_conflicts, truncate, update
from ..operators.summary import SummarySpec, refresh_from_log, summarize
from ..tables import read_table
from ..workspace import new_workspace, table_path
from .common import record_failure, utc

PAYLOAD = ["id", "product", "price", "amount", "store_id"]
ENRICHED = ["_row_id", "id", "product", "price", "amount", "store_id", "location", "employees"]


def change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    return ChangeLog(read_table(spark, data_dir, "retail_changes"))


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_sites").select("store_id", "location", "employees")


def enrich(df: DataFrame, store_sites: DataFrame, keep=(), how: str = "inner") -> DataFrame:
    """Type the text payload and join each row to its store; rows without one are dropped, or keep
    a null store with ``how="left"``.
    ``store_sites`` is a reference table, small enough for the planner to broadcast."""
    typed = df.select("_row_id", *keep, to_bigint(F.col("id")).alias("id"), "product",
                      to_decimal0(F.col("price")).alias("price"), to_bigint(F.col("amount")).alias("amount"),
                      to_bigint(F.col("store_id")).alias("store_id"))
    return typed.join(store_sites, "store_id", how).select(*ENRICHED[:1], *keep, *ENRICHED[1:])


# ---- change capture ------------------------------------------------------------------------------

def net_changes(spark: SparkSession, data_dir: str, after: int = 200, until: int = 480) -> DataFrame:
    """Net inserts, updates and deletes between two versions, per row identity."""
    return change_log(spark, data_dir).net_changes(after, until)


def append_only_changes(spark: SparkSession, data_dir: str, after: int = 200, until: int = 480) -> DataFrame:
    """Rows inserted between two versions as inserted, whatever happened to them later."""
    return ch.appended(change_log(spark, data_dir).frame, after, until, PAYLOAD)


def changes_since(spark: SparkSession, data_dir: str, since: str = "2024-07-01 00:00:00") -> DataFrame:
    """Net changes since a point in time, read without moving any consumer's position."""
    log = change_log(spark, data_dir).frame
    return ch.net_changes(log, ch.version_at(log, utc(since)), ch.last_version(log), PAYLOAD)


# ---- as-of reads -----------------------------------------------------------------------------------

def as_of_offset(spark: SparkSession, data_dir: str, now: str = "2025-01-01 00:00:00",
                 seconds: int = 7776000) -> DataFrame:
    """The table as it was ``seconds`` before ``now`` (inclusive)."""
    log = change_log(spark, data_dir)
    return log.at_time(utc(now) - F.make_interval(secs=F.lit(seconds)))


def before_timestamp(spark: SparkSession, data_dir: str, ts: str = "2024-10-01 00:00:00") -> DataFrame:
    """The table just before an instant."""
    return change_log(spark, data_dir).at_time(utc(ts), inclusive=False)


def statement_of(log: ChangeLog, version: int) -> str:
    return log.frame.where(F.col("_version") == version).select("_statement_id").limit(1).collect()[0][0]


def before_statement(spark: SparkSession, data_dir: str, version: int = 431) -> DataFrame:
    """The table just before the write statement of ``version`` (found by its statement id)."""
    log = change_log(spark, data_dir)
    return log.before_statement(statement_of(log, version))


# ---- row changes -------------------------------------------------------------------------------------

def _append(spark: SparkSession, log: ChangeLog, changes: DataFrame, version: int, job: str) -> ChangeLog:
    return log.append(spark, changes, version, table_path(new_workspace(spark, job), "retail_changes"))


def update_rows(spark: SparkSession, data_dir: str, store: str = "12", price: str = "9.99") -> DataFrame:
    """Set the price on the rows of one store; the update pairs are appended as the next version."""
    log = change_log(spark, data_dir)
    state, changes = update(log.snapshot(480), {"price": F.lit(price)}, F.trim(F.col("store_id")) == F.lit(store))
    _append(spark, log, changes, 481, "retail_update_rows")
    return state


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows whose store is not a known store (null stores stay); deletes become version 481."""
    log = change_log(spark, data_dir)
    state = log.snapshot(480)
    known = stores(spark, data_dir).select(F.col("store_id").alias("_known"))
    flagged = state.join(known, to_bigint(F.col("store_id")) == F.col("_known"), "left")
    unknown = F.col("store_id").isNotNull() & F.col("_known").isNull()
    nxt, changes = delete(flagged, unknown)
    _append(spark, log, changes.drop("_known"), 481, "retail_delete_rows")
    return nxt.drop("_known")


def truncate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the table keeping its history: every row becomes a DELETE in version 481."""
    log = change_log(spark, data_dir)
    _, changes = truncate(log.snapshot(480))
    longer = _append(spark, log, changes, 481, "retail_truncate")
    return longer.frame.where(F.col("_version") == 481).select(*ch.CHANGE_COLUMNS, *PAYLOAD)


# ---- merges --------------------------------------------------------------------------------------------

def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert SNAP(480) into SNAP(200) on row identity."""
    log = change_log(spark, data_dir)
    clauses = [When(True, "update"), When(False, "insert")]
    return merge(log.snapshot(200), log.snapshot(480), ["_row_id"], clauses, source_unique=True)


def merge_conflicts_on_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge SNAP(480) into SNAP(200) by business id. The merge fails on an ambiguous id, its error is
    kept, and all such ids are returned."""
    log = change_log(spark, data_dir)
    target, source = log.snapshot(200), log.snapshot(480)
    merged = merge(target, source, ["id"], [When(True, "update"), When(False, "insert")])
    try:
        merged.write.parquet(table_path(new_workspace(spark, "retail_merge_conflicts"), "merged"))
    except Exception as failure:
        found = re.search("ambiguous merge: [^\n]*", str(failure))
        if not found:
            raise
        record_failure(spark, "retail_merge_conflicts", found[0])
    return merge_conflicts(target, source, ["id"]).select("id", "target_rows", "source_rows")


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the updates: matched rows take the new image and its store's attributes."""
    log, st = change_log(spark, data_dir), stores(spark, data_dir)
    return updated(enrich(log.snapshot(200), st), log.net_changes(200, 480), st)


def updated(target: DataFrame, changes: DataFrame, store_sites: DataFrame) -> DataFrame:
    """``target`` with the new images of updated rows. A new store that is not known leaves the
    row's location and employees null."""
    new = enrich(changes.where((F.col("_action") == ch.INSERT) & F.col("_is_update")), store_sites, how="left")
    return merge(target, new, ["_row_id"], [When(True, "update")], source_unique=True)


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the true deletes (not the old halves of updates)."""
    log, st = change_log(spark, data_dir), stores(spark, data_dir)
    return without_deleted(enrich(log.snapshot(200), st), log.net_changes(200, 480))


def without_deleted(target: DataFrame, changes: DataFrame) -> DataFrame:
    """``target`` without the rows that were deleted, whatever their old image says."""
    gone = changes.where((F.col("_action") == ch.DELETE) & ~F.col("_is_update"))
    return target.join(gone.select("_row_id"), "_row_id", "left_anti").select(*target.columns)


def enrich_final(images: DataFrame, store_sites: DataFrame, keep=()) -> DataFrame:
    """Typed, enriched final images (``final_images``) as merge source rows: ``_has_new`` is false
    when the row was deleted or its new image has no store, so the row leaves the target."""
    n = F.col("_new")
    typed = images.select("_row_id", *keep, n.isNotNull().alias("_present"), to_bigint(n["id"]).alias("id"),
                          n["product"].alias("product"), to_decimal0(n["price"]).alias("price"),
                          to_bigint(n["amount"]).alias("amount"), to_bigint(n["store_id"]).alias("store_id"))
    marked = store_sites.withColumn("_store", F.lit(True))
    joined = typed.join(marked, "store_id", "left")
    return joined.select(*ENRICHED, *keep, (F.col("_present") & F.col("_store").isNotNull()).alias("_has_new"))


def apply_all_clauses() -> list[When]:
    """Delete rows whose last change removed them, update the rest, insert new row identities."""
    return [When(True, "delete", condition=~F.col("s._has_new")), When(True, "update"),
            When(False, "insert", condition=F.col("s._has_new"))]


def apply_all(spark: SparkSession, data_dir: str, after: int = 200, until: int = 480) -> DataFrame:
    """Apply inserts, updates and deletes in one merge keyed on row identity; the target is written."""
    log, st = change_log(spark, data_dir), stores(spark, data_dir)
    target = enrich(log.snapshot(after), st)
    source = enrich_final(ch.final_images(log.frame, after, until, PAYLOAD), st)
    merged = merge(target, source, ["_row_id"], apply_all_clauses(), source_unique=True)
    path = table_path(new_workspace(spark, "retail_apply_all"), "retail_enriched")
    merged.write.parquet(path)
    return spark.read.parquet(path)


# ---- restore, branches, retention --------------------------------------------------------------------

def restore(spark: SparkSession, data_dir: str, bad_version: int = 431, current: int = 480) -> DataFrame:
    """Undo a bad write: version 481 returns the table to its state before ``bad_version``."""
    log = change_log(spark, data_dir)
    fix = restore_changes(log, bad_version - 1, current)
    longer = _append(spark, log, fix, current + 1, "retail_restore")
    return longer.frame.where(F.col("_version") == current + 1).select(
        "_row_id", "_version", "_action", "_is_update", *PAYLOAD)


def undo_update(spark: SparkSession, data_dir: str, bad_version: int = 431, current: int = 480) -> DataFrame:
    """Take back one erroneous update but keep every correct change since: the repairs are appended as the
    next version, and earlier versions stay readable."""
    log = change_log(spark, data_dir)
    longer = _append(spark, log, undo(log, bad_version, current), current + 1, "retail_undo_update")
    return longer.snapshot(current + 1)


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the change log that contradict its history, to be looked at before changes are applied."""
    return ch.log_faults(change_log(spark, data_dir).frame)


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log as a stored history with validity periods, so that a past state is a plain filter."""
    path = table_path(new_workspace(spark, "retail_row_history"), "retail_history")
    row_history(change_log(spark, data_dir).frame).write.parquet(path)
    return spark.read.parquet(path)


def branch(spark: SparkSession, data_dir: str, at_version: int = 300) -> DataFrame:
    """Branch at SNAP(300), delete store 7 on it, branch again and zero every amount there."""
    parent = change_log(spark, data_dir)
    ws = new_workspace(spark, "retail_branch")
    first = branch_log(parent, at_version)
    _, deletes = delete(first.snapshot(at_version), F.trim(F.col("store_id")) == F.lit("7"))
    first = first.append(spark, deletes, at_version + 1, table_path(ws, "branch_1"))
    second = branch_log(first, at_version + 1)
    _, zeroed = update(second.snapshot(at_version + 1), {"amount": F.lit("0")})
    second = second.append(spark, zeroed, at_version + 2, table_path(ws, "branch_2"))
    return second.snapshot(at_version + 2)


def retention(spark: SparkSession, data_dir: str, now: str = "2025-01-01 00:00:00", days: int = 30) -> DataFrame:
    """Drop history older than ``days`` before ``now``; the cutoff state is kept as inserts."""
    log = change_log(spark, data_dir)
    cutoff = log.frame.where(F.col("_commit_ts") <= utc(now) - F.make_interval(days=F.lit(days))) \
        .select(F.coalesce(F.max("_version"), F.lit(0))).collect()[0][0]
    _, retained = expire(log, int(cutoff))
    ws = new_workspace(spark, "retail_retention")
    retained.write.parquet(table_path(ws, "retail_changes"))
    record_cutoff(spark, table_path(ws, "retention_cutoff"), int(cutoff))
    kept = open_retained(spark, spark.read.parquet(table_path(ws, "retail_changes")), table_path(ws, "retention_cutoff"))
    return kept.frame.select("_row_id", "_version", "_action", "_is_update", *PAYLOAD)


# ---- summary -------------------------------------------------------------------------------------------

STORE_SUMMARY = SummarySpec(
    keys={"store_id": lambda: to_bigint(F.col("store_id"))},
    measures={"row_count": lambda: F.count("*"),
              "amount_sum": lambda: F.sum(to_bigint(F.col("amount"))),
              "price_min": lambda: F.min(to_decimal0(F.col("price"))),
              "price_max": lambda: F.max(to_decimal0(F.col("price")))})


def summary_build(spark: SparkSession, data_dir: str, version: int = 480) -> DataFrame:
    """Store rows, amount total and price range per store over the current table."""
    path = table_path(new_workspace(spark, "retail_summary_build"), "store_summary")
    summarize(change_log(spark, data_dir).snapshot(version), STORE_SUMMARY).write.parquet(path)
    return spark.read.parquet(path)


def summary_refresh(spark: SparkSession, data_dir: str, built_at: int = 300, until: int = 480) -> DataFrame:
    """Build the summary at ``built_at``, then refresh it from the later changes only."""
    from ..streaming.batches import latest, write_once
    log = change_log(spark, data_dir)
    stored = table_path(new_workspace(spark, "retail_summary_refresh"), "store_summary")
    # the stored summary is replaced by writing its next version; readers take the newest
    write_once(spark, summarize(log.snapshot(built_at), STORE_SUMMARY), stored, 0)
    fresh = refresh_from_log(latest(spark, stored), log, built_at, until, STORE_SUMMARY)
    write_once(spark, fresh, stored, 1)
    return latest(spark, stored)


# ---- streams ---------------------------------------------------------------------------------------

def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole log as a stream and append each new plain insert, typed and joined to its
    store, to the enriched target once."""
    from ..streaming.batches import read_all
    from ..streaming.changes import enrich_inserts, table_stream
    ws = new_workspace(spark, "retail_stream_enrich")
    st = stores(spark, data_dir)
    log = table_stream(spark, data_dir, "retail_changes")
    target = table_path(ws, "retail_enriched")
    q = enrich_inserts(spark, log, lambda df: enrich(df, st, keep=["_version"]), target, table_path(ws, "_checkpoint"))
    q.awaitTermination()
    return read_all(spark, target).select(*ENRICHED)


def target_rows(store_sites: DataFrame):
    """Shapes the last images of changed rows into typed, enriched rows of the target (see ``sync_target``)."""
    return lambda images: enrich_final(images, store_sites, keep=["_order"]).withColumnRenamed("_has_new", "_live")


CONSUMER_RUNS = (("A", 1, 100), ("A", 2, 250), ("A", 3, 480), ("B", 1, 480))


def stream_consume(spark: SparkSession, data_dir: str, runs=CONSUMER_RUNS) -> DataFrame:
    """Two consumers over one log, each advancing only its own position after its sink write."""
    from ..streaming.batches import read_all
    from ..streaming.changes import consume
    log = change_log(spark, data_dir).frame
    ws = new_workspace(spark, "retail_stream_consume")
    sink, positions = table_path(ws, "sink"), table_path(ws, "positions")
    for consumer, run, until in runs:
        consume(spark, log, consumer, run, until, sink, positions)
    return read_all(spark, sink).select("consumer", F.col("run").cast("int").alias("run"), *ch.CHANGE_COLUMNS, *PAYLOAD)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far three consumers have read, and how many net changes wait for each: A has read up to version
    250, B nothing yet, C everything. Asking moves no position."""
    from ..streaming.changes import consume, register, stored_positions
    log = change_log(spark, data_dir).frame
    latest = int(log.agg(F.coalesce(F.max("_version"), F.lit(0))).first()[0])
    ws = new_workspace(spark, "retail_consumer_lag")
    sink, positions = table_path(ws, "sink"), table_path(ws, "positions")
    register(spark, "B", positions)
    for consumer, until in (("A", 250), ("C", latest)):
        consume(spark, log, consumer, 1, until, sink, positions)
    return lag(log, stored_positions(spark, positions), latest)


def lag(log: DataFrame, positions: DataFrame, latest: int) -> DataFrame:
    """``consumer, position, latest_version, unread_rows`` for each stored position."""
    known = [row["position"] for row in positions.select("position").distinct().collect()]
    return positions.join(ch.unread_counts(log, known, latest), "position").select(
        "consumer", "position", F.lit(latest).cast("bigint").alias("latest_version"), "unread_rows")


# ---- reference SQL ------------------------------------------------------------------------------

_P = ", ".join(PAYLOAD)
_AR = "CASE WHEN _action = 'DELETE' THEN 0 ELSE 1 END"
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_DEC = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        "THEN CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38,12)), 0) AS DECIMAL(38,0)) END")


def snap_sql(v: str) -> str:
    """The staging state after version ``v`` (an SQL expression)."""
    return (f"(SELECT _row_id, {_P} FROM (SELECT * FROM retail_changes WHERE _version <= {v} "
            f"QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _version DESC, {_AR} DESC) = 1) "
            "WHERE _action = 'INSERT')")


def net_sql(a: str, b: str) -> str:
    """Net change rows between versions ``a`` (exclusive) and ``b`` (inclusive)."""
    old = ", ".join(f"f.{c} AS o_{c}" for c in PAYLOAD)
    new = ", ".join(f"l.{c} AS n_{c}" for c in PAYLOAD)
    same = " AND ".join(f"o_{c} IS NOT DISTINCT FROM n_{c}" for c in PAYLOAD)
    rng = f"SELECT * FROM retail_changes WHERE _version > {a} AND _version <= {b}"
    pairs = (f"SELECT f._row_id, f._action = 'DELETE' AS has_old, l._action = 'INSERT' AS has_new, {old}, {new} FROM "
             f"({rng} QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _version, {_AR}) = 1) f JOIN "
             f"({rng} QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _version DESC, {_AR} DESC) = 1) l "
             "USING (_row_id)")
    keep = f"NOT (has_old AND has_new AND {same})"
    return (f"(SELECT _row_id, 'DELETE' AS _action, has_old AND has_new AS _is_update, "
            + ", ".join(f"o_{c} AS {c}" for c in PAYLOAD) + f" FROM ({pairs}) WHERE has_old AND {keep} "
            f"UNION ALL SELECT _row_id, 'INSERT' AS _action, has_old AND has_new AS _is_update, "
            + ", ".join(f"n_{c} AS {c}" for c in PAYLOAD) + f" FROM ({pairs}) WHERE has_new AND {keep})")


def enriched_sql(rel: str, keep: str = "") -> str:
    """Typed rows of ``rel`` joined to their store; ``keep`` lists extra columns to carry."""
    extra = f"{keep}, " if keep else ""
    return (f"(SELECT s._row_id, {extra}{_INT.format(c='s.id')} AS id, s.product, {_DEC.format(c='s.price')} AS price, "
            f"{_INT.format(c='s.amount')} AS amount, st.store_id, st.location, st.employees FROM {rel} s "
            f"JOIN store_sites st ON st.store_id = {_INT.format(c='s.store_id')})")


def _version_at(ts: str, op: str = "<=") -> str:
    return f"(SELECT coalesce(max(_version), 0) FROM retail_changes WHERE _commit_ts {op} {ts})"


_LAST = "(SELECT max(_version) FROM retail_changes)"
NET_CHANGES_SQL = f"SELECT * FROM {net_sql('200', '480')}"
APPEND_ONLY_CHANGES_SQL = (f"SELECT _row_id, _action, _is_update, {_P} FROM retail_changes WHERE _version > 200 "
                           "AND _version <= 480 AND _action = 'INSERT' AND NOT _is_update "
                           "QUALIFY row_number() OVER (PARTITION BY _row_id, _version, _action) = 1")
CHANGES_SINCE_SQL = f"SELECT * FROM {net_sql(_version_at(chr(39) + '2024-07-01 00:00:00' + chr(39) + '::TIMESTAMP'), _LAST)}"
AS_OF_OFFSET_SQL = (f"SELECT * FROM {snap_sql(_version_at('TIMESTAMP ' + chr(39) + '2025-01-01 00:00:00' + chr(39) + ' - INTERVAL 7776000 SECOND'))}")
BEFORE_TIMESTAMP_SQL = f"SELECT * FROM {snap_sql(_version_at('TIMESTAMP ' + chr(39) + '2024-10-01 00:00:00' + chr(39), '<'))}"
BEFORE_STATEMENT_SQL = (f"SELECT * FROM {snap_sql('(SELECT max(_version) - 1 FROM retail_changes WHERE _statement_id = (SELECT any_value(_statement_id) FROM retail_changes WHERE _version = 431))')}")
UPDATE_ROWS_SQL = (f"SELECT _row_id, id, product, CASE WHEN trim(store_id) = '12' THEN '9.99' ELSE price END AS price, "
                   f"amount, store_id FROM {snap_sql('480')}")
DELETE_ROWS_SQL = (f"SELECT * FROM {snap_sql('480')} s WHERE s.store_id IS NULL OR EXISTS "
                   f"(SELECT 1 FROM store_sites st WHERE st.store_id = {_INT.format(c='s.store_id')})")
TRUNCATE_SQL = f"SELECT _row_id, 'DELETE' AS _action, FALSE AS _is_update, {_P} FROM {snap_sql('480')}"
MERGE_UPSERT_SQL = (f"SELECT * FROM {snap_sql('480')} UNION ALL SELECT * FROM {snap_sql('200')} t "
                    f"WHERE t._row_id NOT IN (SELECT _row_id FROM {snap_sql('480')})")
MERGE_CONFLICTS_SQL = (f"SELECT id, t.n AS target_rows, s.n AS source_rows FROM "
                       f"(SELECT id, count(*) AS n FROM {snap_sql('200')} WHERE id IS NOT NULL GROUP BY id) t JOIN "
                       f"(SELECT id, count(*) AS n FROM {snap_sql('480')} WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2) s "
                       "USING (id)")
_COLS = ", ".join(ENRICHED)
_TARGET = enriched_sql(snap_sql("200"))
_CHANGES = net_sql("200", "480")
_NEW_IMAGES = enriched_sql(f"(SELECT * FROM {_CHANGES} WHERE _action = 'INSERT' AND _is_update)").replace(
    "JOIN store_sites", "LEFT JOIN store_sites").replace("st.store_id,", f"{_INT.format(c='s.store_id')} AS store_id,")
APPLY_UPDATES_SQL = (f"SELECT {_COLS} FROM {_TARGET} t WHERE t._row_id NOT IN (SELECT _row_id FROM {_CHANGES} "
                     f"WHERE _action = 'INSERT' AND _is_update) UNION ALL SELECT {', '.join('c.' + c for c in ENRICHED)} "
                     f"FROM {_NEW_IMAGES} c JOIN {_TARGET} t USING (_row_id)")
APPLY_DELETES_SQL = (f"SELECT {_COLS} FROM {_TARGET} t WHERE t._row_id NOT IN (SELECT _row_id FROM {_CHANGES} "
                     "WHERE _action = 'DELETE' AND NOT _is_update)")
APPLY_ALL_SQL = f"SELECT {_COLS} FROM {enriched_sql(snap_sql('480'))}"
STREAM_ENRICH_SQL = (f"SELECT {_COLS} FROM {enriched_sql('(SELECT * FROM retail_changes WHERE _action = ' + chr(39) + 'INSERT' + chr(39) + ' AND NOT _is_update QUALIFY row_number() OVER (PARTITION BY _row_id, _version, _action) = 1)')}")


def _diff_sql(current: str, past: str, version: int) -> str:
    cur, old = snap_sql(current), snap_sql(past)
    same = " AND ".join(f"c.{c} IS NOT DISTINCT FROM p.{c}" for c in PAYLOAD)

    def cols(alias: str) -> str:
        return ", ".join(f"{alias}.{c}" for c in PAYLOAD)

    return (f"SELECT p._row_id, {version} AS _version, 'INSERT' AS _action, FALSE AS _is_update, {cols('p')} FROM {old} p "
            f"WHERE p._row_id NOT IN (SELECT _row_id FROM {cur}) "
            f"UNION ALL SELECT c._row_id, {version}, 'DELETE', FALSE, {cols('c')} FROM {cur} c "
            f"WHERE c._row_id NOT IN (SELECT _row_id FROM {old}) "
            f"UNION ALL SELECT c._row_id, {version}, 'DELETE', TRUE, {cols('c')} FROM {cur} c JOIN {old} p USING (_row_id) "
            f"WHERE NOT ({same}) "
            f"UNION ALL SELECT p._row_id, {version}, 'INSERT', TRUE, {cols('p')} FROM {cur} c JOIN {old} p USING (_row_id) "
            f"WHERE NOT ({same})")


RESTORE_SQL = _diff_sql("480", "430", 481)
BRANCH_SQL = (f"SELECT _row_id, id, product, price, '0' AS amount, store_id FROM {snap_sql('300')} "
              "WHERE coalesce(trim(store_id) <> '7', TRUE)")
_CUT = _version_at("TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY")
RETENTION_SQL = (f"SELECT _row_id, {_CUT} AS _version, 'INSERT' AS _action, FALSE AS _is_update, {_P} FROM {snap_sql(_CUT)} "
                 f"UNION ALL SELECT _row_id, _version, _action, _is_update, {_P} FROM retail_changes WHERE _version > {_CUT} "
                 "QUALIFY row_number() OVER (PARTITION BY _row_id, _version, _action) = 1")
SUMMARY_BUILD_SQL = (f"SELECT {_INT.format(c='store_id')} AS store_id, count(*) AS row_count, "
                     f"sum({_INT.format(c='amount')}) AS amount_sum, min({_DEC.format(c='price')}) AS price_min, "
                     f"max({_DEC.format(c='price')}) AS price_max FROM {snap_sql('480')} GROUP BY 1")
SUMMARY_REFRESH_SQL = SUMMARY_BUILD_SQL
STREAM_CONSUME_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS consumer, {r} AS run, * FROM {net_sql(str(a), str(b))}"
    for c, r, a, b in (("A", 1, 0, 100), ("A", 2, 100, 250), ("A", 3, 250, 480), ("B", 1, 0, 480)))


def _undo_sql() -> str:
    """Columns that version 431 changed and nobody wrote since take their values of SNAP(430)."""
    def repaired(c: str) -> str:
        return (f"CASE WHEN b._row_id IS NOT NULL AND e._row_id IS NOT NULL AND b.{c} IS DISTINCT FROM e.{c} AND NOT EXISTS "
                f"(SELECT 1 FROM retail_changes l WHERE l._row_id = n._row_id AND l._version > 431 AND l._version <= 480 "
                f"AND l._action = 'INSERT' AND l.{c} IS DISTINCT FROM e.{c}) THEN b.{c} ELSE n.{c} END AS {c}")
    return (f"SELECT n._row_id, {', '.join(repaired(c) for c in PAYLOAD)} FROM {snap_sql('480')} n "
            f"LEFT JOIN {snap_sql('430')} b USING (_row_id) LEFT JOIN {snap_sql('431')} e USING (_row_id)")


UNDO_UPDATE_SQL = _undo_sql()
_BEFORE = "lag({c}) OVER (PARTITION BY _row_id ORDER BY _version, " + _AR + ")"
LOG_AUDIT_SQL = (
    f"WITH once AS (SELECT * FROM retail_changes QUALIFY row_number() OVER (PARTITION BY _row_id, _version, _action) = 1), "
    f"events AS (SELECT *, {_BEFORE.format(c='_action')} AS last_action, "
    + " OR ".join(f"{_BEFORE.format(c=c)} IS DISTINCT FROM {c}" for c in PAYLOAD) + " AS differs, "
    "count(*) FILTER (WHERE _is_update) OVER (PARTITION BY _row_id, _version) AS halves FROM once) "
    "SELECT * FROM (SELECT _row_id, _version, _action, CASE WHEN _action = 'INSERT' AND last_action = 'INSERT' THEN 'ROW_EXISTS' "
    "WHEN _action = 'DELETE' AND last_action IS DISTINCT FROM 'INSERT' THEN 'NO_ROW' WHEN _action = 'DELETE' AND differs THEN 'WRONG_IMAGE' "
    "WHEN _is_update AND halves < 2 THEN 'HALF_UPDATE' END AS fault FROM events) WHERE fault IS NOT NULL")
CONSUMER_LAG_SQL = " UNION ALL ".join(
    f"SELECT '{consumer}' AS consumer, CAST({position} AS BIGINT) AS position, {_LAST} AS latest_version, "
    f"(SELECT count(*) FROM {net_sql(position, _LAST)}) AS unread_rows" for consumer, position in (("A", "250"), ("B", "0"), ("C", _LAST)))
_STATE = "struct_pack(" + ", ".join(f"{c} := {c}" for c in PAYLOAD) + ")"
ROW_HISTORY_SQL = (
    f"WITH states AS (SELECT _row_id, _version, CASE WHEN _action = 'INSERT' THEN {_STATE} END AS image FROM retail_changes "
    f"QUALIFY row_number() OVER (PARTITION BY _row_id, _version ORDER BY {_AR} DESC) = 1), "
    "turns AS (SELECT * FROM states QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY _row_id ORDER BY _version)) "
    f"SELECT _row_id, valid_from, valid_to, {', '.join(f'image.{c} AS {c}' for c in PAYLOAD)} FROM (SELECT _row_id, _version AS valid_from, "
    "lead(_version) OVER (PARTITION BY _row_id ORDER BY _version) AS valid_to, image FROM turns) WHERE image IS NOT NULL")
