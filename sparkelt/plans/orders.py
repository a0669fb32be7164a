"""Order file loads from the landing stage: load-once bulk loads under every error policy,
dry runs, reports, rejects and their repair, generated numbers, export and block sampling.

Orders files are the ``.csv`` files under the stage's orders folder, six comma-separated fields
with an optional double-quote enclosure and one header line. The target declares
``order_id VARCHAR(30), amount INT, profit INT, quantity INT, category VARCHAR(30),
subcategory VARCHAR(30)``; empty, ``NULL`` and ``null`` fields are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.identity import with_identity
from ..operators.load import (LoadAborted, LoadResult, LoadTarget, SkipFile, check_abort, commit, limit_bytes, load,
                              pending_files, preview, remove_folder, validate)
from ..operators.sampling import sample_files
from ..schema import Field, spec
from ..sources.csv import CsvFormat, split_record
from ..sources.sinks import read_csv_export, unload_csv
from ..sources.stage import csv_files, folder_files, folder_lines, scan_only
from ..tables import read_table
from ..workspace import new_workspace, stored, table_path
from . import sqltext
from .common import Stage, empty_like, ledger, load_target, record_failure, stage

ORDERS_FOLDER = "stage/landing/orders/"
ORDERS = spec("orders_raw",
              Field("order_id", "string", 30), Field("amount", "bigint"), Field("profit", "bigint"),
              Field("quantity", "bigint"), Field("category", "string", 30), Field("subcategory", "string", 30))
ORDERS_CSV = CsvFormat(null_if=("", "NULL", "null"))
SCHEMA_NAME, TABLE_NAME = "landing", "orders_raw"
ROW_COLUMNS = ["file_path", "row_number", *ORDERS.names]


def order_files(st: Stage, folder: str = ORDERS_FOLDER) -> DataFrame:
    return csv_files(st.files, folder)


def pending_orders(spark: SparkSession, data_dir: str, folder: str = ORDERS_FOLDER) -> DataFrame:
    return pending_files(order_files(stage(spark, data_dir), folder), ledger(spark, data_dir), TABLE_NAME)


def _load(spark: SparkSession, data_dir: str, *, force: bool = False, files: DataFrame | None = None,
          **options) -> tuple[Stage, LoadResult]:
    st = stage(spark, data_dir)
    if files is None:
        files = order_files(st) if force else pending_orders(spark, data_dir)
    return st, load(st.lines, files, ORDERS, ORDERS_CSV, **options)


def _rows_written(spark: SparkSession, data_dir: str, job: str, result: LoadResult) -> DataFrame:
    target = load_target(spark, job, SCHEMA_NAME, TABLE_NAME)
    commit(spark, result, target, ledger(spark, data_dir))
    return target.committed(spark, target.table).select(*ROW_COLUMNS)


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending orders files, dropping bad rows; rows, rejects, report and ledger are written."""
    _, result = _load(spark, data_dir)
    return _rows_written(spark, data_dir, "orders_bulk_load", result)


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of a load: every rejected line with its first error, tagged with the load id."""
    _, result = _load(spark, data_dir)
    target = load_target(spark, "orders_rejects", SCHEMA_NAME, TABLE_NAME)
    commit(spark, result, target, ledger(spark, data_dir))
    return target.committed(spark, target.quarantine).select(
        "file_path", "row_number", "column_name", "error_code", "rejected_record")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pending file: rows parsed, loaded, errors, first error and status."""
    return _load(spark, data_dir)[1].report


def failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the report rows of files with errors."""
    return (load_report(spark, data_dir).where(F.col("error_count") > 0)
            .select("file_path", "status", "rows_parsed", "rows_loaded", "error_count", "first_error"))


def load_folder(spark: SparkSession, root: str, target: LoadTarget) -> int:
    """Load the ``.csv`` files of a folder and its subfolders that ``target``'s own history does not know yet:
    rows, rejected lines and one ledger row per file. Returns the number of files; an unchanged folder has none."""
    files, history = folder_files(spark, root, ".*[.]csv"), target.read_ledger(spark)
    if history is not None:
        files = pending_files(files, history, target.table_name, target.schema_name)
    files = stored(files, "orders_folder_load")
    paths = [row["file_path"] for row in files.select("file_path").collect()]
    if paths:
        commit(spark, load(folder_lines(spark, root, paths), files, ORDERS, ORDERS_CSV), target, history)
    return len(paths)


def load_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load: on the first bad row nothing is loaded and the result is empty; the row's file,
    line and error are kept."""
    _, result = _load(spark, data_dir, on_error="abort")
    try:
        check_abort(result)
    except LoadAborted as stop:
        record_failure(spark, "orders_load_abort", str(stop), file_path=stop.file_path, row_number=stop.row_number,
                       error_code=stop.error_code)
        return empty_like(spark, result.rows.select(*ROW_COLUMNS))
    return _rows_written(spark, data_dir, "orders_load_abort", result)


def load_skip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip every file that has a bad row; skipped files are reported LOAD_FAILED."""
    _, result = _load(spark, data_dir, on_error=SkipFile())
    return _rows_written(spark, data_dir, "orders_load_skip_file", result)


def load_skip_file_count(spark: SparkSession, data_dir: str, max_errors: int = 2) -> DataFrame:
    """Skip files with more than ``max_errors`` bad rows; others lose only their bad rows."""
    _, result = _load(spark, data_dir, on_error=SkipFile(max_errors=max_errors))
    return _rows_written(spark, data_dir, "orders_load_skip_file_count", result)


def load_skip_file_percent(spark: SparkSession, data_dir: str, percent: float = 0.5) -> DataFrame:
    """Skip files whose bad rows exceed ``percent`` of their rows (a file at the threshold stays)."""
    _, result = _load(spark, data_dir, on_error=SkipFile(max_percent=percent))
    return _rows_written(spark, data_dir, "orders_load_skip_file_percent", result)


def validate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run returning the errors; nothing is written."""
    return _load(spark, data_dir)[1].rejects


def validate_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Dry run previewing the first ``n`` error-free rows by file and line."""
    return preview(_load(spark, data_dir)[1].rows, n)


def size_limited_load(spark: SparkSession, data_dir: str, budget: int = 20000) -> DataFrame:
    """Load whole pending files in path order while the bytes before each are within budget."""
    files = limit_bytes(pending_orders(spark, data_dir), budget)
    _, result = _load(spark, data_dir, files=files)
    return _rows_written(spark, data_dir, "orders_size_limited_load", result)


def truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut overlong text to the column length instead of rejecting the row."""
    _, result = _load(spark, data_dir, truncate=True)
    return _rows_written(spark, data_dir, "orders_truncate_load", result)


def pending_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders files a load-once load would still pick up."""
    return pending_orders(spark, data_dir).select("file_path", "file_size", "modified_at")


def force_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every orders file regardless of history; every file gets a ledger row."""
    _, result = _load(spark, data_dir, force=True)
    return _rows_written(spark, data_dir, "orders_force_reload", result)


def profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per category and subcategory over all staged orders, stored as a table. An order that
    was delivered several times counts once, as in the file that was modified last."""
    st, result = _load(spark, data_dir, force=True)
    rows = result.rows.join(order_files(st).select("file_path", "modified_at"), "file_path")
    path = table_path(new_workspace(spark, "orders_profit_report"), "profit_report")
    profit_by_category(latest_orders(rows)).write.parquet(path)
    return spark.read.parquet(path)


def latest_orders(rows: DataFrame) -> DataFrame:
    """One row for each ``order_id``: the one from the file modified last (ties: highest path, then line).
    Rows without an id are orders of their own and are not shuffled."""
    values = [name for name in ORDERS.names if name != "order_id"]
    last = F.max(F.struct("modified_at", "file_path", "row_number", *values)).alias("_last")
    known = rows.where("order_id is not null").groupBy("order_id").agg(last).select("order_id", *[f"_last.{name}" for name in values])
    return known.unionByName(rows.where("order_id is null").select("order_id", *values))


def profit_by_category(orders: DataFrame) -> DataFrame:
    """Orders, sums and the profit in percent of the amount, for each category and subcategory."""
    sums = orders.groupBy(F.trim("category").alias("category"), F.trim("subcategory").alias("subcategory")).agg(
        F.count("*").alias("orders"), *[F.sum(name).alias(name) for name in ("amount", "profit", "quantity")])
    return sums.withColumn("profit_percent", 100 * F.col("profit").cast("double") / F.nullif(F.col("amount"), F.lit(0)))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines split back into six untrimmed text fields for repair."""
    rej = _load(spark, data_dir)[1].rejects
    fields = split_record(F.col("rejected_record"), 6)
    return rej.select("file_path", "row_number", "error_code", *[f.alias(f"f{i + 1}") for i, f in enumerate(fields)])


def load_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a profitability flag and a five-character category prefix while loading."""
    def derive(rows: DataFrame) -> DataFrame:
        return rows.select(
            "file_path", "row_number", "order_id", "amount", "profit",
            F.when(F.col("profit") < 0, F.lit("not profitable")).otherwise(F.lit("profitable")).alias("profitable_flag"),
            F.substring("category", 1, 5).alias("category_substring"))
    return _load(spark, data_dir, transform=derive)[1].rows


ORDERS_WITH_STATUS = spec("orders_raw", *ORDERS.fields, Field("load_status", "string", default="'NEW'"))


def column_subset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order_id and amount from the first two fields; other columns take their defaults."""
    st = stage(spark, data_dir)
    result = load(st.lines, pending_orders(spark, data_dir), ORDERS_WITH_STATUS, ORDERS_CSV,
                  columns=["order_id", "amount"], n_fields=6)
    return result.rows


def autoincrement_load(spark: SparkSession, data_dir: str, split_at: str = "2024-07-01 00:00:00") -> DataFrame:
    """Two loads into one table with a generated ``seq`` that continues across loads."""
    st = stage(spark, data_dir)
    target = load_target(spark, "orders_autoincrement_load", SCHEMA_NAME, TABLE_NAME)
    history = ledger(spark, data_dir)
    cut = F.lit(split_at).cast("timestamp_ntz")
    columns = ["seq", "file_path", "row_number", "order_id", "amount"]
    for first in (True, False):
        files = pending_files(order_files(st), target.read_ledger(spark, history), TABLE_NAME)
        files = files.where(F.col("modified_at") < cut) if first else files
        parsed = f"{target.table}_parsed_{'first' if first else 'second'}"
        result = load(st.lines, files, ORDERS, ORDERS_CSV).staged(parsed)
        after = None if first else target.committed(spark, target.table).select(F.max("seq")).scalar()
        result.rows = with_identity(result.rows, "seq", ["file_path", "row_number"], after=after).select(*columns)
        commit(spark, result, target, target.read_ledger(spark, history))
        remove_folder(spark, parsed)
    return target.committed(spark, target.table).select(*columns)


def unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export loaded orders as headed CSV files and read them back with the load's rules."""
    _, result = _load(spark, data_dir, force=True)
    folder = table_path(new_workspace(spark, "orders_unload_csv"), "orders_csv")
    unload_csv(result.rows.select(*ORDERS.names), folder, overwrite=True)
    return read_csv_export(spark, folder, ORDERS, ORDERS_CSV)


def block_sample(spark: SparkSession, data_dir: str, percent: float = 10.0, seed: int = 23) -> DataFrame:
    """Whole orders files chosen with probability ``percent``/100 by seed and path; only they are read."""
    st = stage(spark, data_dir)
    chosen = sample_files(order_files(st), percent, seed)
    return load(scan_only(st.lines, chosen), chosen, ORDERS, ORDERS_CSV).rows.select(*ROW_COLUMNS)


def select_stage_files(spark: SparkSession, data_dir: str, folder: str = ORDERS_FOLDER,
                       pattern: str = ".*[.]csv") -> DataFrame:
    """Staged files a load would read: under ``folder``, remainder matching ``pattern`` whole."""
    from ..sources.stage import select_files
    return select_files(read_table(spark, data_dir, "stage_files"), folder, pattern)


# ---- reference SQL ------------------------------------------------------------------------------

_FIELDS = [(f.name, f.type, f.max_length) for f in ORDERS.fields]
_TOKENS = ORDERS_CSV.null_if
_ROWS = "file_path, row_number, order_id, amount, profit, quantity, category, subcategory"


def _orders_with(chosen: str = "pending", **checked) -> str:
    return (f"WITH files AS ({sqltext.staged_files_sql(ORDERS_FOLDER)}),\n"
            f"pending AS ({sqltext.pending_sql('files', TABLE_NAME)}),\n"
            f"{sqltext.checked_sql(chosen, _FIELDS, _TOKENS, **checked)}")


PENDING_ORDER_FILES_SQL = (f"WITH files AS ({sqltext.staged_files_sql(ORDERS_FOLDER)})\n"
                           f"{sqltext.pending_sql('files', TABLE_NAME)}")
BULK_LOAD_SQL = _orders_with() + f"\nSELECT {_ROWS} FROM checked WHERE error_code IS NULL"
REJECTS_SQL = _orders_with() + ("\nSELECT file_path, row_number, column_name, error_code, rec AS rejected_record "
                                "FROM checked WHERE error_code IS NOT NULL")
LOAD_REPORT_SQL = _orders_with() + ",\n" + sqltext.report_sql("pending") + "\n" + sqltext.report_select()
FAILED_FILES_SQL = (f"SELECT file_path, status, rows_parsed, rows_loaded, error_count, first_error "
                    f"FROM ({LOAD_REPORT_SQL}) WHERE error_count > 0")
LOAD_ABORT_SQL = (_orders_with() + f"\nSELECT {_ROWS} FROM checked WHERE error_code IS NULL "
                  "AND NOT EXISTS (SELECT 1 FROM checked WHERE error_code IS NOT NULL)")


def _skip_sql(condition: str) -> str:
    return (_orders_with() + ",\n" + sqltext.report_sql("pending", condition)
            + f"\nSELECT {_ROWS} FROM checked WHERE error_code IS NULL "
              "AND file_path IN (SELECT file_path FROM report WHERE NOT skipped)")


LOAD_SKIP_FILE_SQL = _skip_sql("error_count > 0")
LOAD_SKIP_FILE_COUNT_SQL = _skip_sql("error_count > 2")
LOAD_SKIP_FILE_PERCENT_SQL = _skip_sql("100 * error_count > 0.5 * rows_parsed")
VALIDATE_ERRORS_SQL = REJECTS_SQL
VALIDATE_ROWS_SQL = BULK_LOAD_SQL + " ORDER BY file_path, row_number LIMIT 5"
SIZE_LIMITED_LOAD_SQL = (
    f"WITH files AS ({sqltext.staged_files_sql(ORDERS_FOLDER)}),\n"
    f"pending AS ({sqltext.pending_sql('files', TABLE_NAME)}),\n"
    "taken AS (SELECT * FROM (SELECT *, coalesce(sum(file_size) OVER (ORDER BY file_path ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM pending) WHERE before <= 20000),\n"
    f"{sqltext.checked_sql('taken', _FIELDS, _TOKENS)}\nSELECT {_ROWS} FROM checked WHERE error_code IS NULL")
TRUNCATE_LOAD_SQL = _orders_with(truncate=True) + f"\nSELECT {_ROWS} FROM checked WHERE error_code IS NULL"
FORCE_RELOAD_SQL = _orders_with("files") + f"\nSELECT {_ROWS} FROM checked WHERE error_code IS NULL"
PROFIT_REPORT_SQL = (
    _orders_with("files") + ",\nrecent AS (SELECT c.* FROM checked c JOIN files f USING (file_path) WHERE error_code IS NULL "
    "QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY f.modified_at DESC, file_path DESC, row_number DESC) = 1)\n"
    "SELECT trim(category) AS category, trim(subcategory) AS subcategory, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS amount, "
    "CAST(sum(profit) AS BIGINT) AS profit, CAST(sum(quantity) AS BIGINT) AS quantity, "
    "100.0 * sum(profit) / nullif(sum(amount), 0) AS profit_percent FROM recent GROUP BY 1, 2")
SPLIT_REJECTS_SQL = (_orders_with() + ",\nbad AS (SELECT file_path, row_number, error_code, rec FROM checked "
                     "WHERE error_code IS NOT NULL),\n"
                     "bad_split AS (SELECT file_path, row_number, error_code, "
                     + sqltext.UNQUOTE.replace("raw", sqltext.SPLIT) + " AS uq FROM bad)\n"
                     "SELECT file_path, row_number, error_code, uq[1] AS f1, uq[2] AS f2, uq[3] AS f3, "
                     "uq[4] AS f4, uq[5] AS f5, uq[6] AS f6 FROM bad_split")
LOAD_TRANSFORM_SQL = (_orders_with() + "\nSELECT file_path, row_number, order_id, amount, profit, "
                      "CASE WHEN profit < 0 THEN 'not profitable' ELSE 'profitable' END AS profitable_flag, "
                      "substr(category, 1, 5) AS category_substring FROM checked WHERE error_code IS NULL")
COLUMN_SUBSET_LOAD_SQL = (_orders_with(loaded=2, n_fields=6) + f"\nSELECT {_ROWS}, 'NEW' AS load_status "
                          "FROM checked WHERE error_code IS NULL")
AUTOINCREMENT_LOAD_SQL = (
    _orders_with() + ",\nordered AS (SELECT c.*, p.modified_at < TIMESTAMP '2024-07-01 00:00:00' AS first_load "
    "FROM checked c JOIN pending p USING (file_path) WHERE c.error_code IS NULL)\n"
    "SELECT row_number() OVER (ORDER BY NOT first_load, file_path, row_number) AS seq, file_path, row_number, "
    "order_id, amount FROM ordered")
UNLOAD_CSV_SQL = (_orders_with("files") + "\nSELECT order_id, amount, profit, quantity, category, subcategory "
                  "FROM checked WHERE error_code IS NULL")
SELECT_STAGE_FILES_SQL = ("SELECT file_path, file_name, file_size, modified_at FROM stage_files WHERE "
                          f"starts_with(file_path, '{ORDERS_FOLDER}') AND "
                          f"regexp_full_match(substr(file_path, {len(ORDERS_FOLDER) + 1}), '.*[.]csv')")


def load_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows a bulk load appends: one per pending file, numbered after the history."""
    _, result = _load(spark, data_dir)
    target = load_target(spark, "orders_load_ledger", SCHEMA_NAME, TABLE_NAME)
    entries = commit(spark, result, target, ledger(spark, data_dir))
    return entries.select("load_id", "file_path", "file_size", "modified_at", "schema_name", "table_name", "status",
                          "rows_parsed", "rows_loaded", "error_count", "first_error")


LOAD_LEDGER_ROWS_SQL = (
    _orders_with() + ",\n" + sqltext.report_sql("pending") + ",\nrep AS (" + sqltext.report_select() + ")\n"
    "SELECT (SELECT max(load_id) FROM load_ledger) + row_number() OVER (ORDER BY file_path) AS load_id, file_path, "
    "file_size, modified_at, 'landing' AS schema_name, 'orders_raw' AS table_name, status, rows_parsed, rows_loaded, "
    "error_count, first_error FROM rep")


NUMERIC_FIELDS = (2, 3, 4)


def repaired_lines(rejects: DataFrame) -> DataFrame:
    """Rejected lines with their fields split, currency signs and spaces removed from the numeric
    fields, and joined back into CSV text (fields holding a comma or quote are quoted again).
    Lines with the wrong number of fields cannot be repaired and are passed on unchanged."""
    fields = split_record(F.col("rejected_record"), 6)
    fixed = []
    for i, f in enumerate(fields, start=1):
        value = F.regexp_replace(f, r"[$\s]", "") if i in NUMERIC_FIELDS else f
        quoted = F.when(value.contains(",") | value.contains('"'),
                        F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)
        fixed.append(quoted)
    fixable = F.col("error_code") != F.lit("FIELD_COUNT")
    return rejects.select("file_path", F.col("row_number").alias("line_number"),
                          F.when(fixable, F.concat_ws(",", *fixed)).otherwise(F.col("rejected_record")).alias("line"))


def repair_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the rejected lines of a load (numbers with currency signs or padding) and reload
    them with the load's own rules. Every reject is either loaded now or still rejected."""
    _, result = _load(spark, data_dir)
    lines = repaired_lines(result.rejects)
    files = result.rejects.select("file_path").distinct()
    checked = validate(lines, files, ORDERS, ORDERS_CSV.with_options(skip_header=0))
    return checked.where(F.col("_error_code").isNull()).select(*ROW_COLUMNS)



def _repaired_sql() -> str:
    def field(i: int) -> str:
        v = f"regexp_replace(uq[{i}], '[$\\s]', '', 'g')" if i in NUMERIC_FIELDS else f"uq[{i}]"
        return (f"CASE WHEN contains({v}, ',') OR contains({v}, '\"') "
                f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END")
    joined = "concat_ws(',', " + ", ".join(field(i) for i in range(1, 7)) + ")"
    return (_orders_with() + ",\n"
            "rej AS (SELECT file_path, row_number, error_code, rec FROM checked WHERE error_code IS NOT NULL),\n"
            "rej_split AS (SELECT *, " + sqltext.UNQUOTE.replace("raw", sqltext.SPLIT) + " AS uq FROM rej),\n"
            f"fixed AS (SELECT file_path, row_number AS line_number, CASE WHEN error_code = 'FIELD_COUNT' THEN rec "
            f"ELSE {joined} END AS line FROM rej_split),\n"
            "rej_files AS (SELECT DISTINCT file_path FROM rej),\n"
            + sqltext.checked_sql("rej_files", _FIELDS, _TOKENS, prefix="re_", source="fixed", after_line=0)
            + f"\nSELECT {_ROWS} FROM re_checked WHERE error_code IS NULL")


REPAIR_RELOAD_SQL = _repaired_sql()
