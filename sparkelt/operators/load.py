"""Validated, load-once bulk loads of staged delimited files.

``load`` parses the staged lines of the chosen files by position, checks every loaded field
against the target schema and returns three frames from the one parse: typed rows, rejects and
a per-file report. Error policies decide what a bad row does to its file or to the statement.
``commit`` writes rows, rejects and report under a run's own folder, then the ledger. Readers take
only runs that the ledger names, so a load that failed half way and is rerun stores no row twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_now
from ..functions.text import to_bigint, to_decimal0
from ..schema import TableSpec, default_value
from ..sources.csv import CsvFormat, parse_lines
from ..sources.stage import lines_of

LOADED, PARTIAL, FAILED = "LOADED", "PARTIALLY_LOADED", "LOAD_FAILED"
FIELD_COUNT, BAD_VALUE, TOO_LONG = "FIELD_COUNT", "BAD_VALUE", "TOO_LONG"
INTEGRAL = {"bigint", "int", "smallint", "tinyint"}

REPORT_COLUMNS = ["file_path", "file_size", "modified_at", "status", "rows_parsed", "rows_loaded",
                  "error_count", "first_error"]
REJECT_COLUMNS = ["file_path", "row_number", "column_name", "error_code", "rejected_record"]
LEDGER_COLUMNS = ["load_id", "file_path", "file_size", "modified_at", "schema_name", "table_name", "status",
                  "rows_parsed", "rows_loaded", "error_count", "first_error", "last_load_time"]


class LoadAborted(RuntimeError):
    """A load under the abort policy met a bad row; nothing was written."""

    def __init__(self, file_path: str, row_number: int, error_code: str, column_name: str | None):
        super().__init__(f"{error_code} at {file_path} line {row_number}"
                         + (f" (column {column_name})" if column_name else ""))
        self.file_path, self.row_number = file_path, row_number
        self.error_code, self.column_name = error_code, column_name


@dataclass(frozen=True)
class SkipFile:
    """Drop a whole file when its bad rows exceed ``max_errors`` or ``max_percent`` of its rows."""

    max_errors: int = 0
    max_percent: float | None = None

    def skipped(self, rows: Column, errors: Column) -> Column:
        if self.max_percent is not None:
            # exact decimal arithmetic, so a file exactly at the threshold is kept
            return F.lit(100) * errors > F.lit(Decimal(str(self.max_percent))) * rows
        return errors > F.lit(self.max_errors)


@dataclass
class LoadResult:
    rows: DataFrame
    rejects: DataFrame
    report: DataFrame
    checked: DataFrame | None = None
    rebuild: Callable[[DataFrame], "LoadResult"] | None = None
    is_staged: bool = False

    def staged(self, path: str) -> "LoadResult":
        """The same result re-derived from one stored copy of the parsed lines: writing rows,
        rejects and report then reads that copy instead of parsing the raw text again."""
        if self.checked is None or self.rebuild is None or self.is_staged:
            return self
        self.checked.write.parquet(path)
        again = self.rebuild(self.checked.sparkSession.read.parquet(path))
        again.is_staged = True
        return again


def pending_files(files: DataFrame, ledger: DataFrame, table_name: str,
                  schema_name: str | None = None) -> DataFrame:
    """Files not yet loaded into ``table_name``: no ledger row with the same path, size and
    modification time that loaded it at least partly. Failed or changed files stay pending."""
    done = ledger.where((F.col("table_name") == table_name) & F.col("status").isin(LOADED, PARTIAL))
    if schema_name is not None:
        done = done.where(F.col("schema_name") == schema_name)
    keys = ["file_path", "file_size", "modified_at"]
    return files.join(done.select(*keys), keys, "left_anti")


def limit_bytes(files: DataFrame, budget: int) -> DataFrame:
    """Whole files in path order while the bytes before each file are within ``budget``;
    the first file is always taken. The window runs over the file list, not over rows."""
    before = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    return (files.withColumn("_before", F.coalesce(F.sum("file_size").over(before), F.lit(0)))
            .where(F.col("_before") <= F.lit(budget)).drop("_before"))


def validate(lines: DataFrame, files: DataFrame, table: TableSpec, fmt: CsvFormat = CsvFormat(), *,
             columns: Sequence[str] | None = None, n_fields: int | None = None,
             truncate: bool = False, parse_tasks: int | None = None) -> DataFrame:
    """One row per data line of the chosen files: ``file_path, row_number``, the typed target
    columns, ``_error_code`` / ``_error_column`` (the line's first error) and ``_record``."""
    loaded = list(columns) if columns is not None else table.names
    expected = n_fields if n_fields is not None else len(loaded)
    chosen = lines_of(lines, files)
    parsed = parse_lines(chosen.repartition(parse_tasks) if parse_tasks else chosen, fmt)
    checks: list[tuple[Column, str, str | None]] = [(F.col("_nfields") != F.lit(expected), FIELD_COUNT, None)]
    typed: dict[str, Column] = {}
    for pos, name in enumerate(loaded):
        f = table.field(name)
        text = F.get(F.col("_fields"), pos)
        if f.type in INTEGRAL:
            value = to_bigint(text).cast(f.type)
            bad = value.isNull() if not f.nullable else (text.isNotNull() & value.isNull())
            checks.append((bad, BAD_VALUE, name))
        elif f.type.startswith("decimal"):
            value = to_decimal0(text).cast(f.type)
            checks.append((text.isNotNull() & value.isNull(), BAD_VALUE, name))
        elif f.type == "string":
            value = text
            if f.max_length is not None:
                if truncate:
                    value = F.substring(text, 1, f.max_length)
                else:
                    checks.append((F.length(text) > F.lit(f.max_length), TOO_LONG, name))
        else:
            value = text.try_cast(f.type)
            checks.append((text.isNotNull() & value.isNull(), BAD_VALUE, name))
        typed[name] = value
    code = F.lit(None).cast("string")
    column = F.lit(None).cast("string")
    for cond, err, col in reversed(checks):
        code = F.when(cond, F.lit(err)).otherwise(code)
        column = F.when(cond, F.lit(col).cast("string")).otherwise(column)
    out = [F.col("file_path"), F.col("line_number").alias("row_number")]
    for f in table.fields:
        out.append((typed[f.name] if f.name in typed else default_value(f)).alias(f.name))
    return parsed.select(*out, code.alias("_error_code"), column.alias("_error_column"), "_record")


def _file_counts(checked: DataFrame) -> DataFrame:
    bad = F.col("_error_code").isNotNull()
    return checked.groupBy("file_path").agg(
        F.count("*").alias("rows_parsed"),
        F.count_if(bad).alias("error_count"),
        F.min(F.when(bad, F.struct("row_number", "_error_code")))["_error_code"].alias("first_error"))


def load(lines: DataFrame, files: DataFrame, table: TableSpec, fmt: CsvFormat = CsvFormat(), *,
         on_error: str | SkipFile = "continue", columns: Sequence[str] | None = None,
         n_fields: int | None = None, truncate: bool = False, parse_tasks: int | None = None,
         transform: Callable[[DataFrame], DataFrame] | None = None) -> LoadResult:
    """Load the chosen staged files into ``table`` by position.

    ``on_error``: ``"continue"`` drops bad rows, ``"abort"`` fails the statement on the first bad
    row (see ``check_abort``), ``SkipFile(..)`` drops every row of a file over its threshold.
    ``columns`` loads the leading fields into those target columns only; ``truncate`` cuts
    overlong text instead of rejecting it; ``transform`` derives columns from the typed rows.
    ``parse_tasks`` deals the lines out to so many tasks first, for stages that come in few splits.
    """
    checked = validate(lines, files, table, fmt, columns=columns, n_fields=n_fields, truncate=truncate,
                       parse_tasks=parse_tasks)
    return _outcome(checked, files, table, on_error, transform)


def _outcome(checked: DataFrame, files: DataFrame, table: TableSpec, on_error, transform) -> LoadResult:
    counts = _file_counts(checked)
    files_cols = files.select("file_path", "file_size", "modified_at")
    report = (files_cols.join(counts, "file_path", "left")
              .fillna(0, subset=["rows_parsed", "error_count"]))
    skipped = F.lit(False)
    if isinstance(on_error, SkipFile):
        skipped = on_error.skipped(F.col("rows_parsed"), F.col("error_count"))
    report = report.withColumn("_skipped", skipped)
    loaded_rows = F.when(F.col("_skipped"), F.lit(0)).otherwise(F.col("rows_parsed") - F.col("error_count"))
    report = (report.withColumn("rows_loaded", loaded_rows.cast("bigint"))
              .withColumn("status", F.when(F.col("error_count") == 0, F.lit(LOADED))
                          .when(F.col("rows_loaded") == 0, F.lit(FAILED)).otherwise(F.lit(PARTIAL))))
    good = checked.where(F.col("_error_code").isNull())
    if isinstance(on_error, SkipFile):
        kept = report.where(~F.col("_skipped")).select("file_path")
        good = good.join(kept, "file_path", "left_semi")
    rows = good.select("file_path", "row_number", *table.names)
    if transform is not None:
        rows = transform(rows)
    rejects = checked.where(F.col("_error_code").isNotNull()).select(
        "file_path", "row_number", F.col("_error_column").alias("column_name"),
        F.col("_error_code").alias("error_code"), F.col("_record").alias("rejected_record"))
    return LoadResult(rows=rows, rejects=rejects, report=report.select(*REPORT_COLUMNS), checked=checked,
                      rebuild=lambda staged: _outcome(staged, files, table, on_error, transform))


def check_abort(result: LoadResult) -> None:
    """Raise ``LoadAborted`` with the first bad row (by file, then line) if there is one."""
    first = result.rejects.orderBy("file_path", "row_number").limit(1).collect()
    if first:
        r = first[0]
        raise LoadAborted(r["file_path"], r["row_number"], r["error_code"], r["column_name"])


def rejects_of(quarantine: DataFrame, load_id: int | None = None) -> DataFrame:
    """Rejected lines kept in a quarantine table, of one load or, without ``load_id``, of the
    latest load that has any."""
    if load_id is None:
        return quarantine.where(F.col("load_id") == quarantine.select(F.max("load_id")).scalar())
    return quarantine.where(F.col("load_id") == F.lit(load_id))


def preview(rows: DataFrame, n: int) -> DataFrame:
    """The first ``n`` error-free rows by file and line: a dry run that writes nothing."""
    return rows.orderBy("file_path", "row_number").limit(n)


def ledger_entries(report: DataFrame, ledger: DataFrame | None, schema_name: str, table_name: str,
                   load_time: Column | None = None) -> DataFrame:
    """One ledger row per reported file, numbered after the highest ``load_id`` already used.
    The numbering window runs over the load's file list (a row per file), not over data rows."""
    after = F.lit(0)
    if ledger is not None:
        after = F.coalesce(ledger.select(F.max("load_id")).scalar(), F.lit(0))
    numbered = report.withColumn("load_id", (after + F.row_number().over(Window.orderBy("file_path"))).cast("bigint"))
    return numbered.select(
        "load_id", "file_path", "file_size", "modified_at",
        F.lit(schema_name).alias("schema_name"), F.lit(table_name).alias("table_name"),
        "status", "rows_parsed", "rows_loaded", "error_count", "first_error",
        (load_time if load_time is not None else utc_now()).alias("last_load_time"))


@dataclass(frozen=True)
class LoadTarget:
    """Where a load writes: the table, its quarantine, its reports and the shared ledger."""

    table: str
    quarantine: str
    reports: str
    ledger: str
    schema_name: str
    table_name: str

    def read_ledger(self, spark: SparkSession, history: DataFrame | None = None) -> DataFrame | None:
        from ..tables import path_exists
        own = spark.read.parquet(self.ledger).select(*LEDGER_COLUMNS) if path_exists(spark, self.ledger) else None
        if history is None:
            return own
        return history.select(*LEDGER_COLUMNS) if own is None else history.select(*LEDGER_COLUMNS).unionByName(own)

    def committed(self, spark: SparkSession, path: str) -> DataFrame:
        """What finished loads stored in ``path`` (the table, its quarantine or its reports)."""
        runs = spark.read.parquet(self.ledger).select("load_run").distinct()
        return spark.read.parquet(path).join(runs, "load_run", "left_semi").drop("load_run")


def commit(spark: SparkSession, result: LoadResult, target: LoadTarget, ledger: DataFrame | None) -> DataFrame:
    """Write rows, rejects (tagged with the file's load id) and the report, then the ledger rows.

    The parsed lines are stored once (and removed afterwards), so the raw text is parsed once.
    The ledger goes last: files count as loaded, and their rows are read (``LoadTarget.committed``),
    only once everything is stored. Returns the new ledger rows as written.
    """
    run = f"run-{uuid.uuid4().hex}"
    parsed = f"{target.table}_parsed/{run}"
    owned = not result.is_staged
    result = result.staged(parsed)
    entries = ledger_entries(result.report, ledger, target.schema_name, target.table_name)
    staged = f"{target.ledger}_staged/{run}"
    entries.write.parquet(staged)
    entries = spark.read.parquet(staged)
    folder = f"load_run={run}"
    result.rows.write.parquet(f"{target.table}/{folder}")
    (result.rejects.join(entries.select("file_path", "load_id"), "file_path", "left")
     .write.parquet(f"{target.quarantine}/{folder}"))
    entries.select(*REPORT_COLUMNS, "load_id").write.parquet(f"{target.reports}/{folder}")
    entries.withColumn("load_run", F.lit(run)).write.mode("append").parquet(target.ledger)
    if owned:
        remove_folder(spark, parsed)
    return entries


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this load wrote itself (its staged copy of the parsed lines)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
