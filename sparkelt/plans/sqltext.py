"""Builders for the reference SQL that states, over the same tables, what the staged-file jobs
return. The SQL runs on DuckDB with each table registered as a view under its name; the tests
compare every job with it."""

from __future__ import annotations

from collections.abc import Sequence


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def staged_files_sql(folder: str, pattern: str = ".*[.]csv") -> str:
    return (f"SELECT file_path, file_size, modified_at FROM stage_files WHERE starts_with(file_path, {_q(folder)}) "
            f"AND regexp_full_match(substr(file_path, {len(folder) + 1}), {_q(pattern)})")


def pending_sql(files_cte: str, table_name: str) -> str:
    return (f"SELECT f.* FROM {files_cte} f WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE "
            f"l.file_path = f.file_path AND l.file_size = f.file_size AND l.modified_at = f.modified_at "
            f"AND l.table_name = {_q(table_name)} AND l.status IN ('LOADED', 'PARTIALLY_LOADED'))")


SPLIT = ("list_transform(string_split(array_to_string(list_transform(string_split(rec, '\"'), "
         "lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '\"'), ','), "
         "lambda f: replace(f, chr(1), ','))")
UNQUOTE = ("list_transform(raw, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
           "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")


def _int_ok(v: str) -> str:
    return f"(regexp_full_match(trim({v}), '[+-]?[0-9]+') AND TRY_CAST(trim({v}) AS BIGINT) IS NOT NULL)"


def checked_sql(chosen_cte: str, fields: Sequence[tuple], null_tokens: Sequence[str],
                *, loaded: int | None = None, n_fields: int | None = None, truncate: bool = False,
                prefix: str = "", source: str = "stage_lines", after_line: int = 1) -> str:
    """CTEs ``lines``, ``split``, ``vals``, ``flds`` and ``checked`` (each name led by ``prefix``)
    over the lines of ``source`` in the chosen files: ``checked`` has file_path, row_number, rec,
    error_code, column_name and the typed fields."""
    loaded = len(fields) if loaded is None else loaded
    n_fields = len(fields) if n_fields is None else n_fields
    tokens = ", ".join(_q(t) for t in null_tokens) or "NULL"
    flds = ", ".join(f"CASE WHEN uq[{i + 1}] IN ({tokens}) THEN NULL ELSE uq[{i + 1}] END AS f{i + 1}"
                     for i in range(loaded))
    errors, columns, typed = [f"WHEN nf <> {n_fields} THEN 'FIELD_COUNT'"], [f"WHEN nf <> {n_fields} THEN NULL"], []
    for i, (name, kind, max_len, *rest) in enumerate(fields[:loaded]):
        v = f"f{i + 1}"
        required = bool(rest) and rest[0] is False
        if kind == "bigint":
            bad = f"({v} IS NULL OR NOT {_int_ok(v)})" if required else f"({v} IS NOT NULL AND NOT {_int_ok(v)})"
            errors.append(f"WHEN {bad} THEN 'BAD_VALUE'")
            columns.append(f"WHEN {bad} THEN {_q(name)}")
            typed.append(f"CASE WHEN {_int_ok(v)} THEN CAST(trim({v}) AS BIGINT) END AS {name}")
        elif max_len is not None and not truncate:
            errors.append(f"WHEN length({v}) > {max_len} THEN 'TOO_LONG'")
            columns.append(f"WHEN length({v}) > {max_len} THEN {_q(name)}")
            typed.append(f"{v} AS {name}")
        elif max_len is not None:
            typed.append(f"substr({v}, 1, {max_len}) AS {name}")
        else:
            typed.append(f"{v} AS {name}")
    for name, kind, *_ in fields[loaded:]:
        typed.append(f"CAST(NULL AS {'BIGINT' if kind == 'bigint' else 'VARCHAR'}) AS {name}")
    p = prefix
    return f"""{p}lines AS (
  SELECT l.file_path, l.line_number AS row_number, regexp_replace(l.line, '\\r$', '') AS rec
  FROM {source} l WHERE l.line_number > {after_line} AND l.file_path IN (SELECT file_path FROM {chosen_cte})),
{p}split AS (SELECT *, {SPLIT} AS raw FROM {p}lines),
{p}vals AS (SELECT *, len(raw) AS nf, {UNQUOTE} AS uq FROM {p}split),
{p}flds AS (SELECT file_path, row_number, rec, nf, {flds} FROM {p}vals),
{p}checked AS (
  SELECT file_path, row_number, rec,
    CASE {' '.join(errors)} END AS error_code,
    CASE {' '.join(columns)} END AS column_name,
    {', '.join(typed)}
  FROM {p}flds)"""


def report_sql(chosen_cte: str, skip_condition: str | None = None) -> str:
    """CTE ``report``: one row per chosen file with counts, first error and status."""
    skipped = skip_condition or "FALSE"
    return f"""counts AS (
  SELECT file_path, count(*) AS rows_parsed, count(error_code) AS error_count,
         arg_min(error_code, row_number) FILTER (WHERE error_code IS NOT NULL) AS first_error
  FROM checked GROUP BY file_path),
report0 AS (
  SELECT c.file_path, c.file_size, c.modified_at, coalesce(n.rows_parsed, 0) AS rows_parsed,
         coalesce(n.error_count, 0) AS error_count, n.first_error
  FROM {chosen_cte} c LEFT JOIN counts n USING (file_path)),
report AS (
  SELECT *, ({skipped}) AS skipped,
         CASE WHEN ({skipped}) THEN 0 ELSE rows_parsed - error_count END AS rows_loaded
  FROM report0)"""


def report_select() -> str:
    return ("SELECT file_path, file_size, modified_at, CASE WHEN error_count = 0 THEN 'LOADED' "
            "WHEN rows_loaded = 0 THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS status, "
            "rows_parsed, rows_loaded, error_count, first_error FROM report")
