"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, bool, int, str)):
        return v if not isinstance(v, dt.date) else v.isoformat()
    return str(v)


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def difference(df, data_dir: str, sql: str, ordered: bool = False) -> str:
    """An empty string when equal (same columns, same multiset of rows), else a short report."""
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(data_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    if srows == drows:
        return ""
    extra, missing = srows - drows, drows - srows
    return (f"{sum(srows.values())} vs {sum(drows.values())} rows; only in Spark {sum(extra.values())}: "
            f"{list(extra)[:3]}; only in SQL {sum(missing.values())}: {list(missing)[:3]}")
