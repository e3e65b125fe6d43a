"""Helpers to compare a Spark result with DuckDB reference SQL.

Rows are compared as multisets after normalising values: decimals and
floats to rounded decimals, timestamps to naive wall-clock values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

from dabba.plans.reference import reference_sql


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, int):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result) -> tuple[Counter, Counter]:
    """Rows only in Spark, rows only in DuckDB (normalised)."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    return s - d, d - s
