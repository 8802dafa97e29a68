"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from centsible.sources.tables import TABLE_SCHEMAS


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 1e15 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5):
    """Return (ok, message) comparing a Spark DataFrame with a DuckDB query."""
    columns = spark_df.columns
    srows = [r.asDict() for r in spark_df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    drows = [dict(zip(names, r)) for r in rel.fetchall()]
    missing_cols = [c for c in columns if c not in names]
    if missing_cols:
        return False, f"SQL result lacks columns {missing_cols}"
    a, b = normalise(srows, columns), normalise(drows, columns)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return False, (f"spark {sum(a.values())} rows, SQL {sum(b.values())} rows; "
                   f"only in spark: {only_s}; only in SQL: {only_d}")
