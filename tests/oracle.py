"""Compare a Spark result with the same query stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb

TABLES = ["raw_requests", "fetch_log", "agency_predictions", "model_versions", "upstream_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows, sql_rows, limit=5):
    """Rows only in one of the two results; empty lists when they agree."""
    a, b = list(spark_rows), list(sql_rows)
    only_a = [r for r in a if r not in b]
    only_b = [r for r in b if r not in a]
    return only_a[:limit], only_b[:limit]


def close(x, y, tol=1e-6):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, tol) for a, b in zip(x, y))
    return x == y


def same(spark_rows, sql_rows) -> bool:
    if len(spark_rows) != len(sql_rows):
        return False
    return all(close(a, b) for a, b in zip(spark_rows, sql_rows))
