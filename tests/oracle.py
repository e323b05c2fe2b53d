"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["accident_feed", "accident_landing", "accident_rows", "scored_rows"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int | None):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0 if digits is not None else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return [_norm(x, digits) for x in v.toArray().tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x, digits) for x in v]
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of_spark(df, digits=None):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_sql(con, sql, digits=None):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol: float | None) -> bool:
    if tol is not None and isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if tol is not None and isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, sql_rows, ordered: bool, tol: float | None = None):
    """Equal row lists (as multisets unless ``ordered``); floats within ``tol``."""
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        sql_rows = sorted(sql_rows, key=_key)
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    for a, b in zip(spark_rows, sql_rows):
        assert len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
