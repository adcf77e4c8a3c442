"""Helpers shared by the tests: DuckDB views over the tables and an
order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("grade_records", "source_files", "report_runs", "dq_runs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{tables_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def sorted_rows(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    left = sorted_rows(tuple(r) for r in spark_df.collect())
    right = sorted_rows(rel.fetchall())
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert a == b
