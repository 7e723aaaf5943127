"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLE_NAMES = ("posts", "users", "comments", "votes", "badges")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [c[0] for c in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def as_bag(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)
