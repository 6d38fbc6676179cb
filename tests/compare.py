"""Helpers comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["payloads", "accounts", "catalog_games", "catalog_external_ids", "pref_events", "merge_requests",
          "sync_requests"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, root: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got_n, exp_n = normalise(got, digits), normalise(expected, digits)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    diff = [(a, b) for a, b in zip(got_n, exp_n) if a != b]
    assert not diff, diff[:5]
