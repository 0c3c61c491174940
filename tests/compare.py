"""Comparing Spark results with DuckDB SQL and with the brute-force model."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("article_log", "user_log", "read_log", "keyed_lines", "firehose_lines")


def normalize(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(df) -> list[tuple]:
    with contextlib.redirect_stdout(io.StringIO()):
        return [tuple(normalize(v) for v in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(v) for v in r) for r in cur.fetchall()]


def table_rows(data_dir: str, table: str) -> list[dict]:
    cols, rows = duck_rows(data_dir, f"SELECT * FROM {table}")
    return [dict(zip(cols, r)) for r in rows]


def same_bag(a, b) -> bool:
    return Counter(a) == Counter(b)


def close(a: float, b: float, rel: float) -> bool:
    return math.isclose(a, b, rel_tol=rel)
