"""Compare a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("inbox_files", "archive_files", "poll_log", "move_receipts", "intake_runs", "task_results")
SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "dropzone", "plans", "sql")


def oracle_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def same_multiset(got, expected):
    from collections import Counter

    g, e = Counter(got), Counter(expected)
    return g == e, list((g - e).elements())[:5], list((e - g).elements())[:5]


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()
