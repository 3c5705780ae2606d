"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "log_records",
    "commits",
    "acks",
    "deliveries",
    "topics",
    "consumer_groups",
    "topic_partitions",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (3, bytes(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if hasattr(v, "to_pydatetime"):
        return (4, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_canon(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(_canon(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return (6, tuple(_canon(x) for x in v))
    return (7, str(v))


def canon_rows(rows):
    return sorted(tuple(_canon(v) for v in r) for r in rows)


def utf8(b):
    """Reference decoding: UTF-8 with each maximal invalid sequence as U+FFFD."""
    return None if b is None else bytes(b).decode("utf-8", "replace")


def assert_same(df, sql: str, base_dir: str, rel_tol: float = 1e-6, fix=None):
    """``fix``, when given, maps each SQL row (a tuple) before comparing."""
    got_rows = df.collect()
    con = duck(base_dir)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    if fix is not None:
        want_rows = [fix(r) for r in want_rows]
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols], (df.columns, want_cols)
    got, want = canon_rows(got_rows), canon_rows(want_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            for a, b in zip(g, w):
                if a[0] == 2 and b[0] == 2 and isinstance(a[1], (int, float)):
                    assert math.isclose(a[1], b[1], rel_tol=rel_tol, abs_tol=1e-6), (g, w)
                else:
                    assert a == b, (g, w)
