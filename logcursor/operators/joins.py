"""Joining the big log to small lookup tables.

A lookup side is broadcast only when a proven upper bound on its row count is
small; the bound comes from metadata tables (declared partitions, subscribed
groups), never from the log itself. Beyond the bound the join is left to the
planner, which shuffles both sides on the key (and AQE may still demote it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is hinted for a broadcast. Lookup rows are
# a few dozen bytes (keys and two offsets), so this keeps a broadcast far below
# executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Hint ``df`` for broadcast when ``row_bound`` (>= its row count) is small."""
    if row_bound <= MAX_BROADCAST_ROWS:
        return F.broadcast(df)
    return df


def join_back(df: DataFrame, summary: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``df`` to a small ``summary`` derived from it, on key columns that are never NULL.

    The condition is null-safe equality. With a plain equi-join Spark adds
    not-null filters to one side only, which makes the two copies of the
    common input differ, so it is scanned and shuffled twice; null-safe
    equality keeps them identical and Spark reuses one exchange for both.
    """
    renamed = summary
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_jb_{k}")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_jb_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, how).drop(*[f"_jb_{k}" for k in keys])
