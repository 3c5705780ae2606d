"""Order-dependent calculations within a log partition, without hot tasks.

A window partitioned by ``(topic, partition)`` alone sends a whole log
partition to one task; a single hot partition (or group) can hold a third of
all rows. These helpers split each key's sequence into blocks of consecutive
order values. The window runs per block (at most ``block_size`` rows per
group, since order values are unique per key), and a small per-block summary,
itself ordered by a window over blocks, carries what each block needs from the
blocks before or after it. The result equals the unblocked window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcursor.operators.joins import join_back

# Default rows per block: large enough that the per-block summary is a tiny
# fraction of the data, small enough that one window group fits any task.
DEFAULT_BLOCK = 1 << 16

_BLK = "_blk"


def _block_of(order: str, block_size: int) -> Column:
    o = F.col(order)
    return ((o - F.pmod(o, F.lit(block_size))) / F.lit(block_size)).cast("long")


def _with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLK, _block_of(order, block_size))


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    direction: str = "prev",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add the previous (or next) row's ``cols`` in ``order`` within ``keys``.

    New columns are ``prev_<col>`` (or ``next_<col>``) and ``has_prev`` (or
    ``has_next``). ``order`` must be unique within ``keys``.

    The block summary (each block's edge values) is a grouped aggregate on the
    window's own partitioning key, so it is combined map-side: the full rows
    are shuffled and windowed once, and only one row per block and task is
    shuffled for the summary.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    keys = list(keys)
    ordering = F.col(order).asc() if direction == "prev" else F.col(order).desc()
    w_in = Window.partitionBy(*keys, _BLK).orderBy(ordering)
    marker = f"has_{direction}"
    blocked = _with_block(df, order, block_size)
    d = blocked.withColumn("_pos", F.row_number().over(w_in))
    for c in cols:
        # Over the reversed order, lag is the next row.
        d = d.withColumn(f"{direction}_{c}", F.lag(c).over(w_in))
    # The far edge of each block (last row for "prev", first row for "next")
    # is what the following block needs.
    edge_of = F.max_by if direction == "prev" else F.min_by
    edges = blocked.groupBy(*keys, _BLK).agg(*[edge_of(F.col(c), F.col(order)).alias(f"_e_{c}") for c in cols])
    block_order = F.col(_BLK).asc() if direction == "prev" else F.col(_BLK).desc()
    w_blocks = Window.partitionBy(*keys).orderBy(block_order)
    summary = edges.select(
        *keys,
        _BLK,
        *[F.lag(F.col(f"_e_{c}")).over(w_blocks).alias(f"_nb_{c}") for c in cols],
        F.coalesce(F.lag(F.lit(True)).over(w_blocks), F.lit(False)).alias("_nb_present"),
    )
    d = join_back(d, summary, [*keys, _BLK])
    edge = F.col("_pos") == 1
    out = d.withColumn(marker, F.when(edge, F.col("_nb_present")).otherwise(F.lit(True)))
    for c in cols:
        name = f"{direction}_{c}"
        out = out.withColumn(name, F.when(edge, F.col(f"_nb_{c}")).otherwise(F.col(name)))
    return out.drop("_pos", _BLK, "_nb_present", *[f"_nb_{c}" for c in cols])


def with_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    specs: Sequence[tuple[str, str, Column, bool]],
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add running aggregates in ``order`` within ``keys``.

    Each spec is ``(name, kind, column, inclusive)`` with ``kind`` one of
    ``sum``, ``max`` or ``count`` (``column`` ignored for count); ``inclusive``
    says whether the current row counts. ``order`` must be unique within
    ``keys``. Sums and counts are 0 and maxima NULL before the first row.

    Block totals are a grouped aggregate on the window's own partitioning key
    (combined map-side), so the full rows are shuffled and windowed once and
    only one summary row per block and task is shuffled again.
    """
    keys = list(keys)
    d = _with_block(df, order, block_size)
    w_in = Window.partitionBy(*keys, _BLK).orderBy(F.col(order).asc())
    w_blocks = Window.partitionBy(*keys).orderBy(F.col(_BLK).asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = []
    windowed = d
    for name, kind, col, inclusive in specs:
        end = Window.currentRow if inclusive else -1
        frame = w_in.rowsBetween(Window.unboundedPreceding, end)
        if kind == "sum":
            inner, total = F.sum(col).over(frame), F.sum(col)
        elif kind == "max":
            inner, total = F.max(col).over(frame), F.max(col)
        elif kind == "count":
            inner, total = F.count(F.lit(1)).over(frame), F.count(F.lit(1))
        else:
            raise ValueError(f"unknown prefix aggregate {kind!r}")
        windowed = windowed.withColumn(f"_in_{name}", inner)
        totals.append(total.alias(f"_bt_{name}"))
    prior = []
    for name, kind, _col, _inclusive in specs:
        agg = F.max if kind == "max" else F.sum
        prior.append(agg(f"_bt_{name}").over(w_blocks).alias(f"_pr_{name}"))
    summary = d.groupBy(*keys, _BLK).agg(*totals).select(*keys, _BLK, *prior)
    d = join_back(windowed, summary, [*keys, _BLK])
    for name, kind, _col, _inclusive in specs:
        inner, before = F.col(f"_in_{name}"), F.col(f"_pr_{name}")
        if kind == "max":
            d = d.withColumn(name, F.greatest(inner, before))
        else:
            d = d.withColumn(name, (F.coalesce(inner, F.lit(0)) + F.coalesce(before, F.lit(0))).cast("long"))
    drop = [_BLK] + [f"_{p}_{n}" for n, *_ in specs for p in ("in", "pr")]
    return d.drop(*drop)
