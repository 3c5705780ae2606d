"""Exact nearest-rank percentiles without sending a group to one task.

The value at rank ``ceil(p * n)`` is found from a running count over the
distinct values of each group: equal values collapse in a map-side partial
aggregate, the running count is a blocked prefix sum, and the answer is the
one value whose running count first reaches the rank. No step holds a whole
group in memory, whatever its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcursor.operators.sequence import with_prefix


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    percentiles: Mapping[str, float],
    scale: int | None = None,
    with_max: str | None = None,
    block_size: int = 1 << 20,
) -> DataFrame:
    """Nearest-rank percentiles of ``col`` per ``keys``; NULL values are left out.

    ``scale`` turns a fractional column into integer order values
    (``round(col * scale)``) so equal values group exactly; the reported
    percentile is the original value. Output: ``keys``, ``n``, one column per
    percentile name, and ``with_max`` (the maximum) when given.
    """
    keys = list(keys)
    v = F.col(col)
    order = F.round(v * F.lit(scale)).cast("long") if scale else v.cast("long")
    counts = (
        df.where(v.isNotNull())
        .withColumn("_v", order)
        .groupBy(*keys, "_v")
        .agg(F.count("*").alias("_c"), F.max(col).alias("_val"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("n"), F.max("_val").alias("_max"))
    running = with_prefix(counts, keys, "_v", [("_cum", "sum", F.col("_c"), True)], block_size=block_size)
    joined = running.join(totals, keys)
    picks = []
    for name, p in percentiles.items():
        rank = F.ceil(F.lit(Decimal(str(p))) * F.col("n")).cast("long")
        hit = (F.col("_cum") >= rank) & (F.col("_cum") - F.col("_c") < rank)
        picks.append(F.max(F.when(hit, F.col("_val"))).alias(name))
    out = joined.groupBy(*keys, "n").agg(*picks)
    if with_max:
        out = out.join(totals.select(*keys, F.col("_max").alias(with_max)), keys)
    return out.select(*keys, "n", *percentiles.keys(), *([with_max] if with_max else []))
