"""Frequent-item summaries with bounded memory (Misra–Gries).

Each task keeps at most ``capacity`` counters per group while it reads its
rows (whole Arrow batches are counted at once with pandas); when more keys are
live, the (capacity + 1)-th largest count is subtracted from all counters and
those at zero are dropped. Summed across tasks, a key's counter is a lower
bound on its true count, short by at most ``n / (capacity + 1)`` for a group of
``n`` rows. Only the counters (at most ``capacity`` rows per group and task)
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcursor.workspace import cut_lineage


def _shrink(counts: dict, capacity: int) -> None:
    if len(counts) <= capacity:
        return
    cut = sorted(counts.values(), reverse=True)[capacity]
    for k in [k for k, v in counts.items() if v <= cut]:
        del counts[k]
    for k in counts:
        counts[k] -= cut


def frequent_keys(df: DataFrame, group: str, key: str, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Per-group frequent-key estimates and exact group sizes, from one pass over ``df``.

    Returns ``(estimates, totals)``: ``estimates`` has ``group, key, est``
    (a lower bound, short by at most ``n / (capacity + 1)``); ``totals`` has
    ``group, n``. Rows whose key is NULL count in ``n`` but get no counter.
    The merged counters are materialised, so neither frame reads ``df`` again.
    """
    key_type = df.schema[key].dataType.simpleString()
    group_type = df.schema[group].dataType.simpleString()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        sizes: dict = {}
        for pdf in batches:
            for g, c in pdf.groupby(group).size().items():
                sizes[g] = sizes.get(g, 0) + int(c)
            keyed = pdf[pdf[key].notna()]
            if keyed.empty:
                continue
            keys = keyed[key].map(bytes) if key_type == "binary" else keyed[key]
            for (g, k), c in pd.Series(1, index=[keyed[group], keys]).groupby(level=[0, 1]).sum().items():
                per = counters.setdefault(g, {})
                per[k] = per.get(k, 0) + int(c)
            for per in counters.values():
                _shrink(per, capacity)
        rows = [(g, k, c) for g, per in counters.items() for k, c in per.items()]
        # A group's size travels as the counter of its NULL key.
        rows += [(g, None, n) for g, n in sizes.items()]
        yield pd.DataFrame(rows, columns=[group, key, "est"])

    schema = f"{group} {group_type}, {key} {key_type}, est long"
    counted = cut_lineage(
        df.select(group, key)
        .mapInPandas(summarise, schema)
        .groupBy(group, key)
        .agg(F.sum("est").alias("est"))
    )
    totals = counted.where(F.col(key).isNull()).select(group, F.col("est").alias("n"))
    return counted.where(F.col(key).isNotNull()), totals
