"""Turning landed rows into records.

A landed log is at-least-once: the same row can land twice, and very rarely an
address (topic, partition, offset) is rewritten with different content. A
*record* is one address. Where an address has differing rows, the row with
the latest timestamp wins, then the greatest value bytes; the remaining
columns only break ties deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcursor.functions import is_stop
from logcursor.operators.joins import bounded_broadcast
from logcursor.schema import ADDRESS, PARTITION_KEY
from logcursor.workspace import cut_lineage


def distinct_offsets(log: DataFrame) -> DataFrame:
    """The distinct addresses of the log: ``topic, partition, offset``.

    A hash aggregate on the address; cheaper than picking versions when only
    offsets matter.
    """
    return log.select(*ADDRESS).distinct()


def distinct_rows(log: DataFrame) -> DataFrame:
    """Landed rows with exact repeats counted once (NULLs equal each other)."""
    return log.dropDuplicates()


def record_times(log: DataFrame) -> DataFrame:
    """One row per address with the time of its latest version, read and shuffled without payloads."""
    return log.groupBy(*ADDRESS).agg(F.max("timestamp").alias("timestamp"))


def latest_versions(log: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per address (and further ``key`` columns): the latest version of that record.

    Ordering: latest ``timestamp``, then greatest ``value`` bytes (a missing
    value loses to any present one), then the other columns present for
    determinism. The plan is one shuffle on the address and a sort within it;
    addresses are nearly unique, so no task receives a hot group.

    The winner is the last row of its address in ascending order (the row
    with no successor). Unlike a ``row_number() = 1`` filter, this adds no
    per-task top-1 pass with its own sort before the shuffle, which buys
    nothing when almost every address has a single row.
    """
    order = [F.col("timestamp").asc_nulls_first(), F.col("value").asc_nulls_first()]
    for extra in ("key", "timestamp_type", "headers"):
        if extra in log.columns:
            order.append(F.col(extra).asc_nulls_first())
    w = Window.partitionBy(*(key or []), *ADDRESS).orderBy(*order)
    return (
        log.withColumn("_successor", F.lead(F.lit(1)).over(w))
        .where(F.col("_successor").isNull())
        .drop("_successor")
    )


def versions_at(log: DataFrame, addresses: DataFrame, content: tuple[str, ...] = ("value",)) -> DataFrame:
    """The latest versions of the records at a few ``addresses``: only their rows are shuffled."""
    few = cut_lineage(addresses)
    return latest_versions(log.select(*ADDRESS, "timestamp", *content).join(bounded_broadcast(few, few.count()), ADDRESS, "left_semi"))


def latest_facts(log: DataFrame, facts: dict[str, Column], content: tuple[str, ...] = ("value",)) -> DataFrame:
    """One row per address with ``facts``, small values computed from the latest version's timestamp and ``content``.

    Payloads are shuffled only for the few addresses that have several versions;
    everywhere else their facts and a hash are enough.
    """
    hashes = [F.xxhash64(c).alias(f"_{c}_hash") for c in content]
    rows = log.select(*ADDRESS, "timestamp", *hashes, *[c.alias(name) for name, c in facts.items()])
    same = F.min("timestamp") == F.max("timestamp")
    for c in content:
        same &= F.min(f"_{c}_hash") == F.max(f"_{c}_hash")
    each = rows.groupBy(*ADDRESS).agg(same.alias("_same"), *[F.first(name).alias(name) for name in facts])
    rewritten = versions_at(log, each.where(~F.col("_same")).select(*ADDRESS), content)
    rewritten = rewritten.select(*ADDRESS, *[c.alias(name) for name, c in facts.items()])
    return each.where("_same").drop("_same").unionByName(rewritten)


def stop_records(log: DataFrame) -> DataFrame:
    """Addresses of all stop records. The scan looks for their exact payload, so few rows leave it."""
    return versions_at(log, log.where(is_stop("value")).select(*ADDRESS).distinct()).where(is_stop("value")).select(*ADDRESS)


def partition_record_counts(log: DataFrame) -> DataFrame:
    """Number of records (distinct addresses) per log partition."""
    return distinct_offsets(log).groupBy(*PARTITION_KEY).agg(F.count("*").alias("n_records"))
