"""Approximate and sampled statistics over the log.

Every aggregate here merges partial results across tasks (sketches, partial
counts, per-task top-k), so memory per task stays bounded and hot keys or
partitions do not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcursor.functions import decode_utf8
from logcursor.operators.records import distinct_offsets, latest_facts, latest_versions, versions_at
from logcursor.operators.sketches import frequent_keys
from logcursor.schema import ADDRESS, PARTITION_KEY
from logcursor.sources import LogTables


def approx_distinct_keys(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL keys per partition (HyperLogLog++, fixed memory per group)."""
    log = LogTables(spark, base_dir).log
    return log.groupBy(*PARTITION_KEY).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys")
    )


APPROX_DISTINCT_KEYS_EXACT_SQL = """SELECT topic, "partition", CAST(count(DISTINCT key) AS DOUBLE) AS approx_keys
FROM log_records GROUP BY ALL"""


def approx_heavy_keys(
    spark: SparkSession, base_dir: str, min_share: float = 0.01, capacity: int = 2000
) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's records, from bounded summaries.

    Each task keeps at most ``capacity`` counters per topic (Misra–Gries), so
    memory and the shuffle stay bounded however many keys exist. A counter
    undercounts by at most ``1 / (capacity + 1)`` of the topic's records, so
    keys are reported down to ``min_share`` minus that slack: every key at or
    above ``min_share`` is found, none below ``min_share - 1/(capacity + 1)``
    is, and the reported share is within that slack of the truth.
    """
    recs = latest_versions(LogTables(spark, base_dir).log.select(*ADDRESS, "key", "value", "timestamp"))
    estimates, totals = frequent_keys(recs, "topic", "key", capacity)
    share = F.col("est") / F.col("n")
    slack = 1.0 / (capacity + 1)
    return (
        estimates.join(totals, "topic")
        .where(share >= min_share - slack)
        .select("topic", "key", share.alias("approx_share"))
    )


HEAVY_KEYS_EXACT_SQL = """WITH o AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1),
t AS (SELECT topic, count(*) AS total FROM o GROUP BY topic),
k AS (SELECT topic, key, count(*) AS n FROM o WHERE key IS NOT NULL GROUP BY ALL)
SELECT k.topic, k.key, n / total AS approx_share FROM k JOIN t USING (topic) WHERE n / total >= 0.01"""


def approx_value_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payload size per topic (bytes)."""
    sized = latest_facts(LogTables(spark, base_dir).log, {"_size": F.octet_length("value")}).where("_size IS NOT NULL")
    q = F.percentile_approx("_size", [0.5, 0.9, 0.99], accuracy)
    return (
        sized.groupBy("topic")
        .agg(F.count("*").alias("n_values"), q.alias("_q"))
        .select(
            "topic",
            "n_values",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


VALUE_SIZE_QUANTILES_EXACT_SQL = """WITH o AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1),
s AS (SELECT topic, octet_length(value) AS size FROM o WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY size) AS rk, count(*) OVER (PARTITION BY topic) AS n FROM s)
SELECT topic, n AS n_values,
       CAST(max(size) FILTER (WHERE rk = ceil(0.5 * n)) AS DOUBLE) AS p50,
       CAST(max(size) FILTER (WHERE rk = ceil(0.9 * n)) AS DOUBLE) AS p90,
       CAST(max(size) FILTER (WHERE rk = ceil(0.99 * n)) AS DOUBLE) AS p99
FROM r GROUP BY topic, n"""


def sample_per_partition(spark: SparkSession, base_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """A uniform sample of ``min(k, records)`` records from every partition, repeatable by seed.

    Each record gets a seeded hash of its address as a random key and the ``k``
    smallest keys per partition are kept. Spark applies the rank limit within
    each task before the shuffle, so at most ``k`` rows per partition and task
    move, however large a partition is. Payloads are read for the chosen
    addresses only.
    """
    log = LogTables(spark, base_dir).log
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in ADDRESS])
    w = Window.partitionBy(*PARTITION_KEY).orderBy(draw, F.col("offset"))
    chosen = distinct_offsets(log).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).select(*ADDRESS)
    return versions_at(log, chosen).select(*ADDRESS, decode_utf8("value").alias("value"))
