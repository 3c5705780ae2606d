"""Consumption diagnostics over deliveries, acknowledgements and the commit history.

Order-dependent rules (previous delivery, previous commit) use the blocked
neighbour helper, so a hot group or partition is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcursor.functions import hour_of, no_time_set, seconds_between
from logcursor.operators import positions as pos
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.quantiles import exact_percentiles
from logcursor.operators.records import distinct_offsets, partition_record_counts, record_times
from logcursor.operators.sequence import with_neighbour
from logcursor.plans import progress
from logcursor.schema import ADDRESS, GROUP_PARTITION, PARTITION_KEY
from logcursor.sinks.commits import CommitLog
from logcursor.sources import LogTables
from logcursor.workspace import cut_lineage, new_work_dir

NO_TIME_SET_SQL = "TIMESTAMP '1969-12-31 23:59:59.999'"


def _commit_history(t: LogTables) -> DataFrame:
    """Commits with positions, each commit once, with the position before it."""
    valid = pos.valid_commits(t.commits).dropDuplicates()
    return with_neighbour(valid, GROUP_PARTITION, "commit_seq", ["next_offset"], direction="prev")


def commit_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards compared with its previous commit."""
    h = _commit_history(LogTables(spark, base_dir))
    return h.where(F.col("has_prev") & (F.col("next_offset") < F.col("prev_next_offset"))).select(
        *GROUP_PARTITION,
        "commit_seq",
        "next_offset",
        F.col("prev_next_offset").alias("previous_offset"),
        "committed_at",
    )


COMMIT_REWINDS_SQL = """WITH v AS (SELECT DISTINCT * FROM commits WHERE next_offset >= 0),
p AS (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq) AS previous_offset FROM v)
SELECT group_id, topic, "partition", commit_seq, next_offset, previous_offset, committed_at
FROM p WHERE next_offset < previous_offset"""


def commit_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group, topic and hour: offsets advanced by commits, rewinds, and commits."""
    h = _commit_history(LogTables(spark, base_dir)).withColumn(
        "delta", F.when(F.col("has_prev"), F.col("next_offset") - F.col("prev_next_offset"))
    )
    return (
        h.withColumn("hour", hour_of("committed_at"))
        .groupBy("group_id", "topic", "hour")
        .agg(
            F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0).cast("long")).alias("offsets_advanced"),
            F.count_if(F.col("delta") < 0).alias("rewinds"),
            F.count("*").alias("n_commits"),
        )
    )


COMMIT_RATE_HOURLY_SQL = """WITH v AS (SELECT DISTINCT * FROM commits WHERE next_offset >= 0),
p AS (SELECT *, next_offset - lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq) AS delta FROM v)
SELECT group_id, topic, date_trunc('hour', committed_at) AS hour,
       CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS offsets_advanced,
       count(*) FILTER (WHERE delta < 0) AS rewinds, count(*) AS n_commits
FROM p GROUP BY ALL"""


def _deliveries(t: LogTables) -> DataFrame:
    return t.deliveries.dropDuplicates()


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records a group received more than once: how often, first and last delivery, consumers."""
    d = _deliveries(LogTables(spark, base_dir))
    return (
        d.groupBy(*GROUP_PARTITION, "offset")
        .agg(
            F.count_distinct("delivery_seq").alias("n_deliveries"),
            F.min("delivery_seq").alias("first_seq"),
            F.max("delivery_seq").alias("last_seq"),
            F.count_distinct("consumer_id").alias("n_consumers"),
        )
        .where(F.col("n_deliveries") >= 2)
    )


REDELIVERED_RECORDS_SQL = """SELECT group_id, topic, "partition", "offset", count(DISTINCT delivery_seq) AS n_deliveries,
       min(delivery_seq) AS first_seq, max(delivery_seq) AS last_seq, count(DISTINCT consumer_id) AS n_consumers
FROM deliveries GROUP BY ALL HAVING count(DISTINCT delivery_seq) >= 2"""


def undelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records between a group's first and last delivered offset that it never received."""
    t = LogTables(spark, base_dir)
    d = t.deliveries.select(*GROUP_PARTITION, "offset")
    span = d.groupBy(*GROUP_PARTITION).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    inside = (
        distinct_offsets(t.log)
        .join(bounded_broadcast(span, span.count()), PARTITION_KEY)
        .where((F.col("offset") > F.col("_lo")) & (F.col("offset") < F.col("_hi")))
        .select(*GROUP_PARTITION, "offset")
    )
    return inside.join(d.dropDuplicates(), [*GROUP_PARTITION, "offset"], "left_anti")


UNDELIVERED_RECORDS_SQL = """WITH s AS (SELECT group_id, topic, "partition", min("offset") AS lo, max("offset") AS hi FROM deliveries GROUP BY ALL),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT s.group_id, s.topic, s."partition", o."offset"
FROM s JOIN o ON o.topic = s.topic AND o."partition" = s."partition" AND o."offset" > s.lo AND o."offset" < s.hi
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.group_id = s.group_id AND d.topic = s.topic
                  AND d."partition" = s."partition" AND d."offset" = o."offset")"""


def _delivery_steps(t: LogTables) -> DataFrame:
    return with_neighbour(_deliveries(t), GROUP_PARTITION, "delivery_seq", ["offset"], direction="prev")


def flag_stale_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag each delivery at or below the previous delivery's offset; nothing is dropped.

    Only the previous delivery counts, not the highest so far: after a replay
    goes back, only the first delivery of the replayed run is stale.
    """
    s = _delivery_steps(LogTables(spark, base_dir))
    stale = F.col("has_prev") & (F.col("offset") < F.col("prev_offset") + 1)
    return s.select(*GROUP_PARTITION, "delivery_seq", "offset", stale.alias("is_stale"))


FLAG_STALE_OFFSETS_SQL = """WITH d AS (SELECT DISTINCT * FROM deliveries),
p AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY delivery_seq) AS prev FROM d)
SELECT group_id, topic, "partition", delivery_seq, "offset", coalesce("offset" < prev + 1, false) AS is_stale FROM p"""


def consumer_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and partition: deliveries, consumers, replays, deepest replay, replayed deliveries."""
    s = _delivery_steps(LogTables(spark, base_dir))
    replay = F.col("has_prev") & (F.col("offset") <= F.col("prev_offset"))
    depth = F.when(replay, F.col("prev_offset") - F.col("offset") + 1)
    return s.groupBy(*GROUP_PARTITION).agg(
        F.count("*").alias("n_deliveries"),
        F.count_distinct("consumer_id").alias("n_consumers"),
        F.count_if(replay).alias("n_replays"),
        F.coalesce(F.max(depth), F.lit(0).cast("long")).alias("max_depth"),
        (F.count("*") - F.count_distinct("offset")).alias("replayed"),
    )


CONSUMER_RESTARTS_SQL = """WITH d AS (SELECT DISTINCT * FROM deliveries),
p AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY delivery_seq) AS prev FROM d)
SELECT group_id, topic, "partition", count(*) AS n_deliveries, count(DISTINCT consumer_id) AS n_consumers,
       count(*) FILTER (WHERE "offset" <= prev) AS n_replays,
       coalesce(max(prev - "offset" + 1) FILTER (WHERE "offset" <= prev), 0) AS max_depth,
       count(*) - count(DISTINCT "offset") AS replayed
FROM p GROUP BY ALL"""


def ack_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and partition: log records, those acknowledged, acknowledgements, and foreign acks."""
    t = LogTables(spark, base_dir)
    acks = t.acks.dropDuplicates()
    acked = acks.select(*GROUP_PARTITION, "offset").distinct()
    marked = acked.join(
        distinct_offsets(t.log).withColumn("_in_log", F.lit(True)), ADDRESS, "left"
    )
    per_gp = marked.groupBy(*GROUP_PARTITION).agg(
        F.count_if(F.col("_in_log").isNotNull()).alias("n_acked"),
        F.count_if(F.col("_in_log").isNull()).alias("foreign_acks"),
    )
    n_acks = acks.groupBy(*GROUP_PARTITION).agg(F.count_distinct("ack_seq").alias("n_acks"))
    counts = partition_record_counts(t.log)
    out = n_acks.join(per_gp, GROUP_PARTITION, "left").join(counts, PARTITION_KEY, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *GROUP_PARTITION,
        F.coalesce("n_records", zero).alias("n_records"),
        "n_acked",
        "n_acks",
        (F.coalesce("n_records", zero) - F.col("n_acked")).alias("unacked"),
        "foreign_acks",
    )


ACK_COVERAGE_SQL = """WITH a AS (SELECT DISTINCT * FROM acks),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
n AS (SELECT topic, "partition", count(*) AS n_records FROM o GROUP BY ALL),
k AS (SELECT DISTINCT group_id, topic, "partition", "offset" FROM a),
m AS (SELECT k.group_id, k.topic, k."partition",
             count(*) FILTER (WHERE o."offset" IS NOT NULL) AS n_acked,
             count(*) FILTER (WHERE o."offset" IS NULL) AS foreign_acks
      FROM k LEFT JOIN o ON o.topic = k.topic AND o."partition" = k."partition" AND o."offset" = k."offset" GROUP BY ALL),
s AS (SELECT group_id, topic, "partition", count(DISTINCT ack_seq) AS n_acks FROM a GROUP BY ALL)
SELECT s.group_id, s.topic, s."partition", coalesce(n.n_records, 0) AS n_records, m.n_acked, s.n_acks,
       coalesce(n.n_records, 0) - m.n_acked AS unacked, m.foreign_acks
FROM s JOIN m USING (group_id, topic, "partition") LEFT JOIN n USING (topic, "partition")"""


def positions_from_acks(acks: DataFrame) -> DataFrame:
    """Each group's position from per-record acknowledgements: the last ack wins, plus one.

    The position is the next offset to read, and can move back when a later
    acknowledgement is for an earlier record. ``acks_seen`` counts distinct
    acknowledgements.
    """
    return acks.groupBy(*GROUP_PARTITION).agg(
        (F.max_by("offset", "ack_seq") + 1).alias("next_offset"),
        F.count_distinct("ack_seq").alias("acks_seen"),
    )


def commit_record_offsets(spark: SparkSession, base_dir: str, commits_dir: str | None = None) -> DataFrame:
    """Save each group's position from its acknowledgements, one commit per partition.

    Appends to ``commits_dir`` (by default a new copy of the deployment's
    commits) in one write and returns the positions with ``acks_seen``.
    """
    t = LogTables(spark, base_dir)
    saved = cut_lineage(positions_from_acks(t.acks))
    log = CommitLog(spark, commits_dir) if commits_dir else CommitLog(spark, new_work_dir(spark, "ack-commits")).seed(t.commits)
    log.append(saved.select(*GROUP_PARTITION, "next_offset"), return_rows=False)
    return saved


COMMIT_RECORD_OFFSETS_SQL = """SELECT group_id, topic, "partition", arg_max("offset", ack_seq) + 1 AS next_offset,
       count(DISTINCT ack_seq) AS acks_seen
FROM acks GROUP BY ALL"""


def ack_latencies(t: LogTables) -> DataFrame:
    """Seconds from each acknowledged record's timestamp to its first acknowledgement."""
    first_ack = t.acks.groupBy(*GROUP_PARTITION, "offset").agg(
        F.min_by("acked_at", "ack_seq").alias("first_ack")
    )
    recs = record_times(t.log).where(~no_time_set("timestamp"))
    return first_ack.join(recs, ADDRESS).select(
        "group_id", "topic", seconds_between("first_ack", "timestamp").alias("latency")
    )


def ack_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of acknowledgement latency per group and topic."""
    lat = ack_latencies(LogTables(spark, base_dir))
    return exact_percentiles(
        lat, ["group_id", "topic"], "latency", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, scale=1_000_000, with_max="max_latency"
    )


ACK_LATENCY_CTE = f"""f AS (SELECT group_id, topic, "partition", "offset", arg_min(acked_at, ack_seq) AS first_ack FROM acks GROUP BY ALL),
rec AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                     ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1),
l AS (SELECT f.group_id, f.topic, (epoch_us(f.first_ack) - epoch_us(rec."timestamp")) / 1e6 AS latency
      FROM f JOIN rec USING (topic, "partition", "offset") WHERE rec."timestamp" <> {NO_TIME_SET_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic ORDER BY latency) AS rk,
             count(*) OVER (PARTITION BY group_id, topic) AS n FROM l)"""

ACK_LATENCY_SQL = f"""WITH {ACK_LATENCY_CTE}
SELECT group_id, topic, n,
       max(latency) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(latency) FILTER (WHERE rk = ceil(0.95 * n)) AS p95,
       max(latency) FILTER (WHERE rk = ceil(0.99 * n)) AS p99,
       max(latency) AS max_latency
FROM r GROUP BY group_id, topic, n"""


def approx_ack_latency_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate latency percentiles per group and topic from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across tasks, so a hot group costs no more memory than a small one.
    """
    lat = ack_latencies(LogTables(spark, base_dir))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (
        lat.groupBy("group_id", "topic")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("group_id", "topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


APPROX_ACK_LATENCY_QUANTILES_EXACT_SQL = f"""WITH {ACK_LATENCY_CTE}
SELECT group_id, topic, n,
       max(latency) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(latency) FILTER (WHERE rk = ceil(0.95 * n)) AS p95,
       max(latency) FILTER (WHERE rk = ceil(0.99 * n)) AS p99
FROM r GROUP BY group_id, topic, n"""


def consumer_group_report(spark: SparkSession, base_dir: str, stall_hours: float = 24.0) -> DataFrame:
    """One row per group for an operations dashboard.

    Combines, per group: its declared partitions and how many have no commit,
    the unread records and the worst offset lag over committed partitions,
    NULL without any commit (from ``progress.consumer_lag``), partitions
    stalled for ``stall_hours`` (``progress.stalled_partitions``), commits that
    moved a position back
    (``commit_rewinds``) and current commits outside the log
    (``progress.invalid_commits``). Every group named in the group table or the
    commit history gets a row; counts without findings are 0. Each part is
    grouped per group before the joins, so only one row per group meets.
    """
    t = LogTables(spark, base_dir)
    zero = F.lit(0).cast("long")
    lag = progress.consumer_lag(spark, base_dir).groupBy("group_id").agg(
        F.count("*").alias("n_partitions"),
        F.count_if(F.col("committed_offset").isNull()).alias("n_uncommitted"),
        F.sum("record_lag").alias("record_lag"),
        F.max(F.when(F.col("offset_lag").isNotNull(), F.greatest(zero, F.col("offset_lag")))).alias("max_offset_lag"),
    )
    stalled = progress.stalled_partitions(spark, base_dir, stall_hours).groupBy("group_id").agg(
        F.count("*").alias("n_stalled")
    )
    rewinds = commit_rewinds(spark, base_dir).groupBy("group_id").agg(F.count("*").alias("n_rewinds"))
    invalid = progress.invalid_commits(spark, base_dir).groupBy("group_id").agg(
        F.count("*").alias("n_invalid_commits")
    )
    groups = t.groups.select("group_id").union(t.commits.select("group_id")).distinct()
    out = groups
    for part in (lag, stalled, rewinds, invalid):
        out = out.join(part, "group_id", "left")
    return out.select(
        "group_id",
        F.coalesce("n_partitions", zero).alias("n_partitions"),
        F.coalesce("n_uncommitted", zero).alias("n_uncommitted"),
        F.coalesce("record_lag", zero).alias("record_lag"),
        "max_offset_lag",
        F.coalesce("n_stalled", zero).alias("n_stalled"),
        F.coalesce("n_rewinds", zero).alias("n_rewinds"),
        F.coalesce("n_invalid_commits", zero).alias("n_invalid_commits"),
    )


CONSUMER_GROUP_REPORT_SQL = f"""WITH lag AS ({progress.CONSUMER_LAG_SQL}),
st AS ({progress.STALLED_PARTITIONS_SQL}),
rw AS ({COMMIT_REWINDS_SQL}),
inv AS ({progress.INVALID_COMMITS_SQL}),
g AS (SELECT group_id FROM consumer_groups UNION SELECT group_id FROM commits)
SELECT g.group_id,
       (SELECT count(*) FROM lag WHERE lag.group_id = g.group_id) AS n_partitions,
       (SELECT count(*) FROM lag WHERE lag.group_id = g.group_id AND committed_offset IS NULL) AS n_uncommitted,
       (SELECT coalesce(sum(record_lag), 0) FROM lag WHERE lag.group_id = g.group_id) AS record_lag,
       (SELECT max(CASE WHEN offset_lag IS NOT NULL THEN greatest(0, offset_lag) END) FROM lag WHERE lag.group_id = g.group_id) AS max_offset_lag,
       (SELECT count(*) FROM st WHERE st.group_id = g.group_id) AS n_stalled,
       (SELECT count(*) FROM rw WHERE rw.group_id = g.group_id) AS n_rewinds,
       (SELECT count(*) FROM inv WHERE inv.group_id = g.group_id) AS n_invalid_commits
FROM g"""
