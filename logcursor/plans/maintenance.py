"""Jobs that write: text output, commits, group resets, backfills, retention and landing.

Each job writes into a new folder under the shared checkpoint root unless an
output folder is given, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from logcursor.functions import format_record, no_time_set, text_or_null_word
from logcursor.operators import positions as pos
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.records import distinct_offsets, latest_versions, stop_records
from logcursor.operators.sequence import with_neighbour, with_prefix
from logcursor.plans.streams import Workspace, read_or_empty, seeded_commit_log
from logcursor.schema import ADDRESS, GROUP_PARTITION, LOG_SCHEMA, PARTITION_KEY
from logcursor.sinks.commits import CommitLog
from logcursor.sources import LogTables
from logcursor.workspace import cut_lineage

DEFAULT_TIME = "2026-03-09 00:00:00"


def write_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one text line per record (its value, 'null' when missing) to a folder of text files.

    Returns the lines read back from the folder; a value holding line breaks
    reads back as several lines.
    """
    t = LogTables(spark, base_dir)
    out = out_dir or Workspace(spark, "lines")("text")
    latest_versions(t.log.select(*ADDRESS, "timestamp", "value")).select(text_or_null_word("value").alias("value")).write.mode("errorifexists").text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def by_log_partition(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out for a write by topic and partition.

    The number of files follows the data: small log partitions share a task,
    and a large one is split over several.
    """
    return rows.hint("rebalance", *[F.col(c) for c in PARTITION_KEY])


def _commit_log_for(t: LogTables, commits_dir: str | None, job: str) -> CommitLog:
    if commits_dir:
        return CommitLog(t.spark, commits_dir)
    return seeded_commit_log(t, Workspace(t.spark, job))


def commit_batch_offsets(spark: SparkSession, base_dir: str, commits_dir: str | None = None) -> DataFrame:
    """Commit each group's batch end for every partition that had records, in one write.

    Partitions with an empty batch keep their position. ``commits_dir`` is the
    commit log to append to; by default a new copy of the deployment's commits.
    """
    t = LogTables(spark, base_dir)
    log = _commit_log_for(t, commits_dir, "commit-batch")
    ranges = pos.batch_ranges(t.log, log.read(), t.groups, t.partitions)
    counted = pos.count_records_in_ranges(t.log, ranges, pos.group_partitions(t.groups, t.partitions).count())
    rows = counted.where(F.col("n_records") > 0).select(*GROUP_PARTITION, F.col("until_offset").alias("next_offset"))
    return log.append(rows).select(*GROUP_PARTITION, "next_offset", "commit_seq")


def reset_group_to_time(
    spark: SparkSession,
    base_dir: str,
    group: str = "billing-loader",
    at: str = DEFAULT_TIME,
    commits_dir: str | None = None,
) -> DataFrame:
    """Move a group, on every declared partition of its topics, to the first record at or after ``at``.

    One commit per partition, also for partitions without records (latest
    there); positions are chosen by offset, not by time order.
    """
    t = LogTables(spark, base_dir)
    log = _commit_log_for(t, commits_dir, "reset-group")
    gp = pos.group_partitions(t.groups.where(F.col("group_id") == group), t.partitions)
    target = gp.join(pos.offset_for_time(t.log, t.partitions, at), PARTITION_KEY, "left").select(
        *GROUP_PARTITION, F.coalesce("offset", F.lit(0).cast("long")).alias("next_offset")
    )
    return log.append(target).select(*GROUP_PARTITION, "next_offset", "commit_seq")


def _backfill_start(t: LogTables, commits: DataFrame) -> DataFrame:
    groups = t.groups.where(F.col("max_records_per_batch").isNotNull())
    p = pos.positions_with_extent(t.log, commits, groups, t.partitions)
    cfg = groups.select("group_id", "topic", "auto_offset_reset", "max_records_per_batch").dropDuplicates(["group_id", "topic"])
    without = F.when(F.col("auto_offset_reset") == "latest", F.col("latest")).otherwise(F.col("earliest"))
    start = F.when(
        F.col("position").isNull(), without
    ).otherwise(F.least(F.greatest("position", "earliest"), F.col("latest")))
    return p.join(cfg, ["group_id", "topic"]).select(*GROUP_PARTITION, start.alias("start"), "max_records_per_batch")


def backfill_plan(t: LogTables, commits: DataFrame) -> DataFrame:
    """Batches of at most each group's per-partition cap, from its start, in offset order."""
    start = _backfill_start(t, commits)
    bound = pos.group_partitions(t.groups, t.partitions).count()
    offs = (
        distinct_offsets(t.log)
        .join(bounded_broadcast(start, bound), PARTITION_KEY)
        .where(F.col("offset") >= F.col("start"))
    )
    ranked = with_prefix(offs, GROUP_PARTITION, "offset", [("_rank", "count", F.lit(1), True)])
    batched = ranked.withColumn("batch_no", F.floor((F.col("_rank") - 1) / F.col("max_records_per_batch")).cast("long"))
    per_batch = batched.groupBy(*GROUP_PARTITION, "batch_no").agg(
        (F.max("offset") + 1).alias("until_offset"), F.count("*").alias("n_records"), F.first("start").alias("_start")
    )
    prev = with_neighbour(per_batch, GROUP_PARTITION, "batch_no", ["until_offset"], direction="prev")
    return prev.select(
        *GROUP_PARTITION,
        "batch_no",
        F.when(F.col("has_prev"), F.col("prev_until_offset")).otherwise(F.col("_start")).alias("from_offset"),
        "until_offset",
        "n_records",
    )


def rate_limited_backfill(
    spark: SparkSession, base_dir: str, commits_dir: str | None = None, process_batch=None
) -> DataFrame:
    """Catch capped groups up in batches of at most their per-partition cap, committing each.

    The plan is computed in one distributed pass. With ``process_batch(b,
    rows)`` each batch's ranges are handed over and committed in turn, so a
    restart continues after the last committed batch; without it all batch
    commits are appended in one write, in batch order (increasing
    ``commit_seq``), giving the same final positions.
    """
    t = LogTables(spark, base_dir)
    log = _commit_log_for(t, commits_dir, "backfill")
    plan = cut_lineage(backfill_plan(t, log.read()))
    top = log.read().groupBy(*GROUP_PARTITION).agg(F.max("commit_seq").alias("_top"))
    commits = plan.join(top, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION,
        "batch_no",
        F.col("until_offset").alias("next_offset"),
        (F.coalesce("_top", F.lit(0).cast("long")) + F.col("batch_no") + 1).alias("commit_seq"),
    )
    if process_batch is None:
        log.append(commits.drop("batch_no"), single_file=False, return_rows=False)
    else:
        n_batches = plan.agg(F.max("batch_no")).first()[0]
        for b in range(0 if n_batches is None else int(n_batches) + 1):
            process_batch(b, plan.where(F.col("batch_no") == b))
            log.append(commits.where(F.col("batch_no") == b).drop("batch_no"))
    return plan


def partition_record_consumer(
    spark: SparkSession,
    base_dir: str,
    group: str = "capacity-report",
    default_start: int = 0,
    commits_dir: str | None = None,
) -> DataFrame:
    """The record consumer over all partitions of a group's topics.

    Start per declared partition: the commit, else ``default_start``; raised to
    the earliest offset, lowered to latest. Records are read in offset order
    through the first stop record and rendered as 'Offset <o>, message: <v>'.
    Each record read is committed (next offset = offset + 1, one commit row
    per record, written in parallel), so the last commit of a partition is its
    last read offset + 1.
    """
    t = LogTables(spark, base_dir)
    log = _commit_log_for(t, commits_dir, "record-consumer")
    p = pos.positions_with_extent(t.log, log.read(), t.groups.where(F.col("group_id") == group), t.partitions)
    start = p.select(
        *GROUP_PARTITION,
        F.least(
            F.greatest(F.coalesce("position", F.lit(default_start).cast("long")), F.col("earliest")), F.col("latest")
        ).alias("start"),
    )
    bound = pos.group_partitions(t.groups, t.partitions).count()
    recs = (
        latest_versions(t.log.select(*ADDRESS, "timestamp", "value"))
        .join(bounded_broadcast(start, bound), PARTITION_KEY)
        .where(F.col("offset") >= F.col("start"))
    )
    stops = stop_records(t.log).join(bounded_broadcast(start, bound), PARTITION_KEY).where(F.col("offset") >= F.col("start"))
    stops = stops.groupBy(*GROUP_PARTITION).agg(F.min("offset").alias("_stop"))
    read = recs.join(bounded_broadcast(stops, bound), GROUP_PARTITION, "left").where(
        F.col("_stop").isNull() | (F.col("offset") <= F.col("_stop"))
    )
    numbered = with_prefix(read.select(*GROUP_PARTITION, "offset", "value"), GROUP_PARTITION, "offset", [("seq", "count", F.lit(1), True)])
    out = cut_lineage(numbered.select(*GROUP_PARTITION, "offset", "seq", format_record("offset", "value").alias("line")))
    top = log.read().groupBy(*GROUP_PARTITION).agg(F.max("commit_seq").alias("_top"))
    per_record = out.join(top, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION,
        (F.col("offset") + 1).alias("next_offset"),
        (F.coalesce("_top", F.lit(0).cast("long")) + F.col("seq")).alias("commit_seq"),
    )
    log.append(per_record, single_file=False)
    return out.select(*PARTITION_KEY, "offset", "seq", "line")


def retention_plan(t: LogTables) -> DataFrame:
    """Per partition of delete topics with a retention: where the log would start afterwards."""
    topics = t.topics.where((F.col("cleanup_policy") == "delete") & (F.col("retention_ms") >= 0)).select(
        "topic", "retention_ms"
    )
    n_topics = t.topics.count()
    recs = (
        t.log.join(bounded_broadcast(topics, n_topics), "topic", "left_semi")
        .groupBy(*ADDRESS)
        .agg(F.max("timestamp").alias("timestamp"))
    )
    timed = recs.where(~no_time_set("timestamp"))
    cutoff = (
        timed.groupBy("topic")
        .agg(F.max("timestamp").alias("_newest"))
        .join(topics, "topic")
        .select("topic", (F.col("_newest") - F.make_dt_interval(secs=F.col("retention_ms") / 1000.0)).alias("_cutoff"))
    )
    old = timed.join(bounded_broadcast(cutoff, n_topics), "topic").where(F.col("timestamp") < F.col("_cutoff"))
    last_old = old.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("_new"))
    bounds = recs.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("old_earliest"))
    plan = bounds.join(last_old, PARTITION_KEY, "left").select(
        *PARTITION_KEY, "old_earliest", F.coalesce("_new", "old_earliest").alias("new_earliest")
    )
    removed = (
        recs.join(plan, PARTITION_KEY)
        .where(F.col("offset") < F.col("new_earliest"))
        .groupBy(*PARTITION_KEY)
        .agg(F.count("*").alias("_removed"))
    )
    return plan.join(removed, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        "old_earliest",
        "new_earliest",
        F.coalesce("_removed", F.lit(0).cast("long")).alias("records_removed"),
    )


def retention_trim(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each delete topic's time retention and write the trimmed log.

    Returns, per partition of those topics, the old and new first offset and
    how many records go. The trimmed log (all landed rows at or after the new
    start; other topics unchanged) is written partitioned by topic and
    partition.
    """
    t = LogTables(spark, base_dir)
    plan = cut_lineage(retention_plan(t))
    out = out_dir or Workspace(spark, "retention")("log")
    kept = t.log.join(plan.select(*PARTITION_KEY, "new_earliest"), PARTITION_KEY, "left").where(
        F.col("new_earliest").isNull() | (F.col("offset") >= F.col("new_earliest"))
    )
    by_log_partition(kept.select(*LOG_SCHEMA.fieldNames())).write.mode("overwrite").partitionBy(*PARTITION_KEY).parquet(out)
    return plan


QUARANTINE_REASONS = ("missing_address", "negative_offset", "undeclared_partition", "conflicting_versions")


def land_raw_log(spark: SparkSession, base_dir: str, out_dir: str | None = None, log_path: str | None = None) -> DataFrame:
    """Validate landed log files, quarantine bad rows, and write a clean log table.

    Bad rows: a missing topic, partition or offset, a negative offset, an
    undeclared partition, or an address whose rows are not all identical (all
    its rows are bad). Every other address gives one clean row, with the 'no
    time set' mark turned into NULL. The clean table is written partitioned by
    topic and partition and the quarantine (rows plus ``reason``) beside it;
    both are overwritten, so a rerun over the same files gives the same tables.
    """
    t = LogTables(spark, base_dir)
    out = out_dir or Workspace(spark, "landing").root
    raw = spark.read.schema(LOG_SCHEMA).parquet(log_path or t.path("log_records"))
    declared = pos.declared_partitions(t.partitions).withColumn("_declared", F.lit(True))
    n_declared = t.partitions.count()
    complete = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    # Rows without a full address belong to no group; a number of their own stops a mass of them from landing in one task.
    alone = F.when(~complete, F.monotonically_increasing_id())
    content = [c for c in LOG_SCHEMA.fieldNames() if c not in ADDRESS]
    rows = Window.partitionBy(*ADDRESS, "_alone").orderBy(*content)
    # All rows of an address are identical exactly if each is both a first and a last one in the order of their content.
    identical = (F.rank().over(rows) == 1) & (F.cume_dist().over(rows) == 1)
    flagged = (
        raw.withColumn("_alone", alone)
        .select(*LOG_SCHEMA.fieldNames(), identical.alias("_identical"), F.row_number().over(rows).alias("_copy"))
        .join(bounded_broadcast(declared, n_declared), PARTITION_KEY, "left")
        .withColumn(
            "reason",
            F.when(~complete, F.lit("missing_address"))
            .when(F.col("offset") < 0, F.lit("negative_offset"))
            .when(F.col("_declared").isNull(), F.lit("undeclared_partition"))
            .when(~F.col("_identical"), F.lit("conflicting_versions")),
        )
        .drop("_identical", "_declared")
    )
    # Used by both writes; kept for their duration (recomputed if an executor is lost).
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flagged.where(F.col("reason").isNotNull()).drop("_copy").write.mode("overwrite").parquet(f"{out}/quarantine")
        clean = (
            flagged.where(F.col("reason").isNull() & (F.col("_copy") == 1))
            .drop("reason", "_copy")
            .withColumn("timestamp", F.when(no_time_set("timestamp"), F.lit(None)).otherwise(F.col("timestamp")))
        )
        by_log_partition(clean.select(*LOG_SCHEMA.fieldNames())).write.mode("overwrite").partitionBy(*PARTITION_KEY).parquet(f"{out}/clean")
    finally:
        flagged.unpersist()
    return read_or_empty(spark, f"{out}/clean", LOG_SCHEMA).select(*LOG_SCHEMA.fieldNames())


def compact_commit_log(spark: SparkSession, base_dir: str, commits_dir: str | None = None) -> DataFrame:
    """Leave each group's current position and last commit number in the live commit log; archive the rest.

    Returns the live log afterwards. ``commits_dir`` names the log to compact;
    without it a copy of the folder's commits is. Groups may go on committing
    and reading meanwhile. See ``CommitLog.compact``.
    """
    t = LogTables(spark, base_dir)
    log = CommitLog(spark, commits_dir) if commits_dir else seeded_commit_log(t, Workspace(spark, "compact-commits"))
    log.compact()
    return log.read()


# SQL statements of the jobs' results over the tables they read.
_RECORDS_CTE = """rec AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                     ORDER BY "timestamp" DESC, value DESC NULLS LAST, key DESC NULLS LAST,
                                              timestamp_type DESC NULLS LAST, headers DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1),
cur AS (
    SELECT group_id, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
    FROM commits WHERE next_offset >= 0 GROUP BY ALL),
top AS (SELECT group_id, topic, "partition", max(commit_seq) AS top FROM commits GROUP BY ALL),
ext AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest FROM log_records GROUP BY ALL),
gp AS (SELECT DISTINCT g.group_id, g.topic, p."partition" FROM consumer_groups g JOIN topic_partitions p USING (topic))"""

COMMIT_BATCH_OFFSETS_SQL = f"""WITH {_RECORDS_CTE},
rng AS (SELECT gp.*, coalesce(c.next_offset, e.earliest, 0) AS f,
               greatest(coalesce(c.next_offset, e.earliest, 0), coalesce(e.latest, 0)) AS u
        FROM gp LEFT JOIN cur c USING (group_id, topic, "partition") LEFT JOIN ext e USING (topic, "partition"))
SELECT rng.group_id, rng.topic, rng."partition", rng.u AS next_offset, coalesce(top.top, 0) + 1 AS commit_seq
FROM rng LEFT JOIN top USING (group_id, topic, "partition")
WHERE EXISTS (SELECT 1 FROM rec WHERE rec.topic = rng.topic AND rec."partition" = rng."partition"
              AND rec."offset" >= rng.f AND rec."offset" < rng.u)"""

RESET_GROUP_TO_TIME_SQL = f"""WITH {_RECORDS_CTE},
hit AS (SELECT topic, "partition", min("offset") AS o FROM log_records WHERE "timestamp" >= TIMESTAMP '{DEFAULT_TIME}' GROUP BY ALL)
SELECT gp.group_id, gp.topic, gp."partition", coalesce(hit.o, ext.latest, 0) AS next_offset,
       coalesce(top.top, 0) + 1 AS commit_seq
FROM gp LEFT JOIN hit USING (topic, "partition") LEFT JOIN ext USING (topic, "partition")
LEFT JOIN top USING (group_id, topic, "partition")
WHERE gp.group_id = 'billing-loader'"""

RETENTION_TRIM_SQL = """WITH d AS (SELECT t.topic, t.retention_ms FROM topics t WHERE cleanup_policy = 'delete' AND retention_ms >= 0),
r AS (SELECT topic, "partition", "offset", max("timestamp") AS ts FROM log_records JOIN d USING (topic) GROUP BY ALL),
c AS (SELECT topic, max(ts) - to_milliseconds(any_value(d.retention_ms)) AS cutoff
      FROM r JOIN d USING (topic) WHERE ts <> TIMESTAMP '1969-12-31 23:59:59.999' GROUP BY topic),
p AS (SELECT r.topic, r."partition", min(r."offset") AS old_earliest,
             coalesce(max(r."offset") FILTER (WHERE r.ts < c.cutoff AND r.ts <> TIMESTAMP '1969-12-31 23:59:59.999') + 1,
                      min(r."offset")) AS new_earliest
      FROM r LEFT JOIN c USING (topic) GROUP BY ALL)
SELECT p.topic, p."partition", p.old_earliest, p.new_earliest,
       (SELECT count(*) FROM r WHERE r.topic = p.topic AND r."partition" = p."partition" AND r."offset" < p.new_earliest) AS records_removed
FROM p"""

RATE_LIMITED_BACKFILL_SQL = f"""WITH {_RECORDS_CTE},
g AS (SELECT DISTINCT group_id, topic, auto_offset_reset, max_records_per_batch AS m FROM consumer_groups
      WHERE max_records_per_batch IS NOT NULL),
s AS (SELECT gp.group_id, gp.topic, gp."partition", g.m,
             CASE WHEN c.next_offset IS NULL THEN
                       CASE WHEN g.auto_offset_reset = 'latest' THEN coalesce(e.latest, 0) ELSE coalesce(e.earliest, 0) END
                  ELSE least(greatest(c.next_offset, coalesce(e.earliest, 0)), coalesce(e.latest, 0)) END AS start
      FROM gp JOIN g USING (group_id, topic) LEFT JOIN cur c USING (group_id, topic, "partition")
      LEFT JOIN ext e USING (topic, "partition")),
k AS (SELECT s.group_id, s.topic, s."partition", s.start, rec."offset",
             (row_number() OVER (PARTITION BY s.group_id, s.topic, s."partition" ORDER BY rec."offset") - 1) // s.m AS batch_no
      FROM s JOIN rec ON rec.topic = s.topic AND rec."partition" = s."partition" AND rec."offset" >= s.start),
b AS (SELECT group_id, topic, "partition", batch_no, any_value(start) AS start, max("offset") + 1 AS until_offset,
             count(*) AS n_records FROM k GROUP BY ALL)
SELECT group_id, topic, "partition", batch_no,
       coalesce(lag(until_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY batch_no), start) AS from_offset,
       until_offset, n_records
FROM b"""

# Rows of the record consumer, with the value bytes the checking side renders.
PARTITION_RECORD_CONSUMER_BYTES_SQL = f"""WITH {_RECORDS_CTE},
s AS (SELECT gp.topic, gp."partition",
             least(greatest(coalesce(c.next_offset, 0), coalesce(e.earliest, 0)), coalesce(e.latest, 0)) AS start
      FROM gp LEFT JOIN cur c USING (group_id, topic, "partition") LEFT JOIN ext e USING (topic, "partition")
      WHERE gp.group_id = 'capacity-report'),
r AS (SELECT rec.topic, rec."partition", rec."offset", rec.value FROM rec JOIN s USING (topic, "partition") WHERE rec."offset" >= s.start),
st AS (SELECT topic, "partition", min("offset") AS stop FROM r WHERE value = 'STOP'::BLOB GROUP BY ALL)
SELECT r.topic, r."partition", r."offset",
       row_number() OVER (PARTITION BY r.topic, r."partition" ORDER BY r."offset") AS seq, r.value
FROM r LEFT JOIN st USING (topic, "partition") WHERE st.stop IS NULL OR r."offset" <= st.stop"""

LAND_RAW_LOG_SQL = """WITH d AS (SELECT DISTINCT * FROM log_records),
v AS (SELECT topic, "partition", "offset", count(*) AS n FROM d GROUP BY ALL),
ok AS (SELECT d.* FROM d JOIN v USING (topic, "partition", "offset")
       JOIN (SELECT DISTINCT topic, "partition" FROM topic_partitions) tp USING (topic, "partition")
       WHERE v.n = 1 AND d."offset" >= 0)
SELECT topic, "partition", "offset", key, value,
       CASE WHEN "timestamp" = TIMESTAMP '1969-12-31 23:59:59.999' THEN NULL ELSE "timestamp" END AS "timestamp",
       timestamp_type, headers
FROM ok"""

COMPACT_COMMIT_LOG_SQL = """WITH last AS (
    SELECT group_id, topic, "partition", max(commit_seq) AS top, max(commit_seq) FILTER (next_offset >= 0) AS usable
    FROM commits GROUP BY ALL)
SELECT DISTINCT c.* FROM commits c JOIN last USING (group_id, topic, "partition")
WHERE c.commit_seq = last.top OR c.commit_seq = last.usable"""
