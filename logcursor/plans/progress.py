"""Group progress jobs: where groups stand, what they have left, where they start.

Each job takes a Spark session and a table folder (one ``<name>.parquet`` per
table) and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcursor.functions import no_time_set, seconds_between
from logcursor.operators import positions as pos
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.records import record_times
from logcursor.schema import GROUP_PARTITION, PARTITION_KEY
from logcursor.sources import LogTables

DEFAULT_TIME = "2026-03-09 00:00:00"

# Shared SQL building blocks (common table expressions).
CURRENT_COMMITS_CTE = """cur AS (
    SELECT group_id, topic, "partition",
           arg_max(next_offset, commit_seq) AS next_offset,
           max(commit_seq) AS commit_seq,
           arg_max(committed_at, commit_seq) AS committed_at
    FROM commits WHERE next_offset >= 0
    GROUP BY group_id, topic, "partition")"""
GROUP_PARTITIONS_CTE = """gp AS (
    SELECT DISTINCT g.group_id, g.topic, p."partition"
    FROM consumer_groups g JOIN topic_partitions p ON g.topic = p.topic)"""
EXTENT_CTE = """ext AS (
    SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest
    FROM log_records GROUP BY topic, "partition")"""
OFFSETS_CTE = """offs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)"""
RANGES_CTE = """rng AS (
    SELECT gp.group_id, gp.topic, gp."partition",
           coalesce(cur.next_offset, ext.earliest, 0) AS from_offset,
           greatest(coalesce(cur.next_offset, ext.earliest, 0), coalesce(ext.latest, 0)) AS until_offset
    FROM gp
    LEFT JOIN cur ON cur.group_id = gp.group_id AND cur.topic = gp.topic AND cur."partition" = gp."partition"
    LEFT JOIN ext ON ext.topic = gp.topic AND ext."partition" = gp."partition")"""
RANGE_COUNTS_CTE = """rc AS (
    SELECT rng.*, coalesce((
        SELECT count(*) FROM offs o
        WHERE o.topic = rng.topic AND o."partition" = rng."partition"
          AND o."offset" >= rng.from_offset AND o."offset" < rng.until_offset), 0) AS n_records
    FROM rng)"""
BATCH_CTES = ",\n".join(
    [CURRENT_COMMITS_CTE, GROUP_PARTITIONS_CTE, EXTENT_CTE, OFFSETS_CTE, RANGES_CTE, RANGE_COUNTS_CTE]
)


def _group_partition_bound(t: LogTables) -> int:
    """Proven upper bound on rows keyed by group and declared partition."""
    return pos.group_partitions(t.groups, t.partitions).count()


def _ranges_with_counts(t: LogTables) -> DataFrame:
    ranges = pos.batch_ranges(t.log, t.commits, t.groups, t.partitions)
    return pos.count_records_in_ranges(t.log, ranges, _group_partition_bound(t))


def unread_slice_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every group and declared partition: the unread offset range and its record count.

    The start is the group's current commit (or the earliest offset), the end
    one past the last record; a commit below the earliest offset is kept, so the
    width can exceed the count, as gaps also make it do.
    """
    return _ranges_with_counts(LogTables(spark, base_dir)).select(
        *GROUP_PARTITION, "from_offset", "until_offset", "n_records"
    )


UNREAD_SLICE_REPORT_SQL = f"""WITH {BATCH_CTES}
SELECT group_id, topic, "partition", from_offset, until_offset, n_records FROM rc"""


def committed_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group's current committed position on every declared partition, NULL where none."""
    t = LogTables(spark, base_dir)
    return pos.committed_offsets(t.commits, t.groups, t.partitions)


COMMITTED_OFFSETS_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}
SELECT gp.group_id, gp.topic, gp."partition", cur.next_offset, cur.commit_seq
FROM gp LEFT JOIN cur USING (group_id, topic, "partition")"""


def log_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest offset, latest offset (one past the last) and record count per partition."""
    t = LogTables(spark, base_dir)
    return pos.log_bounds(t.log, t.partitions)


LOG_BOUNDS_SQL = f"""WITH {OFFSETS_CTE},
s AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest, count(*) AS n_records
      FROM offs GROUP BY topic, "partition"),
d AS (SELECT DISTINCT topic, "partition" FROM topic_partitions)
SELECT coalesce(d.topic, s.topic) AS topic, coalesce(d."partition", s."partition") AS "partition",
       coalesce(earliest, 0) AS earliest, coalesce(latest, 0) AS latest, coalesce(n_records, 0) AS n_records
FROM d FULL OUTER JOIN s ON d.topic = s.topic AND d."partition" = s."partition\""""


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group's next batch as a half-open range per declared partition, empty ones included."""
    t = LogTables(spark, base_dir)
    return pos.batch_ranges(t.log, t.commits, t.groups, t.partitions)


OFFSET_RANGES_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}, {EXTENT_CTE}, {RANGES_CTE}
SELECT group_id, topic, "partition", from_offset, until_offset FROM rng"""


def records_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of records in each group's next batch per declared partition; 0 means idle."""
    return _ranges_with_counts(LogTables(spark, base_dir)).select(*GROUP_PARTITION, "n_records")


RECORDS_READ_SQL = f"""WITH {BATCH_CTES}
SELECT group_id, topic, "partition", n_records FROM rc"""


def range_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width of each group's batch range; exceeds the record count across gaps."""
    t = LogTables(spark, base_dir)
    r = pos.batch_ranges(t.log, t.commits, t.groups, t.partitions)
    return r.select(*GROUP_PARTITION, (F.col("until_offset") - F.col("from_offset")).alias("width"))


RANGE_COUNT_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}, {EXTENT_CTE}, {RANGES_CTE}
SELECT group_id, topic, "partition", until_offset - from_offset AS width FROM rng"""


def distinct_range_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct (partition, batch end) tags of each group's batch: its non-empty partitions."""
    return (
        _ranges_with_counts(LogTables(spark, base_dir))
        .where(F.col("n_records") > 0)
        .select(*GROUP_PARTITION, "until_offset")
    )


DISTINCT_RANGE_TAGS_SQL = f"""WITH {BATCH_CTES}
SELECT group_id, topic, "partition", until_offset FROM rc WHERE n_records > 0"""


def offset_for_time(spark: SparkSession, base_dir: str, at: str = DEFAULT_TIME) -> DataFrame:
    """Per partition, the first offset at or after time ``at``, else latest."""
    t = LogTables(spark, base_dir)
    return pos.offset_for_time(t.log, t.partitions, at)


OFFSET_FOR_TIME_SQL = f"""WITH s AS (
    SELECT topic, "partition",
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMP '{DEFAULT_TIME}') AS hit,
           max("offset") + 1 AS latest
    FROM log_records GROUP BY topic, "partition"),
d AS (SELECT DISTINCT topic, "partition" FROM topic_partitions)
SELECT coalesce(d.topic, s.topic) AS topic, coalesce(d."partition", s."partition") AS "partition",
       coalesce(hit, latest, 0) AS "offset"
FROM d FULL OUTER JOIN s ON d.topic = s.topic AND d."partition" = s."partition\""""


def start_all_or_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume all of a topic's partitions from commits only if every one has a commit; else latest."""
    t = LogTables(spark, base_dir)
    return pos.start_all_or_latest(t.log, t.commits, t.groups, t.partitions)


START_ALL_OR_LATEST_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}, {EXTENT_CTE},
p AS (SELECT gp.*, cur.next_offset AS position, coalesce(ext.latest, 0) AS latest
      FROM gp LEFT JOIN cur USING (group_id, topic, "partition") LEFT JOIN ext USING (topic, "partition")),
a AS (SELECT group_id, topic, bool_and(position IS NOT NULL) AS from_commits FROM p GROUP BY group_id, topic)
SELECT p.group_id, p.topic, p."partition",
       CASE WHEN a.from_commits THEN p.position ELSE p.latest END AS start_offset, a.from_commits
FROM p JOIN a USING (group_id, topic)"""


def start_committed_or_default(spark: SparkSession, base_dir: str, default: int = 0) -> DataFrame:
    """A group's commit overrides the caller's start offset; otherwise the caller's offset."""
    t = LogTables(spark, base_dir)
    return pos.start_committed_or_default(t.commits, t.groups, t.partitions, default)


START_COMMITTED_OR_DEFAULT_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}
SELECT gp.group_id, gp.topic, gp."partition", coalesce(cur.next_offset, 0) AS start_offset
FROM gp LEFT JOIN cur USING (group_id, topic, "partition")"""


def clamp_to_earliest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise each group's start to the earliest retained offset; no upper clamp."""
    t = LogTables(spark, base_dir)
    return pos.clamp_to_earliest(t.log, t.commits, t.groups, t.partitions)


CLAMP_TO_EARLIEST_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}, {EXTENT_CTE}
SELECT gp.group_id, gp.topic, gp."partition",
       greatest(coalesce(cur.next_offset, ext.earliest, 0), coalesce(ext.earliest, 0)) AS start_offset
FROM gp LEFT JOIN cur USING (group_id, topic, "partition") LEFT JOIN ext USING (topic, "partition")"""


def reset_out_of_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions outside the partition's log jump to latest, and each reset is reported."""
    t = LogTables(spark, base_dir)
    return pos.reset_out_of_range(t.log, t.commits, t.groups, t.partitions)


RESET_OUT_OF_RANGE_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}, {EXTENT_CTE},
p AS (SELECT gp.*, cur.next_offset AS position, coalesce(ext.earliest, 0) AS earliest, coalesce(ext.latest, 0) AS latest
      FROM gp LEFT JOIN cur USING (group_id, topic, "partition") LEFT JOIN ext USING (topic, "partition"))
SELECT group_id, topic, "partition",
       CASE WHEN position IS NOT NULL AND NOT (position BETWEEN earliest AND latest) THEN latest ELSE position END AS start_offset,
       coalesce(position IS NOT NULL AND NOT (position BETWEEN earliest AND latest), false) AS was_reset
FROM p"""


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and declared partition: commit, log end, and lag in offsets and in records."""
    t = LogTables(spark, base_dir)
    p = pos.committed_offsets(t.commits, t.groups, t.partitions).join(
        pos.declared_extent(t.log, t.partitions), PARTITION_KEY, "left"
    )
    with_counts = pos.count_records_in_ranges(
        t.log, p.where(F.col("next_offset").isNotNull()), _group_partition_bound(t), lo="next_offset", hi=None
    ).select(*GROUP_PARTITION, "n_records")
    return p.join(with_counts, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION,
        F.col("next_offset").alias("committed_offset"),
        F.col("latest").alias("latest_offset"),
        (F.col("latest") - F.col("next_offset")).alias("offset_lag"),
        F.col("n_records").alias("record_lag"),
    )


CONSUMER_LAG_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}, {EXTENT_CTE}, {OFFSETS_CTE}
SELECT gp.group_id, gp.topic, gp."partition", cur.next_offset AS committed_offset,
       coalesce(ext.latest, 0) AS latest_offset,
       coalesce(ext.latest, 0) - cur.next_offset AS offset_lag,
       CASE WHEN cur.next_offset IS NULL THEN NULL ELSE (
           SELECT count(*) FROM offs o WHERE o.topic = gp.topic AND o."partition" = gp."partition"
             AND o."offset" >= cur.next_offset) END AS record_lag
FROM gp LEFT JOIN cur USING (group_id, topic, "partition") LEFT JOIN ext USING (topic, "partition")"""


def group_lag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and topic: total and worst offset lag, and partitions without a commit."""
    t = LogTables(spark, base_dir)
    p = pos.positions_with_extent(t.log, t.commits, t.groups, t.partitions).withColumn(
        "lag",
        F.when(
            F.col("position").isNotNull(),
            F.greatest(F.lit(0).cast("long"), F.col("latest") - F.col("position")),
        ),
    )
    worst = F.max_by("partition", F.struct(F.col("lag"), -F.col("partition")))
    agg = p.groupBy("group_id", "topic").agg(
        F.count("*").alias("n_partitions"),
        F.count_if(F.col("position").isNull()).alias("n_uncommitted"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        worst.alias("_worst"),
    )
    zero = F.lit(0).cast("long")
    return (
        t.groups.select("group_id", "topic")
        .dropDuplicates()
        .join(agg, ["group_id", "topic"], "left")
        .select(
            "group_id",
            "topic",
            F.coalesce("n_partitions", zero).alias("n_partitions"),
            F.coalesce("n_uncommitted", zero).alias("n_uncommitted"),
            F.coalesce("total_lag", zero).alias("total_lag"),
            "max_lag",
            F.when(F.col("max_lag").isNotNull(), F.col("_worst")).alias("worst_partition"),
        )
    )


GROUP_LAG_SUMMARY_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {GROUP_PARTITIONS_CTE}, {EXTENT_CTE},
p AS (SELECT gp.*, cur.next_offset AS position,
             CASE WHEN cur.next_offset IS NULL THEN NULL
                  ELSE greatest(0, coalesce(ext.latest, 0) - cur.next_offset) END AS lag
      FROM gp LEFT JOIN cur USING (group_id, topic, "partition") LEFT JOIN ext USING (topic, "partition")),
a AS (SELECT group_id, topic, count(*) AS n_partitions, count(*) FILTER (WHERE position IS NULL) AS n_uncommitted,
             coalesce(sum(lag), 0) AS total_lag, max(lag) AS max_lag FROM p GROUP BY group_id, topic),
w AS (SELECT p.group_id, p.topic, min(p."partition") AS worst_partition
      FROM p JOIN a ON p.group_id = a.group_id AND p.topic = a.topic AND p.lag = a.max_lag
      GROUP BY p.group_id, p.topic),
g AS (SELECT DISTINCT group_id, topic FROM consumer_groups)
SELECT g.group_id, g.topic, coalesce(a.n_partitions, 0) AS n_partitions, coalesce(a.n_uncommitted, 0) AS n_uncommitted,
       coalesce(a.total_lag, 0) AS total_lag, a.max_lag, w.worst_partition
FROM g LEFT JOIN a USING (group_id, topic) LEFT JOIN w USING (group_id, topic)"""


def invalid_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current commits pointing below the first retained offset or beyond the end of the log."""
    t = LogTables(spark, base_dir)
    cur = pos.current_commits(t.commits)
    c = cur.join(pos.log_extent(t.log), PARTITION_KEY, "left").select(
        *GROUP_PARTITION,
        "next_offset",
        F.coalesce("earliest", F.lit(0).cast("long")).alias("earliest"),
        F.coalesce("latest", F.lit(0).cast("long")).alias("latest"),
    )
    problem = (
        F.when(F.col("next_offset") < F.col("earliest"), F.lit("below_earliest"))
        .when(F.col("next_offset") > F.col("latest"), F.lit("beyond_latest"))
    )
    return c.withColumn("problem", problem).where(F.col("problem").isNotNull())


INVALID_COMMITS_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {EXTENT_CTE},
c AS (SELECT cur.group_id, cur.topic, cur."partition", cur.next_offset,
             coalesce(ext.earliest, 0) AS earliest, coalesce(ext.latest, 0) AS latest
      FROM cur LEFT JOIN ext USING (topic, "partition"))
SELECT *, CASE WHEN next_offset < earliest THEN 'below_earliest' ELSE 'beyond_latest' END AS problem
FROM c WHERE next_offset < earliest OR next_offset > latest"""


def time_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current commit: newest record time minus the time of the first unread record."""
    t = LogTables(spark, base_dir)
    recs = record_times(t.log).where(~no_time_set("timestamp"))
    cur = pos.current_commits(t.commits).select(*GROUP_PARTITION, "next_offset")
    lookup = bounded_broadcast(cur, cur.count())
    first_unread = (
        recs.join(lookup, PARTITION_KEY)
        .where(F.col("offset") >= F.col("next_offset"))
        .groupBy(*GROUP_PARTITION)
        .agg(F.min_by("timestamp", "offset").alias("first_unread"))
    )
    newest = recs.groupBy(*PARTITION_KEY).agg(F.max("timestamp").alias("newest"))
    out = cur.join(first_unread, GROUP_PARTITION, "left").join(newest, PARTITION_KEY, "left")
    lag = (
        F.when(F.col("newest").isNull(), F.lit(None).cast("double"))
        .when(F.col("first_unread").isNull(), F.lit(0.0))
        .otherwise(seconds_between("newest", "first_unread"))
    )
    return out.select(*GROUP_PARTITION, "first_unread", "newest", lag.alias("lag_seconds"))


LATEST_VERSIONS_CTE = """rec AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                     ORDER BY "timestamp" DESC, value DESC NULLS LAST, key DESC NULLS LAST,
                                              timestamp_type DESC NULLS LAST, headers DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1)"""
NO_TIME_SET_SQL = "TIMESTAMP '1969-12-31 23:59:59.999'"

TIME_LAG_SQL = f"""WITH {CURRENT_COMMITS_CTE}, {LATEST_VERSIONS_CTE},
r AS (SELECT topic, "partition", "offset", "timestamp" FROM rec WHERE "timestamp" <> {NO_TIME_SET_SQL}),
f AS (SELECT cur.group_id, cur.topic, cur."partition", arg_min(r."timestamp", r."offset") AS first_unread
      FROM cur JOIN r ON r.topic = cur.topic AND r."partition" = cur."partition" AND r."offset" >= cur.next_offset
      GROUP BY ALL),
n AS (SELECT topic, "partition", max("timestamp") AS newest FROM r GROUP BY ALL)
SELECT cur.group_id, cur.topic, cur."partition", f.first_unread, n.newest,
       CASE WHEN n.newest IS NULL THEN NULL WHEN f.first_unread IS NULL THEN 0.0
            ELSE (epoch_us(n.newest) - epoch_us(f.first_unread)) / 1e6 END AS lag_seconds
FROM cur LEFT JOIN f USING (group_id, topic, "partition") LEFT JOIN n USING (topic, "partition")"""


def stalled_partitions(spark: SparkSession, base_dir: str, hours: float = 24.0) -> DataFrame:
    """Partitions where a group's position has not moved for ``hours`` while records remain unread."""
    t = LogTables(spark, base_dir)
    valid = pos.valid_commits(t.commits).dropDuplicates()
    cur = valid.groupBy(*GROUP_PARTITION).agg(F.max_by("next_offset", "commit_seq").alias("cur_offset"))
    moved = (
        valid.join(cur, GROUP_PARTITION)
        .groupBy(*GROUP_PARTITION)
        .agg(F.max(F.when(F.col("next_offset") != F.col("cur_offset"), F.col("commit_seq"))).alias("_last_move"))
    )
    since = (
        valid.join(moved, GROUP_PARTITION)
        .where(F.col("_last_move").isNull() | (F.col("commit_seq") > F.col("_last_move")))
        .groupBy(*GROUP_PARTITION)
        .agg(
            F.min_by("committed_at", "commit_seq").alias("stalled_since"),
            F.max_by("next_offset", "commit_seq").alias("next_offset"),
        )
    )
    t_end = t.commits.agg(F.max("committed_at")).scalar()
    horizon = t_end - F.make_dt_interval(secs=F.lit(float(hours) * 3600.0))
    out = since.join(pos.log_extent(t.log), PARTITION_KEY, "left").withColumn(
        "latest", F.coalesce("latest", F.lit(0).cast("long"))
    )
    return out.where(
        (F.col("stalled_since") <= horizon) & (F.col("latest") > F.col("next_offset"))
    ).select(
        *GROUP_PARTITION,
        "next_offset",
        "stalled_since",
        (F.col("latest") - F.col("next_offset")).alias("offset_lag"),
    )


STALLED_PARTITIONS_SQL = f"""WITH v AS (SELECT DISTINCT * FROM commits WHERE next_offset >= 0),
cur AS (SELECT group_id, topic, "partition", arg_max(next_offset, commit_seq) AS cur_offset FROM v GROUP BY ALL),
mv AS (SELECT v.group_id, v.topic, v."partition", max(v.commit_seq) FILTER (WHERE v.next_offset <> cur.cur_offset) AS last_move
       FROM v JOIN cur USING (group_id, topic, "partition") GROUP BY ALL),
s AS (SELECT v.group_id, v.topic, v."partition", arg_min(v.committed_at, v.commit_seq) AS stalled_since,
             arg_max(v.next_offset, v.commit_seq) AS next_offset
      FROM v JOIN mv USING (group_id, topic, "partition")
      WHERE mv.last_move IS NULL OR v.commit_seq > mv.last_move GROUP BY ALL),
{EXTENT_CTE}
SELECT s.group_id, s.topic, s."partition", s.next_offset, s.stalled_since,
       coalesce(ext.latest, 0) - s.next_offset AS offset_lag
FROM s LEFT JOIN ext USING (topic, "partition")
WHERE s.stalled_since <= (SELECT max(committed_at) FROM commits) - INTERVAL 24 HOUR
  AND coalesce(ext.latest, 0) > s.next_offset"""


def position_as_of(spark: SparkSession, base_dir: str, at: str = DEFAULT_TIME) -> DataFrame:
    """Where each group stood on each partition at time ``at``, from the commit history."""
    t = LogTables(spark, base_dir)
    before = t.commits.where(F.col("committed_at") <= F.lit(at).cast("timestamp_ntz"))
    return pos.current_commits(before)


POSITION_AS_OF_SQL = f"""SELECT group_id, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset,
       max(commit_seq) AS commit_seq, arg_max(committed_at, commit_seq) AS committed_at
FROM commits WHERE next_offset >= 0 AND committed_at <= TIMESTAMP '{DEFAULT_TIME}'
GROUP BY group_id, topic, "partition\""""


def partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unevenly each topic's records spread over its partitions."""
    t = LogTables(spark, base_dir)
    b = pos.log_bounds(t.log, t.partitions).select(*PARTITION_KEY, "n_records")
    per_topic = b.groupBy("topic").agg(F.sum("n_records").alias("_total"), F.count("*").alias("_parts"))
    share = F.when(F.col("_total") > 0, F.col("n_records") / F.col("_total"))
    ratio = F.when(F.col("_total") > 0, F.col("n_records") / (F.col("_total") / F.col("_parts")))
    return b.join(per_topic, "topic").select(
        *PARTITION_KEY, "n_records", share.alias("share"), ratio.alias("ratio_to_mean")
    )


PARTITION_SKEW_SQL = f"""WITH {OFFSETS_CTE},
s AS (SELECT topic, "partition", count(*) AS n FROM offs GROUP BY ALL),
d AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
b AS (SELECT coalesce(d.topic, s.topic) AS topic, coalesce(d."partition", s."partition") AS "partition",
             coalesce(s.n, 0) AS n_records
      FROM d FULL OUTER JOIN s ON d.topic = s.topic AND d."partition" = s."partition"),
t AS (SELECT topic, sum(n_records) AS total, count(*) AS parts FROM b GROUP BY topic)
SELECT b.topic, b."partition", b.n_records,
       CASE WHEN total > 0 THEN b.n_records / total END AS share,
       CASE WHEN total > 0 THEN b.n_records / (total / parts) END AS ratio_to_mean
FROM b JOIN t USING (topic)"""
