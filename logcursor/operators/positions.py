"""Group progress: current commits, log bounds, start policies and batch ranges.

All functions map DataFrames to DataFrames. The log is only ever aggregated
per log partition (partial aggregation keeps the shuffle tiny) or joined to a
small lookup table whose size is bounded by metadata; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.records import distinct_offsets
from logcursor.schema import GROUP_PARTITION, PARTITION_KEY


def valid_commits(commits: DataFrame) -> DataFrame:
    """Commits carrying a position: ``next_offset = -1`` means none."""
    return commits.where(F.col("next_offset") >= 0)


def current_commits(commits: DataFrame) -> DataFrame:
    """Each group's current position per partition.

    The commit with the highest ``commit_seq`` wins, even when an older one has
    a larger offset (rewinds are kept: last write wins). Rows with equal keys
    and ``commit_seq`` are copies, so repeats do not matter. Columns:
    ``group_id, topic, partition, next_offset, commit_seq, committed_at``.
    """
    return valid_commits(commits).groupBy(*GROUP_PARTITION).agg(
        F.max_by("next_offset", "commit_seq").alias("next_offset"),
        F.max("commit_seq").alias("commit_seq"),
        F.max_by("committed_at", "commit_seq").alias("committed_at"),
    )


def group_partitions(groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Every declared partition of every topic a group subscribes to."""
    subs = groups.select("group_id", "topic").dropDuplicates()
    declared = partitions.select(*PARTITION_KEY).dropDuplicates()
    return subs.join(declared, "topic").select(*GROUP_PARTITION)


def declared_partitions(partitions: DataFrame) -> DataFrame:
    return partitions.select(*PARTITION_KEY).dropDuplicates()


def log_extent(log: DataFrame) -> DataFrame:
    """Earliest offset and latest (one past the last) per partition with records.

    Repeats do not change a minimum or maximum, so this needs no de-duplication
    and aggregates map-side before its (tiny) shuffle.
    """
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest")
    )


def declared_extent(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """``log_extent`` for every declared partition; 0 and 0 without records."""
    return (
        declared_partitions(partitions)
        .join(log_extent(log), PARTITION_KEY, "left")
        .select(
            *PARTITION_KEY,
            F.coalesce("earliest", F.lit(0).cast("long")).alias("earliest"),
            F.coalesce("latest", F.lit(0).cast("long")).alias("latest"),
        )
    )


def log_bounds(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Earliest, latest and record count of every partition declared or with records.

    ``n_records`` counts distinct offsets; a declared partition without records
    gives 0, 0, 0.
    """
    stats = distinct_offsets(log).groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("latest"),
        F.count("*").alias("n_records"),
    )
    zero = F.lit(0).cast("long")
    return declared_partitions(partitions).join(stats, PARTITION_KEY, "full").select(
        *PARTITION_KEY,
        F.coalesce("earliest", zero).alias("earliest"),
        F.coalesce("latest", zero).alias("latest"),
        F.coalesce("n_records", zero).alias("n_records"),
    )


def committed_offsets(commits: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Current position of every group on every declared partition of its topics.

    ``next_offset`` and ``commit_seq`` are NULL where the group has no commit;
    commits of undeclared partitions or unsubscribed groups are not reported.
    """
    cur = current_commits(commits).select(*GROUP_PARTITION, "next_offset", "commit_seq")
    return group_partitions(groups, partitions).join(cur, GROUP_PARTITION, "left")


def positions_with_extent(log: DataFrame, commits: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per group and declared partition: ``position`` (current commit or NULL),
    ``earliest`` and ``latest`` (0 and 0 without records)."""
    return (
        committed_offsets(commits, groups, partitions)
        .withColumnRenamed("next_offset", "position")
        .join(declared_extent(log, partitions), PARTITION_KEY, "left")
    )


def batch_ranges(log: DataFrame, commits: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Each group's next batch as a half-open range per declared partition.

    ``from_offset`` is the current commit, or the earliest offset without one
    (0 without records). ``until_offset`` is the larger of ``from_offset`` and
    latest, so the range is empty when the group is at or past the end. The
    start is the position, not the smallest offset read, so consecutive ranges
    meet without gap or overlap across missing offsets.
    """
    p = positions_with_extent(log, commits, groups, partitions)
    start = F.coalesce("position", "earliest")
    return p.select(
        *GROUP_PARTITION,
        start.alias("from_offset"),
        F.greatest(start, F.col("latest")).alias("until_offset"),
    )


def count_records_in_ranges(
    log: DataFrame, ranges: DataFrame, row_bound: int, lo: str = "from_offset", hi: str | None = "until_offset"
) -> DataFrame:
    """Add ``n_records``: distinct log addresses with ``lo <= offset < hi``.

    ``ranges`` is keyed by group and partition; ``row_bound`` is a proven upper
    bound on its rows (e.g. the number of subscribed declared partitions).
    Offsets below every range of their partition (the part all groups have
    read) are dropped before the de-duplicating shuffle, so only the unread
    tail moves; the surviving offsets meet the broadcast ranges and are
    counted with a map-side partial aggregate.
    """
    keyed = ranges.select(
        *GROUP_PARTITION, F.col(lo).alias("_lo"), (F.col(hi) if hi else F.lit(None).cast("long")).alias("_hi")
    )
    floor = keyed.groupBy(*PARTITION_KEY).agg(F.min("_lo").alias("_floor"))
    tail = (
        log.select("topic", "partition", "offset")
        .join(bounded_broadcast(floor, row_bound), PARTITION_KEY)
        .where(F.col("offset") >= F.col("_floor"))
        .select("topic", "partition", "offset")
        .distinct()
    )
    cond = F.col("offset") >= F.col("_lo")
    if hi is not None:
        cond = cond & (F.col("offset") < F.col("_hi"))
    counts = (
        tail.join(bounded_broadcast(keyed, row_bound), PARTITION_KEY)
        .where(cond)
        .groupBy(*GROUP_PARTITION)
        .agg(F.count("*").alias("n_records"))
    )
    return ranges.join(counts, GROUP_PARTITION, "left").withColumn(
        "n_records", F.coalesce("n_records", F.lit(0).cast("long"))
    )


def any_of(terms: list[Column]) -> Column:
    """All ``terms`` joined by OR, halved each time, so that many make no deep expression."""
    while len(terms) > 1:
        terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) & ~1 :]
    return terms[0]


def offset_floor_predicate(ranges: DataFrame, lo: str = "from_offset") -> Column:
    """A literal predicate ``topic = t AND offset >= m_t`` (OR over topics) from small ``ranges``.

    ``m_t`` is the smallest ``lo`` of topic ``t``. Joined filters do not reach
    the Parquet reader; this literal one does, so row groups wholly below every
    range are skipped. Only valid where rows of topics absent from ``ranges``
    would be dropped anyway (an inner join to the ranges). ``ranges`` is
    collected: pass a materialised, metadata-sized frame.
    """
    floors = ranges.groupBy("topic").agg(F.min(lo).alias("_m")).collect()
    terms = [
        (F.col("topic") == r.topic) & (F.col("offset") >= int(r["_m"])) if r["_m"] is not None else F.col("topic") == r.topic
        for r in floors
    ]
    return any_of(terms or [F.lit(False)])


def unread_predicate(start: DataFrame) -> Column:
    """A literal predicate that holds for all records at or after ``start`` (group, partition, ``start_offset``).

    Per topic it bounds the offset from below, which lets the Parquet reader skip
    what every group has read. A partition without a start is read from its
    beginning, so a topic gets a bound only if each of its groups has a start on
    all partitions from 0 on, and only up to the lowest of their last ones.
    ``start`` is collected per group and topic: metadata-sized.
    """
    starts = start.groupBy("group_id", "topic").agg(
        F.min("start_offset").alias("low"), F.max("partition").alias("last"), F.count_distinct("partition").alias("n"), F.min("partition").alias("first"),
        F.max(F.col("start_offset").isNull()).alias("open"),
    )
    topics = starts.groupBy("topic").agg(
        F.min("low").alias("low"), F.min("last").alias("last"), F.bool_and(F.coalesce((F.col("n") == F.col("last") + 1) & (F.col("first") == 0) & ~F.col("open"), F.lit(False))).alias("whole")
    )
    bounded = [r for r in topics.collect() if r.whole]
    terms = [(F.col("topic") == r.topic) & ((F.col("offset") >= int(r.low)) | (F.col("partition") > int(r["last"]))) for r in bounded]
    return any_of([*terms, ~F.col("topic").isin([r.topic for r in bounded])])


def offset_for_time(log: DataFrame, partitions: DataFrame, at: str) -> DataFrame:
    """Per partition, the first offset whose record time is at or after ``at``.

    The smallest such offset wins, not the earliest timestamp, so late records
    after it do not matter; without one, latest (0 without records). One
    aggregate over the raw log: a rewritten address counts if any row
    qualifies.
    """
    t = F.lit(at).cast("timestamp_ntz")
    stats = log.groupBy(*PARTITION_KEY).agg(
        F.min(F.when(F.col("timestamp") >= t, F.col("offset"))).alias("_hit"),
        (F.max("offset") + 1).alias("_latest"),
    )
    return declared_partitions(partitions).join(stats, PARTITION_KEY, "full").select(
        *PARTITION_KEY,
        F.coalesce("_hit", "_latest", F.lit(0).cast("long")).alias("offset"),
    )


def start_all_or_latest(log: DataFrame, commits: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Resume every partition of a topic from its commit if all have one; else all at latest.

    ``from_commits`` tells which rule applied to the group's topic.
    """
    p = positions_with_extent(log, commits, groups, partitions)
    per_topic = p.groupBy("group_id", "topic").agg(
        F.bool_and(F.col("position").isNotNull()).alias("from_commits")
    )
    return p.join(per_topic, ["group_id", "topic"]).select(
        *GROUP_PARTITION,
        F.when(F.col("from_commits"), F.col("position")).otherwise(F.col("latest")).alias("start_offset"),
        "from_commits",
    )


def start_committed_or_default(commits: DataFrame, groups: DataFrame, partitions: DataFrame, default: int = 0) -> DataFrame:
    """A commit overrides the caller's start offset, even a larger one; otherwise ``default``."""
    return committed_offsets(commits, groups, partitions).select(
        *GROUP_PARTITION,
        F.coalesce("next_offset", F.lit(default).cast("long")).alias("start_offset"),
    )


def clamp_to_earliest(log: DataFrame, commits: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Raise each start position to the earliest retained offset; no upper clamp."""
    p = positions_with_extent(log, commits, groups, partitions)
    return p.select(
        *GROUP_PARTITION,
        F.greatest(F.coalesce("position", "earliest"), F.col("earliest")).alias("start_offset"),
    )


def reset_out_of_range(log: DataFrame, commits: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """A position outside ``[earliest, latest]`` jumps to latest; each reset is flagged.

    Without a commit the start is NULL and nothing is reset.
    """
    p = positions_with_extent(log, commits, groups, partitions)
    inside = F.col("position").between(F.col("earliest"), F.col("latest"))
    reset = F.col("position").isNotNull() & ~inside
    return p.select(
        *GROUP_PARTITION,
        F.when(reset, F.col("latest")).otherwise(F.col("position")).alias("start_offset"),
        reset.alias("was_reset"),
    )


def resolved_start(position: Column, earliest: Column, latest: Column, default: Column | None = None) -> Column:
    """Start used by runners: the position (or ``default``, else earliest),
    raised to earliest, then lowered to latest when beyond it."""
    base = F.coalesce(position, default, earliest) if default is not None else F.coalesce(position, earliest)
    return F.least(F.greatest(base, earliest), latest)
