"""What a crash would have cost a group at each of its commits.

Counting, for every commit, the records at or after its position that had been
received by its time is a count of pairs ordered by two things at once. Instead
of joining commits to deliveries, offsets are written in base 16. One offset is
greater than another exactly if, at the first digit in which they differ, its
digit is: so for each digit place the records and commits that share all higher
digits are put in order of time, and running counts per digit give the rest.
All that matters of a record's time is which commits came before it. Records
received between the same two commits are therefore counted together before
they are copied, once per digit place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.positions import valid_commits
from logcursor.operators.records import distinct_offsets
from logcursor.operators.sequence import with_prefix
from logcursor.schema import ADDRESS, GROUP_PARTITION, PARTITION_KEY
from logcursor.sources import LogTables
from logcursor.workspace import cut_lineage

DIGIT_BITS = 4
#: Running counts are taken per stretch of this many microseconds, then carried on.
TIME_BLOCK = 3_600_000_000


def micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def count_at_or_after(points: DataFrame, asked: DataFrame, keys: list[str], digits: int) -> DataFrame:
    """``asked`` with ``n_after``, the points with ``x >= asked.x`` and ``t <= asked.t``, and ``n_by``, those with ``t <= asked.t``.

    Both have ``keys``, ``x`` and ``t``, whole numbers from 0; ``x`` has at most
    ``digits`` digits. ``id`` tells the rows of ``asked`` with the same keys apart.
    """
    both = points.select(*keys, "x", "t", F.lit(None).cast("long").alias("id")).unionByName(asked.select(*keys, "x", "t", "id"))
    is_asked = F.col("id").isNotNull().cast("long")
    # At one time, what is asked comes after the points.
    timed = both.withColumn("at", F.col("t") * 2 + is_asked)
    turns = with_prefix(timed, keys, "at", [("turn", "sum", is_asked, False)], block_size=2 * TIME_BLOCK)
    numbers = range(1 << DIGIT_BITS)
    last = F.expr(f"x & {numbers[-1]}")
    # Points between the same two rows of ``asked`` differ only in their offsets; where only the last digit differs, they share a row.
    merged = turns.groupBy(
        *keys,
        (F.col("turn") * 2 + is_asked).alias("at"),
        "id",
        F.expr(f"x >> {DIGIT_BITS}").alias("rest"),
        F.when(F.col("id").isNotNull(), last).alias("last"),
    ).agg(F.count_if(F.col("id").isNull()).alias("points"), *[F.count_if(F.col("id").isNull() & (last == d)).alias(f"points{d}") for d in numbers])
    places = merged.withColumn("place", F.explode(F.array(*[F.lit(i) for i in range(digits)])))
    at_last = F.col("place") == 0
    digit = F.expr(f"(rest >> ({DIGIT_BITS} * (place - 1))) & {numbers[-1]}")
    rows = places.select(
        *keys,
        "place",
        F.expr(f"rest >> ({DIGIT_BITS} * place)").alias("higher"),
        F.when(at_last, F.col("last")).otherwise(digit).alias("digit"),
        "at",
        "id",
        *[F.when(at_last, F.col(f"points{d}")).when(digit == d, F.col("points")).otherwise(0).alias(f"points{d}") for d in numbers],
    )
    specs = [(f"n{d}", "sum", F.col(f"points{d}"), True) for d in numbers]
    counted = with_prefix(rows, [*keys, "place", "higher"], "at", specs).where("id IS NOT NULL")
    # The offset itself counts too, at its last digit.
    after = sum((F.when((F.col("digit") < d) | ((F.col("digit") == d) & at_last), F.col(f"n{d}")).otherwise(0) for d in numbers), F.lit(0))
    whole = sum((F.col(f"n{d}") for d in numbers), F.lit(0))
    found = counted.groupBy(*keys, "id").agg(F.sum(after).alias("n_after"), F.sum(F.when(F.col("place") == digits - 1, whole)).alias("n_by"))
    return asked.join(found, [*keys, "id"])


def count_before(offsets: DataFrame, asked: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``at`` and ``n_before``: how many of a partition's offsets are lower than each ``at``."""
    record = offsets.select(*PARTITION_KEY, (F.col("offset") * 2 + 1).alias("place"), F.lit(1).alias("one"))
    query = asked.distinct().select(*PARTITION_KEY, (F.col("at") * 2).alias("place"), F.lit(0).alias("one"))
    counted = with_prefix(record.unionByName(query), PARTITION_KEY, "place", [("n_before", "sum", F.col("one"), False)])
    return counted.where("one = 0").select(*PARTITION_KEY, F.expr("place div 2").alias("at"), "n_before")


def crash_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per commit, the records that a crash right after it would have repeated, and those it would have skipped.

    ``n_repeated`` counts records at or after the committed position that the
    group had received by then; ``n_skipped`` those between its first delivery
    and the position that it had not. Commits on partitions without deliveries
    are not reported.
    """
    t = LogTables(spark, base_dir)
    commits = valid_commits(t.commits).dropDuplicates([*GROUP_PARTITION, "commit_seq"]).select(*GROUP_PARTITION, "commit_seq", "next_offset", "committed_at")
    extents = t.deliveries.groupBy(*GROUP_PARTITION).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    asked = cut_lineage(commits.join(extents, GROUP_PARTITION).withColumn("id", F.col("commit_seq")))
    # Only what lies between a partition's first delivery and its last delivery or position can count.
    spans = asked.groupBy(*PARTITION_KEY).agg(F.min("first").alias("low"), F.max(F.greatest("last", "next_offset")).alias("high"))
    n_spans, highest = spans.agg(F.count("*"), F.max("high")).first()
    digits = max(1, -(-max(highest or 0, 0).bit_length() // DIGIT_BITS))
    log = distinct_offsets(t.log.join(bounded_broadcast(spans, n_spans), PARTITION_KEY).where("offset BETWEEN low AND high"))
    received = t.deliveries.where("group_id IS NOT NULL").join(log, ADDRESS).groupBy(*GROUP_PARTITION, "offset").agg(F.min("delivered_at").alias("at"))
    counted = count_at_or_after(
        received.select(*GROUP_PARTITION, F.col("offset").alias("x"), micros(F.col("at")).alias("t")),
        asked.withColumns({"x": F.col("next_offset"), "t": micros(F.col("committed_at"))}),
        GROUP_PARTITION,
        digits,
    )
    ends = asked.select(*PARTITION_KEY, F.explode(F.array("first", "next_offset")).alias("at"))
    before = count_before(log, ends)
    start, end = (before.withColumnsRenamed({"at": name, "n_before": f"n_{name}"}) for name in ("first", "next_offset"))
    # All records between the first delivery and the position; none where the position lies before it.
    between = F.greatest(F.col("n_next_offset") - F.col("n_first"), F.lit(0))
    return (
        counted.join(start, [*PARTITION_KEY, "first"])
        .join(end, [*PARTITION_KEY, "next_offset"])
        .select(
            *GROUP_PARTITION,
            "commit_seq",
            "next_offset",
            "committed_at",
            F.col("n_after").cast("long").alias("n_repeated"),
            (between - F.col("n_by") + F.col("n_after")).cast("long").alias("n_skipped"),
        )
    )


CRASH_EXPOSURE_SQL = """WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_seq, next_offset, committed_at FROM commits WHERE next_offset >= 0),
l AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
f AS (SELECT group_id, topic, "partition", min("offset") AS first FROM deliveries GROUP BY ALL),
r AS (SELECT group_id, topic, "partition", "offset", min(delivered_at) AS at FROM deliveries SEMI JOIN l USING (topic, "partition", "offset") GROUP BY ALL),
g AS (SELECT f.group_id, f.first, l.*, r.at FROM f JOIN l USING (topic, "partition") LEFT JOIN r USING (group_id, topic, "partition", "offset")
      WHERE l."offset" >= f.first)
SELECT c.group_id, c.topic, c."partition", c.commit_seq, c.next_offset, c.committed_at,
       count(*) FILTER (g."offset" >= c.next_offset AND g.at <= c.committed_at) AS n_repeated,
       count(*) FILTER (g."offset" < c.next_offset AND (g.at IS NULL OR g.at > c.committed_at)) AS n_skipped
FROM c SEMI JOIN f USING (group_id, topic, "partition") LEFT JOIN g USING (group_id, topic, "partition")
GROUP BY ALL"""
