"""Record jobs: projections, decoding, ordered reads, stops and per-partition summaries.

Records are addresses: exact repeats of a landed row count once, and a
rewritten address resolves to its latest version (see
``logcursor.operators.records``). Jobs whose results contain decoded text have
no SQL statement, because the SQL engine used for checking cannot decode with
replacement; their tests compare with a direct Python computation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcursor.functions import byte_length, decode_utf8, hour_of, format_record as format_line, is_stop, no_time_set, seconds_between
from logcursor.operators import positions as pos
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.records import distinct_offsets, latest_facts, latest_versions, record_times, stop_records
from logcursor.operators.sequence import with_neighbour, with_prefix
from logcursor.schema import ADDRESS, GROUP_PARTITION, PARTITION_KEY
from logcursor.sources import LogTables
from logcursor.workspace import cut_lineage

DEFAULT_GROUP = "billing-loader"


def records(t: LogTables, *extra: str) -> DataFrame:
    """The log's records: one row per address, latest version.

    Only the address, ``timestamp``, ``value`` and the ``extra`` columns are
    read. Versions that tie on timestamp and value agree on both, so jobs
    that need nothing else never read keys or headers; ``extra`` columns also
    break such ties, deterministically.
    """
    return latest_versions(t.log.select(*ADDRESS, "timestamp", "value", *extra))


def key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's address with its key and message as UTF-8 text."""
    r = records(LogTables(spark, base_dir), "key")
    return r.select(*ADDRESS, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def values_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the message of each record, as text; equal messages of different records stay."""
    return records(LogTables(spark, base_dir)).select(decode_utf8("value").alias("value"))


def offset_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's offset, the next offset after it, and its raw payload."""
    r = records(LogTables(spark, base_dir))
    return r.select(*ADDRESS, (F.col("offset") + 1).alias("next_offset"), F.col("value").alias("payload"))


def decode_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row with key and value decoded as UTF-8; invalid bytes become U+FFFD."""
    log = LogTables(spark, base_dir).log
    return log.select(*ADDRESS, decode_utf8("key").alias("key_text"), decode_utf8("value").alias("value_text"))


def format_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record rendered as 'Offset <offset>, message: <value>'."""
    r = records(LogTables(spark, base_dir))
    return r.select(*ADDRESS, format_line("offset", "value").alias("line"))


def scan_partition(
    spark: SparkSession,
    base_dir: str,
    topic: str = "audit-trail",
    partition: int = 0,
    from_offset: int = 0,
    until_offset: int | None = None,
) -> DataFrame:
    """Read one partition forward from ``from_offset`` up to ``until_offset`` (exclusive).

    The bounds are literals on the raw scan, so they reach the Parquet reader
    as pushed filters before any record is de-duplicated.
    """
    cond = (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= from_offset)
    if until_offset is not None:
        cond = cond & (F.col("offset") < until_offset)
    log = LogTables(spark, base_dir).log.where(cond)
    return latest_versions(log.select(*ADDRESS, "key", "value", "timestamp")).select("offset", "key", "value", "timestamp")


def tagged_batches(t: LogTables) -> DataFrame:
    """Every record of every group's next batch, tagged with the batch end of its partition.

    The ranges (one row per group and declared partition) are materialised
    once; their per-topic lowest start becomes a literal filter on the log scan,
    so the already-read prefix of each topic is skipped by row group before any
    payload is read or shuffled.
    """
    ranges = cut_lineage(pos.batch_ranges(t.log, t.commits, t.groups, t.partitions))
    bound = pos.group_partitions(t.groups, t.partitions).count()
    floor = pos.offset_floor_predicate(ranges)
    log = t.log.where(floor)
    return (
        latest_versions(log.select(*ADDRESS, "timestamp", "value"))
        .join(bounded_broadcast(ranges, bound), PARTITION_KEY)
        .where((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
    )


def tag_with_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record of each group's batch with its partition's batch end, not its own offset."""
    tagged = tagged_batches(LogTables(spark, base_dir))
    return tagged.select(*GROUP_PARTITION, "offset", "until_offset", decode_utf8("value").alias("value"))


def partition_slice(
    spark: SparkSession,
    base_dir: str,
    group: str = DEFAULT_GROUP,
    topic: str = "meter-readings",
    partition: int = 0,
    until_offset: int | None = None,
) -> DataFrame:
    """Messages of one tag (partition, batch end) of a group's batch, without the tag.

    Without ``until_offset`` the tag is the partition's own batch end; a tag
    that matches no batch gives no rows.
    """
    t = LogTables(spark, base_dir)
    tagged = tagged_batches(t).where(
        (F.col("group_id") == group) & (F.col("topic") == topic) & (F.col("partition") == partition)
    )
    if until_offset is not None:
        tagged = tagged.where(F.col("until_offset") == until_offset)
    return tagged.select(decode_utf8("value").alias("value"))


def ordered_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each partition's records numbered 1, 2, ... in offset order; no order across partitions."""
    r = records(LogTables(spark, base_dir)).select(*ADDRESS, "value")
    numbered = with_prefix(r, PARTITION_KEY, "offset", [("seq", "count", F.lit(1), True)])
    return numbered.select(*ADDRESS, "seq", decode_utf8("value").alias("value"))


def until_stop(rows: DataFrame, log: DataFrame) -> DataFrame:
    """``rows`` up to and including the first stop record of their partition of ``log``."""
    stops = cut_lineage(stop_records(log).groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_stop")))
    return (
        rows.join(bounded_broadcast(stops, stops.count()), PARTITION_KEY, "left")
        .where(F.col("_stop").isNull() | (F.col("offset") <= F.col("_stop")))
        .drop("_stop")
    )


def take_until(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records up to and including each partition's first stop record; all without one."""
    log = LogTables(spark, base_dir).log
    return until_stop(distinct_offsets(log), log)


TAKE_UNTIL_SQL = """WITH rec AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                     ORDER BY "timestamp" DESC, value DESC NULLS LAST, key DESC NULLS LAST,
                                              timestamp_type DESC NULLS LAST, headers DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1),
s AS (SELECT topic, "partition", min("offset") AS stop_offset FROM rec WHERE value = 'STOP'::BLOB GROUP BY ALL)
SELECT rec.topic, rec."partition", rec."offset" FROM rec LEFT JOIN s USING (topic, "partition")
WHERE s.stop_offset IS NULL OR rec."offset" <= s.stop_offset"""


def record_handler(spark: SparkSession, base_dir: str) -> DataFrame:
    """A per-partition handler in offset order: running count and bytes, stopping after STOP.

    The handler's state (records seen, bytes seen) is a running aggregate, so it
    is computed as a blocked prefix sum: no partition is funnelled through one
    task. ``logcursor.operators.handlers`` runs arbitrary Python handlers.
    """
    log = LogTables(spark, base_dir).log
    sized = latest_facts(log, {"_bytes": byte_length("value"), "is_stop": is_stop("value")})
    state = with_prefix(
        until_stop(sized, log),
        PARTITION_KEY,
        "offset",
        [("seq", "count", F.lit(1), True), ("running_bytes", "sum", F.col("_bytes"), True)],
    )
    return state.select(*ADDRESS, "seq", "running_bytes", "is_stop")


def per_partition_logic(spark: SparkSession, base_dir: str) -> DataFrame:
    """An order-sensitive summary of each non-empty partition of every group's batch.

    One grouped pass over the tagged batch (not one job per partition): counts,
    first and last offset, payload bytes, and the first and last message in
    offset order, whatever order the records arrive in.
    """
    tagged = tagged_batches(LogTables(spark, base_dir))
    summary = tagged.groupBy(*GROUP_PARTITION, "until_offset").agg(
        F.count("*").alias("n_records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(byte_length("value")).alias("value_bytes"),
        F.min_by("value", "offset").alias("_first"),
        F.max_by("value", "offset").alias("_last"),
    )
    return summary.select(
        *GROUP_PARTITION,
        "until_offset",
        "n_records",
        "first_offset",
        "last_offset",
        "value_bytes",
        decode_utf8("_first").alias("first_value"),
        decode_utf8("_last").alias("last_value"),
    )


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: landed rows, distinct rows, extra copies and distinct addresses.

    The log is shuffled once, on the address; exact repeats and versions are
    then counted within that partitioning without another exchange.
    """
    log = LogTables(spark, base_dir).log.repartition(*ADDRESS)
    per_row = log.groupBy(*log.columns).agg(F.count("*").alias("_copies"))
    per_address = per_row.groupBy(*ADDRESS).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_versions")
    )
    out = per_address.groupBy(*PARTITION_KEY).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_versions").alias("n_distinct_rows"),
        F.count("*").alias("n_addresses"),
    )
    return out.select(
        *PARTITION_KEY,
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("extra_copies"),
        "n_addresses",
    )


DUPLICATE_RECORDS_SQL = """WITH d AS (SELECT DISTINCT * FROM log_records),
a AS (SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_addresses FROM log_records GROUP BY ALL),
b AS (SELECT topic, "partition", count(*) AS n_distinct_rows FROM d GROUP BY ALL)
SELECT topic, "partition", n_rows, n_distinct_rows, n_rows - n_distinct_rows AS extra_copies, n_addresses
FROM a JOIN b USING (topic, "partition")"""


def conflicting_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses carrying two or more different rows, with how many and when."""
    log = LogTables(spark, base_dir).log.repartition(*ADDRESS)
    versions = log.dropDuplicates()
    return (
        versions.groupBy(*ADDRESS)
        .agg(
            F.count("*").alias("n_versions"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("n_versions") >= 2)
    )


CONFLICTING_OFFSETS_SQL = """WITH d AS (SELECT DISTINCT * FROM log_records)
SELECT topic, "partition", "offset", count(*) AS n_versions, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM d GROUP BY ALL HAVING count(*) >= 2"""


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of missing offsets between a partition's smallest and largest offset."""
    offs = distinct_offsets(LogTables(spark, base_dir).log)
    nxt = with_neighbour(offs, PARTITION_KEY, "offset", ["offset"], direction="next")
    gaps = nxt.where(F.col("has_next") & (F.col("next_offset") > F.col("offset") + 1))
    return gaps.select(
        *PARTITION_KEY,
        (F.col("offset") + 1).alias("gap_from"),
        F.col("next_offset").alias("gap_until"),
        (F.col("next_offset") - F.col("offset") - 1).alias("n_missing"),
    )


OFFSET_GAPS_SQL = """WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_from, nxt AS gap_until, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1"""


def late_records(spark: SparkSession, base_dir: str, threshold_seconds: float = 300.0) -> DataFrame:
    """Records stamped more than ``threshold_seconds`` before some earlier record of their partition."""
    r = record_times(LogTables(spark, base_dir).log).where(~no_time_set("timestamp"))
    prior = with_prefix(r, PARTITION_KEY, "offset", [("prior_max", "max", F.col("timestamp"), False)])
    delay = seconds_between("prior_max", "timestamp")
    return (
        prior.withColumn("delay_seconds", delay)
        .where(F.col("delay_seconds") > threshold_seconds)
        .select(*ADDRESS, "timestamp", "prior_max", "delay_seconds")
    )


LATEST_VERSIONS_CTE = """rec AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                     ORDER BY "timestamp" DESC, value DESC NULLS LAST, key DESC NULLS LAST,
                                              timestamp_type DESC NULLS LAST, headers DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1)"""

LATE_RECORDS_SQL = f"""WITH {LATEST_VERSIONS_CTE},
r AS (SELECT topic, "partition", "offset", "timestamp" FROM rec WHERE "timestamp" <> TIMESTAMP '1969-12-31 23:59:59.999'),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS delay_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 300"""


def compacted_view(recs: DataFrame, compact_topics: DataFrame, topics_bound: int) -> DataFrame:
    """Per partition and key of compacted topics, the highest-offset record unless it is a tombstone.

    Keys compare as exact bytes. The per-key pick aggregates map-side first, so
    a hot key costs one row per task before the shuffle.
    """
    keyed = recs.where(F.col("key").isNotNull()).join(bounded_broadcast(compact_topics, topics_bound), "topic", "left_semi")
    last = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("r")
    )
    return last.where(F.col("r.value").isNotNull()).select(
        "topic", "partition", "key", "r.offset", "r.value", "r.timestamp"
    )


def compact_latest_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted view of compacted topics: latest record per key, tombstoned keys dropped."""
    t = LogTables(spark, base_dir)
    compact = t.topics.where(F.col("cleanup_policy") == "compact").select("topic")
    return compacted_view(records(t, "key"), compact, t.topics.count())


COMPACT_LATEST_BY_KEY_SQL = f"""WITH {LATEST_VERSIONS_CTE},
k AS (SELECT rec.topic, rec."partition", rec.key, arg_max(rec."offset", rec."offset") AS "offset"
      FROM rec JOIN topics t ON t.topic = rec.topic AND t.cleanup_policy = 'compact'
      WHERE rec.key IS NOT NULL GROUP BY ALL)
SELECT rec.topic, rec."partition", rec.key, rec."offset", rec.value, rec."timestamp"
FROM k JOIN rec USING (topic, "partition", "offset") WHERE rec.value IS NOT NULL"""


def top_keys(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most records per topic, ties by key bytes ascending."""
    r = records(LogTables(spark, base_dir), "key").where(F.col("key").isNotNull())
    per_part = r.groupBy("topic", "key", "partition").agg(F.count("*").alias("_n"))
    per_key = per_part.groupBy("topic", "key").agg(
        F.sum("_n").alias("n_records"), F.count("*").alias("n_partitions")
    )
    w = Window.partitionBy("topic").orderBy(F.col("n_records").desc(), F.col("key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("topic", F.col("rank").cast("int").alias("rank"), "key", "n_records", "n_partitions")


TOP_KEYS_SQL = f"""WITH {LATEST_VERSIONS_CTE},
c AS (SELECT topic, key, count(*) AS n_records, count(DISTINCT "partition") AS n_partitions
      FROM rec WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, key ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, n_records, n_partitions FROM r WHERE rank <= 10"""


def hourly_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, payload bytes and tombstones per topic and hour of record time."""
    r = records(LogTables(spark, base_dir))
    return (
        r.withColumn("hour", hour_of("timestamp"))
        .groupBy("topic", "hour")
        .agg(
            F.count("*").alias("n_records"),
            F.sum(byte_length("value")).alias("value_bytes"),
            F.count_if(F.col("value").isNull()).alias("n_tombstones"),
            F.count_distinct("partition").alias("n_partitions"),
        )
    )


HOURLY_THROUGHPUT_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS n_records,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS n_tombstones, count(DISTINCT "partition") AS n_partitions
FROM rec GROUP BY ALL"""


def header_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and header key: records carrying it, entries, and entries with a NULL value."""
    r = records(LogTables(spark, base_dir), "key", "timestamp_type", "headers").select(*ADDRESS, "headers")
    entries = r.select(*ADDRESS, F.explode("headers").alias("h"))
    per_record = entries.groupBy("topic", F.col("h.key").alias("header_key"), "partition", "offset").agg(
        F.count("*").alias("_entries"), F.count_if(F.col("h.value").isNull()).alias("_nulls")
    )
    return per_record.groupBy("topic", "header_key").agg(
        F.count("*").alias("n_records"),
        F.sum("_entries").alias("n_entries"),
        F.sum("_nulls").alias("n_null_values"),
    )


HEADER_KEY_COUNTS_SQL = f"""WITH {LATEST_VERSIONS_CTE},
e AS (SELECT topic, "partition", "offset", unnest(headers) AS h FROM rec WHERE headers IS NOT NULL)
SELECT topic, h.key AS header_key, count(DISTINCT ("partition", "offset")) AS n_records, count(*) AS n_entries,
       count(*) FILTER (WHERE h.value IS NULL) AS n_null_values
FROM e GROUP BY ALL"""


# SQL statements for jobs that decode text: the checking side decodes the
# selected byte columns itself (UTF-8, invalid sequences as U+FFFD).
RECORD_BYTES_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT topic, "partition", "offset", key, value, "timestamp" FROM rec"""

_BATCH_CTES = f"""{LATEST_VERSIONS_CTE},
cur AS (SELECT group_id, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
        FROM commits WHERE next_offset >= 0 GROUP BY ALL),
ext AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest FROM log_records GROUP BY ALL),
gp AS (SELECT DISTINCT g.group_id, g.topic, p."partition" FROM consumer_groups g JOIN topic_partitions p USING (topic)),
rng AS (SELECT gp.*, coalesce(c.next_offset, e.earliest, 0) AS f,
               greatest(coalesce(c.next_offset, e.earliest, 0), coalesce(e.latest, 0)) AS until_offset
        FROM gp LEFT JOIN cur c USING (group_id, topic, "partition") LEFT JOIN ext e USING (topic, "partition")),
tagged AS (SELECT rng.group_id, rec.topic, rec."partition", rec."offset", rng.until_offset, rec.value
           FROM rec JOIN rng ON rec.topic = rng.topic AND rec."partition" = rng."partition"
           WHERE rec."offset" >= rng.f AND rec."offset" < rng.until_offset)"""

# Statements whose byte columns the checking side decodes.
TAG_WITH_RANGE_BYTES_SQL = f"""WITH {_BATCH_CTES}
SELECT group_id, topic, "partition", "offset", until_offset, value FROM tagged"""

PARTITION_SLICE_BYTES_SQL = f"""WITH {_BATCH_CTES}
SELECT value FROM tagged WHERE group_id = 'billing-loader' AND topic = 'meter-readings' AND "partition" = 0"""

PER_PARTITION_LOGIC_BYTES_SQL = f"""WITH {_BATCH_CTES}
SELECT group_id, topic, "partition", until_offset, count(*) AS n_records, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       arg_min_null(value, "offset") AS first_value, arg_max_null(value, "offset") AS last_value
FROM tagged GROUP BY ALL"""

ORDERED_DELIVERY_BYTES_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT topic, "partition", "offset", row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS seq, value
FROM rec"""

RECORD_HANDLER_SQL = f"""WITH {LATEST_VERSIONS_CTE},
s AS (SELECT topic, "partition", min("offset") AS stop FROM rec WHERE value = 'STOP'::BLOB GROUP BY ALL),
k AS (SELECT rec.* FROM rec LEFT JOIN s USING (topic, "partition") WHERE s.stop IS NULL OR rec."offset" <= s.stop)
SELECT topic, "partition", "offset",
       row_number() OVER w AS seq,
       CAST(sum(coalesce(octet_length(value), 0)) OVER w AS BIGINT) AS running_bytes,
       coalesce(value = 'STOP'::BLOB, false) AS is_stop
FROM k WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SCAN_PARTITION_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT "offset", key, value, "timestamp" FROM rec WHERE topic = 'audit-trail' AND "partition" = 0 AND "offset" >= 0"""
