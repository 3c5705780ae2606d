"""Streaming jobs: the log read as a stream, resumed from commits, written with guarantees.

Every job reads the landed log with ``readStream`` and its fixed schema, keeps
its own files (output tables, a commit log seeded from the deployment's
commits, Spark checkpoints) in a new folder under the shared checkpoint root,
runs until the available input is drained, and returns its output table read
back. Rate limits (``max_files_per_trigger``) cut the backlog into batches; a
processing-time trigger runs them continuously instead.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcursor.functions import byte_length, decode_utf8, text_or_null_word
from logcursor.operators import positions as pos
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.records import latest_versions
from logcursor.schema import ADDRESS, GROUP_PARTITION, LOG_SCHEMA, PARTITION_KEY
from logcursor.sinks.commits import CommitLog
from logcursor.sources import LogTables
from logcursor.sources.tables import path_exists, stream_log
from logcursor.streaming.runner import (
    STOPPED,
    AtLeastOnceRunner,
    ExactlyOnceTableRunner,
    GroupPositions,
    read_committed,
    run_stream,
)
from logcursor.streaming.transactional import (
    TransactionalPartitionRunner,
    read_results,
    seed_offsets,
    sqlite_connector,
)
from logcursor.workspace import cut_lineage, new_work_dir

#: Offsets of one log partition that a task writes into one file of a partitioned output.
OFFSETS_PER_FILE = 1_000_000
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
RECORD_SCHEMA = T.StructType([f for f in LOG_SCHEMA.fields if f.name in RECORD_COLUMNS])
TEXT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
LINE_SCHEMA = T.StructType(TEXT_SCHEMA.fields[:3] + [T.StructField("line", T.StringType())])


class Workspace:
    """The folders of one streaming job: new ones unless ``root`` names those of a run to resume."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.root = root or new_work_dir(spark, job)

    def __call__(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def once(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` as they were when the job first ran; a resumed run reads them back."""
        return saved_once(self(name), rows)


def saved_once(path: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to ``path`` unless a complete copy is there, and read it back."""
    spark = rows.sparkSession
    if not path_exists(spark, posixpath.join(path, "_SUCCESS")):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def seeded_commit_log(t: LogTables, ws: Workspace) -> CommitLog:
    """A writable commit log for this run, starting as a copy of the deployment's commits."""
    return CommitLog(t.spark, ws("commits")).seed(t.commits)


def run_commit_log(t: LogTables, ws: Workspace, commits_dir: str | None) -> CommitLog:
    """The commit log a run resumes from and appends to.

    ``commits_dir`` names a live commit log; without it the run starts from a
    copy of the table folder's commits (which may be read-only).
    """
    if commits_dir:
        return CommitLog(t.spark, commits_dir)
    return CommitLog(t.spark, ws("commits")) if path_exists(t.spark, ws("commits")) else seeded_commit_log(t, ws)


START_SCHEMA = "group_id string, topic string, partition int, start_offset long, start_seq long"


def run_positions(t: LogTables, ws: Workspace, group: str, log: CommitLog, start: Callable[[], DataFrame]) -> GroupPositions:
    """Positions of a run over the declared partitions of a group.

    ``start`` is called when the job first runs; a resumed run reads what was kept of it.
    """
    if path_exists(t.spark, posixpath.join(ws("start"), "_SUCCESS")):
        kept = t.spark.read.schema(START_SCHEMA).parquet(ws("start"))
    else:
        kept = ws.once("start", GroupPositions(t.spark, group, log, t.groups, start()).start)
    return GroupPositions(t.spark, group, log, t.groups, kept, declared=lambda: t.partitions)


def subscribed_stream(
    t: LogTables, positions: GroupPositions, max_files_per_trigger: int | None, columns: tuple[str, ...] = ("value", "timestamp")
) -> DataFrame:
    """The log as a stream of addresses and ``columns``, without what the groups have read before the run."""
    return positions.readable(t.stream_log(max_files_per_trigger)).select(*ADDRESS, *columns)


def runner_start(t: LogTables, group: str, commits: DataFrame) -> DataFrame:
    """Start per declared partition, fixed before the first batch: the commit raised
    to the earliest offset and lowered to latest, or earliest without a commit."""
    p = pos.positions_with_extent(t.log, commits, t.groups.where(F.col("group_id") == group), t.partitions)
    start = pos.resolved_start(F.col("position"), F.col("earliest"), F.col("latest"))
    return cut_lineage(p.select(*GROUP_PARTITION, start.alias("start_offset")))


def stream_from_offsets(
    spark: SparkSession,
    base_dir: str,
    group: str = "billing-loader",
    max_files_per_trigger: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Read every partition of a group's topics from its position onward, as a stream.

    Positions (the group's current commits) are read once, before the first
    batch; partitions without one are read from their beginning. The output
    is a file sink (exactly-once with its checkpoint); rows are returned as
    records (one per address). Passing ``work_dir`` of an earlier run resumes it.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "stream-from-offsets", root=work_dir)
    topics = [r.topic for r in t.groups.where(F.col("group_id") == group).select("topic").distinct().collect()]
    committed = pos.current_commits(t.commits.where((F.col("group_id") == group) & F.col("topic").isin(topics)))
    start = ws.once("start", committed.select(*PARTITION_KEY, F.col("next_offset").alias("_from")))
    starts = start.select(F.lit(group).alias("group_id"), *PARTITION_KEY, F.col("_from").alias("start_offset"))
    stream = t.stream_log(max_files_per_trigger).where(F.col("topic").isin(topics) & pos.unread_predicate(starts)).select(*RECORD_COLUMNS)
    # Materialised above, so counting it is cheap and proves its size.
    rows = stream.join(bounded_broadcast(start, start.count()), PARTITION_KEY, "left").where(
        F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))
    )
    query = (
        rows.select(*RECORD_COLUMNS)
        .writeStream.format("parquet")
        .option("path", ws("out"))
        .option("checkpointLocation", ws("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_versions(read_or_empty(spark, ws("out"), RECORD_SCHEMA))


def follow_from_latest(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    checkpoint_dir: str,
    topic: str | None = None,
    processing_time: str | None = None,
):
    """Start a stream that emits only records arriving after it starts.

    The log's latest offsets are saved beside the checkpoint before the stream
    first starts, and hold for restarts, so nothing that lands while it is down
    is lost; the stream
    keeps records at or beyond them (all records of partitions that had none)
    and appends them to ``out_dir``. With ``processing_time`` the running query
    is returned; otherwise the available input is drained first.
    """
    extent = pos.log_extent(spark.read.schema(LOG_SCHEMA).parquet(log_path)).select(*PARTITION_KEY, "latest")
    snapshot = saved_once(checkpoint_dir.rstrip("/") + "-latest", extent)
    stream = stream_log(spark, log_path)
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    rows = stream.join(bounded_broadcast(snapshot, snapshot.count()), PARTITION_KEY, "left").where(
        F.col("latest").isNull() | (F.col("offset") >= F.col("latest"))
    )
    writer = (
        rows.select(*RECORD_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_from_latest(
    spark: SparkSession, base_dir: str, topic: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Subscribe to the log (or one topic) and emit only records that arrive after the start.

    Over a log that receives nothing new while the job runs, the result is empty.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "stream-from-latest", root=work_dir)
    follow_from_latest(spark, t.path("log_records"), ws("out"), ws("checkpoint"), topic)
    return read_or_empty(spark, ws("out"), RECORD_SCHEMA)


def process_then_commit(
    spark: SparkSession,
    base_dir: str,
    group: str = "fraud-scorer",
    max_files_per_trigger: int | None = None,
    commits_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Per batch, write the output of all partitions, then commit once (at least once).

    The start per partition is fixed before the first batch (commit clamped to
    the log, earliest without one); each batch then drops what was read before,
    appends its rows to the output and appends one commit per non-empty
    partition. A crash between output and commit replays the batch. Passing
    ``work_dir`` of an earlier run resumes it.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "process-then-commit", root=work_dir)
    log = run_commit_log(t, ws, commits_dir)
    positions = run_positions(t, ws, group, log, lambda: runner_start(t, group, log.read()))

    def output(rows: DataFrame, batch_id: int) -> None:
        rows.select(*PARTITION_KEY, "offset", decode_utf8("value").alias("value")).write.mode("append").parquet(
            ws("out")
        )

    run_stream(subscribed_stream(t, positions, max_files_per_trigger), AtLeastOnceRunner(positions, output), ws("checkpoint"))
    return read_or_empty(spark, ws("out"), TEXT_SCHEMA)


def streaming_resume_commit_per_batch(
    spark: SparkSession,
    base_dir: str,
    group: str = "billing-loader",
    max_files_per_trigger: int | None = None,
    commits_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """The streaming job: resume from commits or start all at latest, write lines, commit per batch.

    Commits are looked up once before the first batch: when every declared
    partition of a topic has one, each starts at it; otherwise every partition
    of the topic starts at latest. Each batch writes one text line per record
    into the output, partitioned by topic and partition, then appends one
    commit (the batch end) per non-empty partition.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "streaming-job", root=work_dir)
    log = run_commit_log(t, ws, commits_dir)

    def start() -> DataFrame:
        mine = t.groups.where(F.col("group_id") == group)
        return cut_lineage(pos.start_all_or_latest(t.log, log.read(), mine, t.partitions).select(*GROUP_PARTITION, "start_offset"))

    positions = run_positions(t, ws, group, log, start)

    def output(rows: DataFrame, batch_id: int) -> None:
        (
            rows.select(*PARTITION_KEY, "offset", text_or_null_word("value").alias("line"))
            .repartition(*PARTITION_KEY, F.floor(F.col("offset") / OFFSETS_PER_FILE))
            .write.mode("append")
            .partitionBy(*PARTITION_KEY)
            .parquet(ws("out"))
        )

    run_stream(subscribed_stream(t, positions, max_files_per_trigger), AtLeastOnceRunner(positions, output), ws("checkpoint"))
    return read_or_empty(spark, ws("out"), LINE_SCHEMA).select(*LINE_SCHEMA.fieldNames())


def exactly_once_table_sink(
    spark: SparkSession,
    base_dir: str,
    group: str = "search-indexer",
    max_files_per_trigger: int | None = None,
    work_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Stream the log into an output table so each record appears exactly once.

    See ``ExactlyOnceTableRunner``: each batch lands in its own folder named by
    its commit number and becomes visible when that commit is saved. Passing
    ``work_dir`` of an earlier run resumes it (its commits and output), with
    its old checkpoint or, given ``checkpoint_dir``, a new one.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "exactly-once", root=work_dir)
    commit_log = run_commit_log(t, ws, None)
    positions = GroupPositions(spark, group, commit_log, t.groups)
    start = ws.once("start", positions.start)
    positions = GroupPositions(spark, group, commit_log, t.groups, start, declared=lambda: t.partitions)
    runner = ExactlyOnceTableRunner(positions, ws("out"), RECORD_COLUMNS)
    stream = subscribed_stream(t, positions, max_files_per_trigger, columns=("key", "value", "timestamp"))
    run_stream(stream, runner, checkpoint_dir or ws("checkpoint"))
    return read_committed(spark, ws("out"), commit_log, group, RECORD_SCHEMA)


def transactional_partition_sink(
    spark: SparkSession,
    base_dir: str,
    group: str = "fraud-scorer",
    max_files_per_trigger: int | None = None,
    connect=None,
    work_dir: str | None = None,
) -> DataFrame:
    """Store each partition's batch results and its new offset in one database transaction.

    ``connect`` opens the database from any executor. Without it a SQLite file
    in the run's folder is used, which only the processes of one machine share;
    a folder elsewhere raises an error. Passing ``work_dir`` of an earlier run,
    and the same database, resumes it.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "transactional", root=work_dir)
    if connect is None:
        local_root = re.sub("^file:(//)?(?=/)", "", ws.root)
        if "://" in local_root:
            raise ValueError(f"{ws.root} is not a local folder: pass connect for a database that all executors reach")
        os.makedirs(local_root, exist_ok=True)
        connect = sqlite_connector(posixpath.join(local_root, "results.sqlite"))
    where = pos.positions_with_extent(t.log, t.commits, t.groups.where(F.col("group_id") == group), t.partitions)
    start = ws.once("start", where.select(*GROUP_PARTITION, F.coalesce("position", "earliest").alias("start_offset")))
    seed_offsets(start.select(*PARTITION_KEY, F.col("start_offset").alias("next_offset")), connect)
    topics = [r.topic for r in t.groups.where(F.col("group_id") == group).select("topic").distinct().collect()]
    unread = F.col("topic").isin(topics) & pos.unread_predicate(start)
    stream = t.stream_log(max_files_per_trigger).where(unread).select(*ADDRESS, "value", "timestamp")
    run_stream(stream, TransactionalPartitionRunner(spark, connect, topics), ws("checkpoint"))
    parts = (
        t.partitions.select(*PARTITION_KEY)
        .unionByName(t.log.select(*PARTITION_KEY))
        .where(F.col("topic").isin(topics))
        .distinct()
    )
    return read_results(parts, connect)


CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)


def latest_by_key(rows: DataFrame) -> DataFrame:
    """Per key the record with the highest offset; at one offset the latest time, then the greatest value."""
    newest = rows.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "timestamp", "value")).alias("r"))
    return newest.select("topic", "partition", "key", "r.offset", "r.value", "r.timestamp")


def merge_changelog_batch(target_path: str, batch_rows: DataFrame) -> None:
    """Add a batch's newest record of each key to the changes at ``target_path``.

    A batch writes no more than it carries, and nothing is overwritten, so a
    crash cannot harm what is there. Tombstones are kept as rows with a NULL
    value, so that an older record can never come back.
    """
    latest_by_key(batch_rows).write.mode("append").parquet(target_path)


def read_changelog(spark: SparkSession, target_path: str) -> DataFrame:
    """The keyed table: all changes merged, deleted keys left out. Repeated changes make no difference."""
    merged = latest_by_key(read_or_empty(spark, target_path, CHANGELOG_SCHEMA))
    return merged.where(F.col("value").isNotNull()).select(*CHANGELOG_SCHEMA.fieldNames())


def changelog_merge_stream(
    spark: SparkSession,
    base_dir: str,
    max_files_per_trigger: int | None = None,
    merger_group: str = "changelog-merge",
    work_dir: str | None = None,
) -> DataFrame:
    """Stream compacted topics into a keyed table: upsert latest values, delete on tombstones.

    Offsets of merged batches are committed under ``merger_group``; the merge
    itself is idempotent and free of order, so a crash between the merge and
    the commit causes no doubled or lost updates. Passing ``work_dir`` of an
    earlier run resumes it.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "changelog-merge", root=work_dir)
    compact = [r.topic for r in t.topics.where(F.col("cleanup_policy") == "compact").select("topic").collect()]
    subs = spark.createDataFrame([(merger_group, c) for c in compact], "group_id string, topic string")
    nothing = spark.createDataFrame([], "group_id string, topic string, partition int, start_offset long, start_seq long")
    positions = GroupPositions(spark, merger_group, CommitLog(spark, ws("commits")), subs, nothing)

    def output(rows: DataFrame, batch_id: int) -> None:
        keyed = rows.where(F.col("key").isNotNull()).select(*CHANGELOG_SCHEMA.fieldNames())
        merge_changelog_batch(ws("changes"), keyed)

    stream = t.stream_log(max_files_per_trigger).where(F.col("topic").isin(compact))
    run_stream(stream, AtLeastOnceRunner(positions, output, idempotent=True), ws("checkpoint"))
    return read_changelog(spark, ws("changes"))


THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("value_bytes", T.LongType()),
    ]
)


def throughput_stream(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Running counts of landed rows and bytes per topic in 5-minute windows of record time.

    A stateful streaming aggregation without a watermark: late rows still
    count, window state lives in the checkpoint (a restart does not double
    count), and each batch replaces the output with the complete result.
    Passing ``work_dir`` of an earlier run resumes it.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "throughput", root=work_dir)
    counts = (
        t.stream_log(max_files_per_trigger)
        .groupBy("topic", F.window("timestamp", "5 minutes").alias("w"))
        .agg(F.count("*").alias("n_rows"), F.sum(byte_length("value")).alias("value_bytes"))
        .select(
            "topic",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "n_rows",
            "value_bytes",
        )
    )

    def output(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(ws("out"))

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(output)
        .option("checkpointLocation", ws("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_or_empty(spark, ws("out"), THROUGHPUT_SCHEMA)


def dedupe_stream(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Emit each address of the streamed log once, whichever landing of it arrived first.

    Seen addresses live in the streaming state store (kept across batches and,
    through the checkpoint, across restarts); the file sink is exactly-once.
    Passing ``work_dir`` of an earlier run resumes it.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "dedupe", root=work_dir)
    rows = t.stream_log(max_files_per_trigger).select(*RECORD_COLUMNS).dropDuplicates(["topic", "partition", "offset"])
    query = (
        rows.writeStream.format("parquet")
        .option("path", ws("out"))
        .option("checkpointLocation", ws("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_or_empty(spark, ws("out"), RECORD_SCHEMA)


BATCH_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("value_bytes", T.LongType()),
    ]
)


def positions_after(batch: DataFrame, before: DataFrame) -> DataFrame:
    """Per partition, the range that ``batch`` covers, if any, and where the runner stands after it.

    Ranges go to the batch's last offset + 1. They begin at the end of what was
    read before, or at the batch's first offset where that is lower or nothing
    was read. ``before`` holds ``next_offset`` and ``commit_seq`` of every
    partition read so far.
    """
    read = batch.select(*PARTITION_KEY, "offset").unionByName(before.select(*PARTITION_KEY, "next_offset", "commit_seq"), allowMissingColumns=True)
    each = read.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("until_offset"), F.max("next_offset").alias("_prev"), F.max("commit_seq").alias("_seq")
    )
    seq = F.coalesce("_seq", F.lit(0)) + F.col("until_offset").isNotNull().cast("long")
    return each.select(
        *PARTITION_KEY,
        F.least("_prev", "_first").alias("from_offset"),
        "until_offset",
        F.greatest("until_offset", "_prev").alias("next_offset"),
        seq.alias("commit_seq"),
    )


def transform_batches(
    spark: SparkSession,
    stream: DataFrame,
    fn,
    out_path: str,
    checkpoint_dir: str,
    commit_log: CommitLog,
    runner_group: str = "batch-transform",
    processing_time: str | None = None,
):
    """Apply ``fn(batch, ranges) -> DataFrame`` to every batch and append its result.

    ``ranges`` holds the batch's half-open offset range per partition; batch
    ends are committed under ``runner_group`` so that, in a log read in order,
    ranges of consecutive batches meet without gap or overlap. The commit log is
    read once, before the first batch: it gains a file with every batch.
    """
    positions = cut_lineage(commit_log.last(runner_group))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal positions
        positions = cut_lineage(positions_after(batch, positions))
        read = positions.where("until_offset IS NOT NULL")
        ranges = read.select(*PARTITION_KEY, "from_offset", "until_offset")
        # Batches are often small; a shuffle into as many parts as a large table needs would cost more than their work.
        records = latest_versions(batch.repartition(4 * batch.rdd.getNumPartitions(), *ADDRESS))
        fn(records, ranges).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)
        commit_log.append(read.select(F.lit(runner_group).alias("group_id"), *PARTITION_KEY, "next_offset", "commit_seq"), return_rows=False)

    return run_stream(stream, on_batch, checkpoint_dir, processing_time=processing_time)


def partition_summary(batch: DataFrame, ranges: DataFrame) -> DataFrame:
    """Example batch function: records and bytes per partition, with the batch's range."""
    stats = batch.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("n_records"), F.sum(byte_length("value")).alias("value_bytes")
    )
    return stats.join(F.broadcast(ranges), PARTITION_KEY).select(
        *PARTITION_KEY, "from_offset", "until_offset", "n_records", "value_bytes"
    )


def summarised_log(t: LogTables, max_files_per_trigger: int | None) -> DataFrame:
    """The log as a stream of what ``partition_summary`` needs: keys and headers are neither read nor shuffled."""
    return t.stream_log(max_files_per_trigger).select(*ADDRESS, "value", "timestamp")


def batch_transform(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply a user function to each batch with its offset ranges; here a per-partition summary."""
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "batch-transform")
    transform_batches(
        spark, summarised_log(t, max_files_per_trigger), partition_summary, ws("out"), ws("checkpoint"), CommitLog(spark, ws("commits"))
    )
    return read_or_empty(spark, ws("out"), BATCH_REPORT_SCHEMA).select(*BATCH_REPORT_SCHEMA.fieldNames())


def micro_batch(
    spark: SparkSession,
    base_dir: str,
    interval: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Cut the log stream into consecutive batches and report each batch's ranges.

    With ``interval`` (the deployment uses ``"60 seconds"``) batches are cut on
    processing time until the returned query is stopped; without it the
    backlog is drained in batches of ``max_files_per_trigger`` files and the
    report is returned.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "micro-batch")
    query = transform_batches(
        spark,
        summarised_log(t, max_files_per_trigger),
        partition_summary,
        ws("out"),
        ws("checkpoint"),
        CommitLog(spark, ws("commits")),
        runner_group="micro-batch",
        processing_time=interval,
    )
    if interval:
        return query
    return read_or_empty(spark, ws("out"), BATCH_REPORT_SCHEMA).select(*BATCH_REPORT_SCHEMA.fieldNames())


STOP_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def stop_across_batches(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None, commits_dir: str | None = None
) -> DataFrame:
    """Run every group batch by batch, stopping a partition for good at its first stop record.

    A stopped partition's commit goes through the stop record and is marked
    stopped; later batches and restarts leave it out. Reports per group and
    declared partition whether it stopped, where it ends and how many records
    this run processed. With ``commits_dir`` the run resumes from and appends
    to that commit log; otherwise it starts from the table folder's commits
    and keeps its own commits apart.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "stop-across-batches")
    groups = [r.group_id for r in t.groups.select("group_id").distinct().collect()]
    commits = CommitLog(spark, commits_dir).read() if commits_dir else t.commits
    p = pos.positions_with_extent(t.log, commits, t.groups, t.partitions)
    start = cut_lineage(
        p.select(*GROUP_PARTITION, pos.resolved_start(F.col("position"), F.col("earliest"), F.col("latest")).alias("start_offset"), "latest")
    )
    commit_log = CommitLog(spark, commits_dir or ws("commits"))
    bound = pos.group_partitions(t.groups, t.partitions).count()
    positions = GroupPositions(spark, groups, commit_log, t.groups, start.drop("latest"), row_bound=bound)

    def output(rows: DataFrame, batch_id: int) -> None:
        rows.select(*GROUP_PARTITION, "offset").write.mode("append").parquet(ws("processed"))

    run_stream(
        subscribed_stream(t, positions, max_files_per_trigger),
        AtLeastOnceRunner(positions, output, stop_at_stop_record=True),
        ws("checkpoint"),
    )
    final = commit_log.read().groupBy(*GROUP_PARTITION).agg(
        F.max_by("next_offset", "commit_seq").alias("_end"),
        F.coalesce(F.max_by("metadata", "commit_seq") == F.lit(STOPPED), F.lit(False)).alias("_stopped"),
    )
    # A stop record that arrived late also ends what was processed before it came.
    processed = (
        read_or_empty(spark, ws("processed"), STOP_REPORT_SCHEMA)
        .select(*GROUP_PARTITION, "offset")
        .distinct()
        .join(bounded_broadcast(final, bound), GROUP_PARTITION)
        .where(~F.col("_stopped") | (F.col("offset") < F.col("_end")))
        .groupBy(*GROUP_PARTITION)
        .agg(F.count("*").alias("n_processed"))
    )
    return (
        start.join(final, GROUP_PARTITION, "left")
        .join(processed, GROUP_PARTITION, "left")
        .select(
            *GROUP_PARTITION,
            F.coalesce("_stopped", F.lit(False)).alias("stopped"),
            F.when(F.coalesce("_stopped", F.lit(False)), F.col("_end"))
            .otherwise(F.greatest("start_offset", "latest"))
            .alias("final_offset"),
            F.coalesce("n_processed", F.lit(0).cast("long")).alias("n_processed"),
        )
    )


# SQL statements of the final results (records resolved as addresses).
RECORDS_CTE = """rec AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                     ORDER BY "timestamp" DESC, value DESC NULLS LAST, key DESC NULLS LAST,
                                              timestamp_type DESC NULLS LAST, headers DESC NULLS LAST) AS rn
        FROM log_records) WHERE rn = 1),
cur AS (
    SELECT group_id, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
    FROM commits WHERE next_offset >= 0 GROUP BY ALL),
ext AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest FROM log_records GROUP BY ALL)"""

STREAM_FROM_OFFSETS_SQL = f"""WITH {RECORDS_CTE}
SELECT rec.topic, rec."partition", rec."offset", rec.key, rec.value, rec."timestamp"
FROM rec JOIN (SELECT DISTINCT topic FROM consumer_groups WHERE group_id = 'billing-loader') g USING (topic)
LEFT JOIN (SELECT * FROM cur WHERE group_id = 'billing-loader') c USING (topic, "partition")
WHERE c.next_offset IS NULL OR rec."offset" >= c.next_offset"""

EXACTLY_ONCE_TABLE_SINK_SQL = f"""WITH {RECORDS_CTE}
SELECT rec.topic, rec."partition", rec."offset", rec.key, rec.value, rec."timestamp"
FROM rec JOIN (SELECT DISTINCT topic FROM consumer_groups WHERE group_id = 'search-indexer') g USING (topic)
JOIN (SELECT DISTINCT topic, "partition" FROM topic_partitions) d USING (topic, "partition")
LEFT JOIN (SELECT * FROM cur WHERE group_id = 'search-indexer') c USING (topic, "partition")
WHERE c.next_offset IS NULL OR rec."offset" >= c.next_offset"""

# Rows whose value the checking side decodes (fraud-scorer's records from its start).
PROCESS_THEN_COMMIT_BYTES_SQL = f"""WITH {RECORDS_CTE}
SELECT rec.topic, rec."partition", rec."offset", rec.value
FROM rec JOIN (SELECT DISTINCT topic FROM consumer_groups WHERE group_id = 'fraud-scorer') g USING (topic)
JOIN (SELECT DISTINCT topic, "partition" FROM topic_partitions) d USING (topic, "partition")
LEFT JOIN (SELECT * FROM cur WHERE group_id = 'fraud-scorer') c USING (topic, "partition")
LEFT JOIN ext USING (topic, "partition")
WHERE rec."offset" >= least(greatest(coalesce(c.next_offset, ext.earliest), ext.earliest), ext.latest)"""

TRANSACTIONAL_PARTITION_SINK_BYTES_SQL = f"""WITH {RECORDS_CTE}
SELECT rec.topic, rec."partition", rec."offset", rec.value
FROM rec JOIN (SELECT DISTINCT topic FROM consumer_groups WHERE group_id = 'fraud-scorer') g USING (topic)
LEFT JOIN (SELECT * FROM cur WHERE group_id = 'fraud-scorer') c USING (topic, "partition")
WHERE c.next_offset IS NULL OR rec."offset" >= c.next_offset"""

STREAMING_JOB_BYTES_SQL = f"""WITH {RECORDS_CTE},
gp AS (SELECT DISTINCT g.group_id, g.topic, p."partition" FROM consumer_groups g JOIN topic_partitions p USING (topic)
       WHERE g.group_id = 'billing-loader'),
s AS (SELECT gp.topic, gp."partition", c.next_offset AS position, coalesce(ext.latest, 0) AS latest,
             bool_and(c.next_offset IS NOT NULL) OVER (PARTITION BY gp.topic) AS all_committed
      FROM gp LEFT JOIN cur c USING (group_id, topic, "partition") LEFT JOIN ext USING (topic, "partition"))
SELECT rec.topic, rec."partition", rec."offset", rec.value
FROM rec JOIN s USING (topic, "partition")
WHERE rec."offset" >= CASE WHEN s.all_committed THEN s.position ELSE s.latest END"""

THROUGHPUT_STREAM_SQL = """SELECT topic, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n_rows, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM log_records GROUP BY ALL"""

STOP_ACROSS_BATCHES_SQL = f"""WITH {RECORDS_CTE},
gp AS (SELECT DISTINCT g.group_id, g.topic, p."partition" FROM consumer_groups g JOIN topic_partitions p USING (topic)),
s AS (SELECT gp.*, coalesce(ext.latest, 0) AS latest,
             least(greatest(coalesce(c.next_offset, ext.earliest, 0), coalesce(ext.earliest, 0)), coalesce(ext.latest, 0)) AS start
      FROM gp LEFT JOIN cur c USING (group_id, topic, "partition") LEFT JOIN ext USING (topic, "partition")),
st AS (SELECT s.group_id, s.topic, s."partition", min(rec."offset") AS stop
       FROM s JOIN rec ON rec.topic = s.topic AND rec."partition" = s."partition" AND rec."offset" >= s.start
       WHERE rec.value = 'STOP'::BLOB GROUP BY ALL),
f AS (SELECT s.*, st.stop IS NOT NULL AS stopped,
             CASE WHEN st.stop IS NOT NULL THEN st.stop + 1 ELSE greatest(s.start, s.latest) END AS final_offset
      FROM s LEFT JOIN st USING (group_id, topic, "partition"))
SELECT f.group_id, f.topic, f."partition", f.stopped, f.final_offset,
       (SELECT count(*) FROM rec WHERE rec.topic = f.topic AND rec."partition" = f."partition"
          AND rec."offset" >= f.start AND rec."offset" < f.final_offset) AS n_processed
FROM f"""
