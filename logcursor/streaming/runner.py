"""Micro-batch runners: resume a group from its commits, process, then commit.

A runner is a ``foreachBatch`` function. Start positions are fixed once per
run; a batch's records (one row per address) at or after them are handed to the
output step, then one commit per non-empty partition is appended. Records need
not arrive in offset order: one that arrives after the commit has moved past
it is still processed, unless its address is known to be done already.

Delivery guarantees:

* ``AtLeastOnceRunner`` writes output, notes the addresses as read, then
  commits. A crash in between replays the batch (duplicates, never loss).
* ``ExactlyOnceTableRunner`` writes each batch into its own folder of the
  output table, named by the batch's commit number, then commits. Readers see
  only folders whose commit is saved; a rerun overwrites an uncommitted
  folder, and a replay after the commit finds nothing left to write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from logcursor.functions import is_stop
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.positions import unread_predicate
from logcursor.operators.records import latest_versions
from logcursor.schema import ADDRESS, GROUP_PARTITION, LOG_SCHEMA, PARTITION_KEY
from logcursor.sinks.commits import CommitLog
from logcursor.sources.tables import path_exists
from logcursor.workspace import cut_lineage

# Marker stored in a commit's metadata when a partition has stopped for good.
STOPPED = "stopped"
ADDRESS_SCHEMA = StructType([LOG_SCHEMA[c] for c in ADDRESS])


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    processing_time: str | None = None,
    query_name: str | None = None,
):
    """Start ``stream`` with ``on_batch`` as its ``foreachBatch`` step.

    With ``processing_time`` (e.g. ``"60 seconds"``) batches are cut on that
    interval until the query is stopped and the running query is returned.
    Without it everything available now is processed (in as many batches as
    the source's rate limits give) and the call returns when done.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class GroupPositions:
    """Where one or more groups start on each partition, and how far a run has come.

    ``start`` (group, partition, ``start_offset``) is fixed before the first
    batch; without it the groups' current commits are taken. Partitions without
    a start are read from their first record. Only commits made since then say
    how far the run is, so that a start reset to another place holds. A resumed
    run passes the start that it saved, ``start_seq`` included.

    ``declared`` gives the partitions to read at each batch; by default all of
    the subscribed topics. ``row_bound`` is an upper bound on groups times
    partitions, for broadcasts; without it the start's own size is counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        groups: str | list[str],
        commit_log: CommitLog,
        subscriptions: DataFrame,
        start: DataFrame | None = None,
        row_bound: int | None = None,
        declared: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.groups = [groups] if isinstance(groups, str) else list(groups)
        self.commit_log = commit_log
        self.subscriptions = (
            subscriptions.where(F.col("group_id").isin(self.groups)).select("group_id", "topic").dropDuplicates()
        )
        self.start = start if start is not None and "start_seq" in start.columns else cut_lineage(self.with_seq(start))
        self.row_bound = row_bound
        self.declared = declared

    def with_seq(self, start: DataFrame | None) -> DataFrame:
        """``start`` with the number of the last commit made before the run."""
        commits = self.commit_log.read().where(F.col("group_id").isin(self.groups))
        usable = F.when(F.col("next_offset") >= 0, F.col("commit_seq"))
        last = commits.groupBy(*GROUP_PARTITION).agg(
            F.max("commit_seq").alias("start_seq"), F.max_by("next_offset", usable).alias("_commit")
        )
        if start is None:
            return last.where(F.col("_commit") >= 0).select(*GROUP_PARTITION, F.col("_commit").alias("start_offset"), "start_seq")
        return start.join(last.drop("_commit"), GROUP_PARTITION, "left")

    @property
    def group(self) -> str:
        if len(self.groups) != 1:
            raise ValueError("several groups")
        return self.groups[0]

    def topics(self) -> list[str]:
        """Subscribed topic names (metadata, a handful of rows)."""
        return [r.topic for r in self.subscriptions.select("topic").distinct().collect()]

    def readable(self, log: DataFrame) -> DataFrame:
        """The part of a log, or log stream, that may hold unread records, by a literal filter that reaches the scan.

        Groups that subscribe to a topic but have no start on it read all of it.
        """
        topics = self.topics()
        started = self.start.join(self.subscriptions, ["group_id", "topic"], "right")
        return log.where(F.col("topic").isin(topics) & unread_predicate(started))

    def current(self) -> DataFrame:
        """``start_offset``, ``start_seq``, ``position`` and ``stopped`` per group and partition.

        ``position`` is the run's last commit, or the start before there is one.
        """
        commits = self.commit_log.read().where(F.col("group_id").isin(self.groups) & (F.col("next_offset") >= 0))
        since = F.col("commit_seq") > F.coalesce("start_seq", F.lit(-1))
        run = (
            commits.join(self.start.select(*GROUP_PARTITION, "start_seq"), GROUP_PARTITION, "left")
            .groupBy(*GROUP_PARTITION)
            .agg(
                F.max_by("next_offset", F.when(since, F.col("commit_seq"))).alias("_run"),
                F.coalesce(F.max_by("metadata", "commit_seq") == F.lit(STOPPED), F.lit(False)).alias("stopped"),
            )
        )
        return self.start.join(run, GROUP_PARTITION, "full").select(
            *GROUP_PARTITION,
            "start_offset",
            F.coalesce("start_seq", F.lit(-1).cast("long")).alias("start_seq"),
            F.coalesce("_run", "start_offset").alias("position"),
            F.coalesce("stopped", F.lit(False)).alias("stopped"),
        )

    def unread(self, batch: DataFrame, current: DataFrame) -> DataFrame:
        """Records of ``batch`` per subscribed group at or after the run's start.

        Adds ``group_id``, ``start_seq``, ``position`` and ``stopped``. Of a
        stopped partition only records before its stop are left.
        """
        bound = self.row_bound or current.count()
        small = bounded_broadcast(current, bound)
        rows = batch.join(F.broadcast(self.subscriptions), "topic")
        if self.declared is not None:
            rows = rows.join(bounded_broadcast(self.declared().select(*PARTITION_KEY).distinct(), bound), PARTITION_KEY, "left_semi")
        rows = rows.join(small, GROUP_PARTITION, "left").where(
            (F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
            & (~F.coalesce("stopped", F.lit(False)) | (F.col("offset") < F.col("position")))
        )
        return latest_versions(rows.drop("start_offset"), key=["group_id"])


#: What ``unread`` adds besides the group.
MARKS = ["start_seq", "position", "stopped"]


def without_done(rows: DataFrame, done: Callable[[], DataFrame], keys: list[str]) -> DataFrame:
    """``rows`` without those before the position whose ``keys`` are among ``done()``.

    In an ordered log nothing arrives before the position, and ``done`` is not read.
    """
    late = F.coalesce(F.col("offset") < F.col("position"), F.lit(False))
    if rows.where(late).isEmpty():
        return rows
    return rows.where(~late).unionByName(rows.where(late).join(done().select(*keys).distinct(), keys, "left_anti"))


def batch_ends(rows: DataFrame) -> DataFrame:
    """One commit row per group and non-empty partition: one past the last offset done so far."""
    return rows.groupBy(*GROUP_PARTITION).agg(
        F.greatest(F.max("offset") + 1, F.max("position")).alias("next_offset"), F.max("stopped").alias("_was_stopped")
    )


READ_SCHEMA = "group_id string, topic string, partition int, start_seq long, offset long"


class AtLeastOnceRunner:
    """Process each batch for all partitions, then commit once (at least once).

    ``output(rows, batch_id)`` receives the batch's unread records. Their
    addresses are noted beside the commit log, so that records arriving out of
    order can be told from repeated ones. With ``idempotent`` output nothing is
    noted: repeated records are processed again.

    With ``stop_at_stop_record`` a partition ends at its first record whose
    value is exactly STOP: that record is processed, the commit goes through it
    and is marked stopped, and later batches and restarts leave out what
    follows it.
    """

    def __init__(
        self,
        positions: GroupPositions,
        output: Callable[[DataFrame, int], None],
        stop_at_stop_record: bool = False,
        idempotent: bool = False,
    ):
        self.positions = positions
        self.output = output
        self.stop_at_stop_record = stop_at_stop_record
        self.idempotent = idempotent
        self.read_path = positions.commit_log.path.rstrip("/") + "-read"

    def already_read(self) -> DataFrame:
        spark = self.positions.spark
        if not path_exists(spark, self.read_path):
            return spark.createDataFrame([], READ_SCHEMA)
        return spark.read.schema(READ_SCHEMA).parquet(self.read_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Output, stop offsets and batch ends all read this one cached frame.
        current = cut_lineage(self.positions.current())
        unread = self.positions.unread(batch, current).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, stops = unread, None
            if not self.idempotent:
                rows = without_done(unread, self.already_read, [*GROUP_PARTITION, "start_seq", "offset"])
            if self.stop_at_stop_record:
                stops = rows.where(is_stop("value")).groupBy(*GROUP_PARTITION).agg(F.min("offset").alias("_stop"))
                stops = cut_lineage(stops)
                rows = (
                    rows.join(bounded_broadcast(stops, stops.count()), GROUP_PARTITION, "left")
                    .where(F.col("_stop").isNull() | (F.col("offset") <= F.col("_stop")))
                    .drop("_stop")
                )
            # Fixed before the addresses are noted, since the rows depend on what is noted.
            ends = cut_lineage(batch_ends(rows))
            self.output(rows.drop(*MARKS), batch_id)
            if not self.idempotent:
                seq = F.coalesce("start_seq", F.lit(-1).cast("long")).alias("start_seq")
                rows.select(*GROUP_PARTITION, seq, "offset").write.mode("append").parquet(self.read_path)
            if stops is not None:
                stopped = F.when(F.col("_stop").isNotNull() | F.col("_was_stopped"), F.lit(STOPPED))
                ends = ends.join(stops, GROUP_PARTITION, "left").select(
                    *GROUP_PARTITION, F.coalesce(F.col("_stop") + 1, F.col("next_offset")).alias("next_offset"), stopped.alias("metadata")
                )
            self.positions.commit_log.append(ends.drop("_was_stopped"), return_rows=False)
        finally:
            unread.unpersist()


class ExactlyOnceTableRunner:
    """Stream records into an output table so each appears exactly once.

    Per batch: (1) the batch number N is one more than the group's highest
    commit number; (2) rows that the committed output has already are dropped,
    and an empty batch stops here; (3) folder ``batch=N`` of the output is
    overwritten with the rows; (4) the batch ends are committed with
    ``commit_seq = N`` and the output's path as metadata, which tells them from
    other commits of the group. Assumes one writer per output table.
    """

    def __init__(self, positions: GroupPositions, output_path: str, columns: list[str]):
        self.positions = positions
        self.output_path = output_path
        self.columns = columns

    def written(self) -> DataFrame:
        p = self.positions
        return read_committed(p.spark, self.output_path, p.commit_log, p.group, ADDRESS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        n = self.positions.commit_log.next_batch_seq(self.positions.group)
        unread = self.positions.unread(batch, cut_lineage(self.positions.current())).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = without_done(unread, self.written, ADDRESS)
            if rows.isEmpty():
                return
            ends = cut_lineage(batch_ends(rows).drop("_was_stopped").withColumn("commit_seq", F.lit(n).cast("long")))
            (
                rows.select(*self.columns)
                .withColumn("batch", F.lit(n).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(self.output_path)
            )
            self.positions.commit_log.append(ends, metadata=self.output_path, return_rows=False)
        finally:
            unread.unpersist()


def read_committed(
    spark: SparkSession, output_path: str, commit_log: CommitLog, group: str, schema: StructType
) -> DataFrame:
    """Rows of an exactly-once output table whose batch commit is saved.

    ``schema`` describes the output rows (without the batch column).
    """
    committed = (
        commit_log.history()
        .where((F.col("group_id") == group) & (F.col("metadata") == output_path))
        .select(F.col("commit_seq").alias("batch"))
        .distinct()
    )
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], schema)
    out = spark.read.parquet(output_path)
    return out.join(committed, "batch", "left_semi").select(*schema.fieldNames())


__all__ = [
    "AtLeastOnceRunner",
    "ExactlyOnceTableRunner",
    "GroupPositions",
    "STOPPED",
    "batch_ends",
    "read_committed",
    "run_stream",
]
