"""Records that a group did not acknowledge in time, reported while log and acknowledgements stream in.

Records and acknowledgements arrive in one stream, in any order. Each batch
saves what it brings and looks again at whatever it may have changed: records
or acknowledgements that are new, records whose deadline the group's clock has
just passed, and the records of a partition that a group starts to acknowledge.
Only changes of a verdict are written, so that nothing is reported twice, and a
report is taken back when a timely acknowledgement arrives after all.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcursor.functions import NO_TIME_SET
from logcursor.operators.joins import bounded_broadcast
from logcursor.plans.streams import Workspace
from logcursor.schema import ACK_SCHEMA, ADDRESS, GROUP_PARTITION, LOG_SCHEMA
from logcursor.sources import LogTables
from logcursor.sources.tables import path_exists, stream_parquet
from logcursor.streaming.runner import run_stream
from logcursor.workspace import cut_lineage

OWED = [*GROUP_PARTITION, "offset"]
ADDRESS_FIELDS = [LOG_SCHEMA[c] for c in ADDRESS]
TIMES = T.StructType([*ADDRESS_FIELDS, LOG_SCHEMA["timestamp"]])
ACKS = T.StructType([ACK_SCHEMA[c] for c in (*OWED, "acked_at")])
CLOCKS = T.StructType([ACK_SCHEMA[c] for c in (*GROUP_PARTITION, "acked_at")])
REPORTS = T.StructType([*(ACK_SCHEMA[c] for c in OWED), T.StructField("deadline", T.TimestampNTZType()), T.StructField("missed", T.BooleanType())])


class AckWatch:
    """A ``foreachBatch`` step that keeps the reports of missed acknowledgements up to date in ``path``.

    Batches hold records (without ``acked_at``) and acknowledgements. Every
    batch writes into folders of its own, which one last small file makes
    visible together. One writer per folder.
    """

    def __init__(self, spark: SparkSession, path: str, seconds: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.allowed = F.expr(f"INTERVAL {int(seconds)} SECONDS")

    def steps(self) -> DataFrame:
        path = posixpath.join(self.path, "saved")
        schema = "n long, save string"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """What all saved batches have added to a table, with their numbers ``n``."""
        whole = T.StructType([*schema.fields, T.StructField("n", T.LongType()), T.StructField("save", T.StringType())])
        path = posixpath.join(self.path, name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], whole).drop("save")
        return self.spark.read.schema(whole).parquet(path).join(self.steps().select("save"), "save", "left_semi").drop("save")

    def save(self, tables: dict[str, DataFrame]) -> None:
        n, save = (self.steps().agg(F.max("n")).first()[0] or 0) + 1, uuid.uuid4().hex
        for name, table in tables.items():
            table.write.parquet(posixpath.join(self.path, name, f"n={n}", f"save={save}"))
        self.spark.createDataFrame([(n, save)], "n long, save string").coalesce(1).write.mode("append").parquet(posixpath.join(self.path, "saved"))

    def verdicts(self) -> DataFrame:
        """The last word on every record that was ever reported."""
        last = self.read("reports", REPORTS).groupBy(*OWED).agg(F.max_by(F.struct("deadline", "missed"), "n").alias("last"))
        return last.select(*OWED, "last.*")

    def clocks(self, new: DataFrame) -> DataFrame:
        """Per group and partition with acknowledgements: the group's time on the topic ``before`` and after the batch (``now``).

        ``before`` is NULL where the group had not acknowledged anything on the partition.
        """
        old = self.read("clocks", CLOCKS)
        every = old.select(*CLOCKS.fieldNames(), F.lit(True).alias("old")).unionByName(new.withColumn("old", F.lit(False)))
        topic = every.groupBy("group_id", "topic").agg(F.max("acked_at").alias("now"), F.max(F.when(F.col("old"), F.col("acked_at"))).alias("before"))
        partition = every.groupBy(*GROUP_PARTITION).agg(F.max("old").alias("old"))
        return partition.join(topic, ["group_id", "topic"]).select(*GROUP_PARTITION, "now", F.when(F.col("old"), F.col("before")).alias("before"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        is_ack = F.col("acked_at").isNotNull()
        times = cut_lineage(batch.where(~is_ack).groupBy(*ADDRESS).agg(F.max("timestamp").alias("timestamp")))
        acks = cut_lineage(batch.where(is_ack).groupBy(*OWED).agg(F.min("acked_at").alias("acked_at")))
        latest = batch.where(is_ack).groupBy(*GROUP_PARTITION).agg(F.max("acked_at").alias("acked_at"))
        latest = cut_lineage(latest)
        clocks = cut_lineage(self.clocks(latest))
        small = bounded_broadcast(clocks, clocks.count())

        old_times = self.read("times", TIMES)
        deadline = F.col("timestamp") + self.allowed
        # Row groups of records that were due before the batch are skipped, unless a group is new on a partition.
        since, fresh = clocks.agg(F.min("before"), F.max(F.col("before").isNull())).first()
        due = old_times if fresh or since is None else old_times.where(F.col("timestamp") >= F.lit(since).cast("timestamp_ntz") - self.allowed)
        due = due.join(small, ["topic", "partition"]).where((deadline < F.col("now")) & (F.col("before").isNull() | (deadline >= F.col("before"))))
        touched = times.select(*ADDRESS).join(small, ["topic", "partition"]).select(*OWED)
        asked = cut_lineage(due.select(*OWED).unionByName(touched).unionByName(acks.select(*OWED)).distinct())

        n_asked, first, last = asked.agg(F.count("*"), F.min("offset"), F.max("offset")).first()
        near = F.col("offset").between(first, last)
        if n_asked:
            time = old_times.drop("n").where(near).unionByName(times).groupBy(*ADDRESS).agg(F.max("timestamp").alias("timestamp"))
            ack = self.read("acks", ACKS).drop("n").where(near).unionByName(acks).groupBy(*OWED).agg(F.min("acked_at").alias("acked_at"))
            verdict = asked.join(time, ADDRESS).join(ack, OWED, "left").join(small.drop("before"), GROUP_PARTITION)
            timed = F.col("timestamp") != F.lit(NO_TIME_SET).cast("timestamp_ntz")
            late = timed & (deadline < F.col("now")) & (F.col("acked_at").isNull() | (F.col("acked_at") > deadline))
            verdict = verdict.select(*OWED, deadline.alias("deadline"), late.alias("missed"))
        else:
            verdict = self.spark.createDataFrame([], REPORTS)
        said = self.verdicts().where(near).select(*OWED, F.struct("deadline", "missed").alias("said"))
        changed = verdict.join(said, OWED, "left").where(
            F.when(F.col("missed"), ~F.col("said").eqNullSafe(F.struct("deadline", "missed"))).otherwise(F.coalesce("said.missed", F.lit(False)))
        )
        self.save({"reports": changed.drop("said"), "times": times, "acks": acks, "clocks": latest})


def missed_acks(watch: AckWatch) -> DataFrame:
    """The records reported as missed, as things stand."""
    return watch.verdicts().where("missed").drop("missed")


def missed_ack_stream(
    spark: SparkSession,
    base_dir: str,
    seconds: int = 60,
    max_files_per_trigger: int | None = None,
    work_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Report every record that a group has not acknowledged within ``seconds`` of the record's time.

    A group owes acknowledgements for all records of the partitions on which it
    has any. Its clock is the latest acknowledgement it has made on the topic;
    records without a time are left out. Passing ``work_dir`` of an earlier run
    resumes it.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "missed-acks", root=work_dir)
    log = t.stream_log(max_files_per_trigger).select(*TIMES.fieldNames())
    acks = stream_parquet(spark, t.path("acks"), ACK_SCHEMA, max_files_per_trigger).select(*ACKS.fieldNames())
    watch = AckWatch(spark, ws("watch"), seconds)
    run_stream(log.unionByName(acks, allowMissingColumns=True), watch, checkpoint_dir or ws("checkpoint"))
    return missed_acks(watch)


MISSED_ACK_SQL = """WITH rec AS (
    SELECT topic, "partition", "offset", max("timestamp") AS ts FROM log_records GROUP BY ALL
    HAVING max("timestamp") <> TIMESTAMP '1969-12-31 23:59:59.999'),
clock AS (SELECT group_id, topic, max(acked_at) AS now FROM acks GROUP BY ALL),
owes AS (SELECT DISTINCT group_id, topic, "partition" FROM acks)
SELECT o.group_id, topic, "partition", r."offset", r.ts + INTERVAL 60 SECOND AS deadline
FROM owes o JOIN clock USING (group_id, topic) JOIN rec r USING (topic, "partition")
WHERE r.ts + INTERVAL 60 SECOND < clock.now AND NOT EXISTS (
    SELECT 1 FROM acks a WHERE a.group_id = o.group_id AND a.topic = r.topic AND a."partition" = r."partition"
      AND a."offset" = r."offset" AND a.acked_at <= r.ts + INTERVAL 60 SECOND)"""
