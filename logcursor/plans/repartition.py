"""Spreading a topic over more partitions, with its groups' positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.positions import current_commits
from logcursor.operators.records import latest_facts, latest_versions
from logcursor.operators.sequence import with_prefix
from logcursor.plans.streams import Workspace, run_commit_log
from logcursor.schema import ADDRESS, LOG_SCHEMA, PARTITION_KEY
from logcursor.sources import LogTables
from logcursor.workspace import cut_lineage

#: The new log has the log's columns, and where each record was before.
MOVED_SCHEMA = T.StructType([*LOG_SCHEMA, T.StructField("old_partition", T.IntegerType()), T.StructField("old_offset", T.LongType())])


def number_rows(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` 0, 1, 2, ... in ``order``, however many one key has.

    Rows are cut into ranges of about equal size, numbered within them, and moved
    up by what lies in the ranges before. ``order`` must tell a key's rows apart.
    The ranges are saved first, so that a lost executor cannot change them.
    """
    ranged = cut_lineage(rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(key, "_range").count().select(key, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order)) - 1
    numbered = ranged.withColumn("_within", within).join(sizes, [key, "_range"])
    return numbered.withColumn(name, F.col("_within") + F.col("_before")).drop("_range", "_before", "_within")


def moved_positions(numbered: DataFrame, current: DataFrame, partitions: int) -> DataFrame:
    """Where groups go on in the new partitions: at the first record they have not read, or at the end.

    Records that share the old and the new partition keep their order, so of
    each such pair only the first unread record counts. It is looked up per
    stretch between two groups' positions: the log is read once, whatever the
    number of groups.
    """
    stops = current.groupBy("partition").agg(F.collect_set("next_offset").alias("stops"))
    since = F.coalesce(F.array_max(F.filter("stops", lambda stop: stop <= F.col("offset"))), F.lit(-1))
    stretches = numbered.join(bounded_broadcast(stops, current.count()), "partition", "left").groupBy(*PARTITION_KEY, since.alias("since"), "new_partition")
    stretches = cut_lineage(stretches.agg(F.min("new_offset").alias("first"), (F.max("new_offset") + 1).alias("end")))
    groups = current.select("group_id", "topic").distinct()
    positions = groups.join(stretches.select(*PARTITION_KEY).distinct(), "topic").join(current, ["group_id", *PARTITION_KEY], "left")
    unread = stretches.join(positions, PARTITION_KEY).where("next_offset IS NULL OR since >= next_offset")
    unread = unread.groupBy("group_id", "new_partition").agg(F.min("first").alias("first"))
    ends = stretches.groupBy("new_partition").agg(F.max("end").alias("end"))
    every = groups.withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    moved = every.join(unread, ["group_id", "new_partition"], "left").join(ends, "new_partition", "left")
    return moved.select("group_id", "topic", F.col("new_partition").alias("partition"), F.coalesce("first", "end", F.lit(0)).alias("next_offset"))


def repartition_topic(
    spark: SparkSession,
    base_dir: str,
    topic: str = "meter-readings",
    partitions: int | None = None,
    commits_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Rewrite a topic's log for another number of partitions, by default twice as many, and move its groups along.

    A record goes where its key's CRC-32 says; one without a key stays with
    others of its partition. Each new partition is numbered without gaps in the
    order of time; records that share the old and the new partition keep their
    order even where their times do not. The new log is written to ``log_dir``,
    one folder per partition, then each group's new positions to ``commits_dir``
    (by default, both to folders of this run). No group skips an unread record;
    it may get some again. Returns where every record was and is.
    """
    t, ws = LogTables(spark, base_dir), Workspace(spark, "repartition")
    count = partitions or max(1, 2 * t.partitions.where(F.col("topic") == topic).select("partition").distinct().count())
    goes_to = F.coalesce(F.crc32("key"), F.col("partition")) % count
    path = log_dir or ws("log")
    # Read for the numbers and again for the new log; kept on disk meanwhile, dealt out by address as both need it.
    records = latest_versions(t.log.where(F.col("topic") == topic)).persist(StorageLevel.DISK_ONLY)
    try:
        places = latest_facts(records, {"time": F.col("timestamp"), "new_partition": goes_to.cast("int")}, ("value", "key"))
        reached = with_prefix(places, PARTITION_KEY, "offset", [("reached", "max", F.col("time"), True)]).drop("time")
        numbered = cut_lineage(number_rows(reached, "new_partition", ["reached", "partition", "offset"], "new_offset").drop("reached"))
        moved = records.join(numbered, ADDRESS).withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
        moved = moved.withColumnsRenamed({"new_partition": "partition", "new_offset": "offset"}).select(*MOVED_SCHEMA.fieldNames())
        moved.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset").write.partitionBy("partition").parquet(path)
    finally:
        records.unpersist()
    current = current_commits(t.commits if commits_dir is None else run_commit_log(t, ws, commits_dir).read()).where(F.col("topic") == topic)
    positions = moved_positions(numbered, cut_lineage(current.select("group_id", *PARTITION_KEY, "next_offset")), count)
    run_commit_log(t, ws, commits_dir).append(positions, metadata="repartitioned", return_rows=False)
    rows = spark.read.schema(MOVED_SCHEMA).parquet(path)
    return rows.select(
        "topic", F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"), "key", "value", "timestamp",
    )
