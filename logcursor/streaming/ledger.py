"""Saving each batch's records, all that is made from them, and the group's progress in one step.

A ledger keeps the records that a stream job has handled. That lets the job take
records in any order, tell repeated ones from new ones after a crash or with a
lost checkpoint, and notice when a record it has handled arrives again in a
later version.

Each batch is written into folders of its own, which nothing else ever writes
to. One commit file then names them and moves the group's positions, so that
readers see all of a batch or nothing. One writer per ledger.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from logcursor.operators.joins import bounded_broadcast
from logcursor.schema import ADDRESS, LOG_SCHEMA
from logcursor.sources.tables import path_exists
from logcursor.streaming.runner import GroupPositions, batch_ends
from logcursor.workspace import cut_lineage

#: What user functions see of a record.
RECORD = T.StructType([LOG_SCHEMA[c] for c in ("topic", "partition", "offset", "key", "value", "timestamp")])
#: A handled record: also the version that it replaces, where an earlier batch had one.
HANDLED = T.StructType(
    [
        *RECORD.fields,
        T.StructField("replaces", T.BooleanType()),
        T.StructField("old_value", T.BinaryType()),
        T.StructField("old_timestamp", T.TimestampNTZType()),
    ]
)


class LedgerRunner:
    """A ``foreachBatch`` step that saves a group's new records and the tables made from them.

    ``make`` gets the batch's records (``HANDLED``), one per address, none of
    them handled before in this version, and returns the tables to save by name.
    """

    def __init__(self, positions: GroupPositions, path: str, make: Callable[[DataFrame], dict[str, DataFrame]]):
        self.positions = positions
        self.path = path.rstrip("/")
        self.make = make

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """A saved table with the number ``n`` of the batch that each row comes from."""
        spark, path = self.positions.spark, posixpath.join(self.path, name)
        whole = T.StructType([*schema.fields, T.StructField("n", T.LongType()), T.StructField("save", T.StringType())])
        if not path_exists(spark, path):
            return spark.createDataFrame([], whole).drop("save")
        commits = self.positions.commit_log.history().where(F.col("group_id") == self.positions.group)
        saves = commits.where(F.startswith("metadata", F.lit(f"{self.path}#"))).select(F.substring_index("metadata", "#", -1).alias("save")).distinct()
        return spark.read.schema(whole).parquet(path).join(saves, "save", "left_semi").drop("save")

    def handled(self) -> DataFrame:
        return self.read("records", HANDLED)

    def new_records(self, unread: DataFrame) -> DataFrame:
        """``unread`` without records that are in the ledger in the same or a later version.

        In an ordered log nothing arrives before the group's position, and the
        ledger is not read; otherwise only its part between the first and last
        such offset is.
        """
        late = F.coalesce(F.col("offset") < F.col("position"), F.lit(False))
        n_late, first, last = unread.where(late).agg(F.count("*"), F.min("offset"), F.max("offset")).first()
        if not n_late:
            none = {"replaces": F.lit(False), "old_value": F.lit(None).cast("binary"), "old_timestamp": F.lit(None).cast("timestamp_ntz")}
            return unread.withColumns(none)
        asked = bounded_broadcast(unread.where(late).select(*ADDRESS), n_late)
        before = self.handled().where(F.col("offset").between(first, last)).join(asked, ADDRESS, "left_semi")
        before = before.groupBy(*ADDRESS).agg(F.max(F.struct("timestamp", "value")).alias("old"))
        rows = unread.join(before, ADDRESS, "left").withColumns(
            {"replaces": F.col("old").isNotNull(), "old_value": F.col("old.value"), "old_timestamp": F.col("old.timestamp")}
        )
        greater = F.coalesce(F.col("value") > F.col("old_value"), F.col("value").isNotNull() & F.col("old_value").isNull())
        newer = (F.col("timestamp") > F.col("old_timestamp")) | ((F.col("timestamp") == F.col("old_timestamp")) & greater)
        return rows.where(~F.col("replaces") | newer).drop("old")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log, spark = self.positions.commit_log, self.positions.spark
        n = log.next_batch_seq(self.positions.group)
        unread = self.positions.unread(batch, cut_lineage(self.positions.current())).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = self.new_records(unread)
            ends = cut_lineage(batch_ends(rows).drop("_was_stopped").withColumn("commit_seq", F.lit(n).cast("long")))
            if ends.isEmpty():
                return
            save = uuid.uuid4().hex
            folder = posixpath.join("{}", f"n={n}", f"save={save}")
            records = posixpath.join(self.path, folder.format("records"))
            rows.select(*HANDLED.fieldNames()).write.parquet(records)
            for name, table in self.make(spark.read.schema(HANDLED).parquet(records)).items():
                table.write.parquet(posixpath.join(self.path, folder.format(name)))
            log.append(ends, metadata=f"{self.path}#{save}", return_rows=False)
        finally:
            unread.unpersist()
