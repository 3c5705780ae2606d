"""An append-only commits table: the authority on where each group stands.

Each append is one small file (the rows are coalesced to one task), so a
commit is one write whatever the number of partitions. The highest
``commit_seq`` per group and partition is the current position.

Small files add up, so the log can be compacted. Files are never changed or
deleted, which is what lets groups commit and read meanwhile: a compaction
writes the commits that still matter into one file, all others into an archive,
and then publishes both with the list of files that they stand for. From then
on, readers leave those files alone.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcursor.operators.positions import current_commits
from logcursor.schema import COMMIT_SCHEMA, GROUP_PARTITION, PARTITION_KEY
from logcursor.sources.tables import list_files, path_exists
from logcursor.workspace import cut_lineage


VERSION_SCHEMA = "version long, run string"


class CommitLog:
    """A Parquet folder of commit rows with the commits schema.

    Compacted versions are kept beside it, in ``<path>-versions``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _beside(self, *names: str) -> str:
        return posixpath.join(self.path.rstrip("/") + "-versions", *names)

    def _versions(self) -> list:
        """Number and run of every published compaction, oldest first."""
        if not path_exists(self.spark, self._beside("published")):
            return []
        return sorted(self.spark.read.schema(VERSION_SCHEMA).parquet(self._beside("published")).collect())

    def _new_files(self, versions: list, present: list[str]) -> list[str]:
        """Those of the log's files that the last published compaction does not stand for."""
        if not versions:
            return present
        done = {r.file for r in self.spark.read.schema("file string").parquet(self._beside("files", versions[-1].run)).collect()}
        return [f for f in present if posixpath.basename(f) not in done]

    def _live(self, versions: list, new_files: list[str]) -> DataFrame:
        reader = self.spark.read.schema(COMMIT_SCHEMA)
        return reader.parquet(self._beside("kept", versions[-1].run), *new_files)

    def read(self) -> DataFrame:
        """The live log: every group's current position, and all commits since the last compaction."""
        versions = self._versions()
        if versions:
            return self._live(versions, self._new_files(versions, list_files(self.spark, self.path)))
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)

    def archive(self) -> DataFrame:
        """Commits that compactions have taken out of the live log, each once."""
        folders = [self._beside("archived", v.run) for v in self._versions()]
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def history(self) -> DataFrame:
        """All commits ever made, archived ones included."""
        return self.read().unionByName(self.archive()) if self._versions() else self.read()

    def compact(self) -> bool:
        """Leave the commits that say where groups stand, and archive the others; whether there was anything to do.

        Per group and partition the current commit stays, and the last one of
        all, which gives the next free number. Commits appended meanwhile are in
        files that this compaction does not stand for. A crash before the last
        write leaves the log as it was. One compaction at a time.
        """
        versions = self._versions()
        present = list_files(self.spark, self.path)
        files = self._new_files(versions, present)
        if not files:
            return False
        rows = self._live(versions, files) if versions else self.spark.read.schema(COMMIT_SCHEMA).parquet(*files)
        rows = cut_lineage(rows.dropDuplicates([*GROUP_PARTITION, "commit_seq"]))
        usable = F.when(F.col("next_offset") >= 0, F.col("commit_seq"))
        last = rows.groupBy(*GROUP_PARTITION).agg(F.max("commit_seq").alias("_last"), F.max(usable).alias("_current"))
        marked = rows.join(last, GROUP_PARTITION).withColumn(
            "_keep", (F.col("commit_seq") == F.col("_last")) | F.coalesce(F.col("commit_seq") == F.col("_current"), F.lit(False))
        )
        run, columns = uuid.uuid4().hex, COMMIT_SCHEMA.fieldNames()
        marked.where("_keep").select(*columns).coalesce(1).write.parquet(self._beside("kept", run))
        # A copy of a commit may land after the commit was archived.
        known = self.archive().select(*GROUP_PARTITION, "commit_seq")
        old = marked.where("NOT _keep").select(*columns).join(known, [*GROUP_PARTITION, "commit_seq"], "left_anti")
        old.select(*columns).write.parquet(self._beside("archived", run))
        covered = self.spark.createDataFrame([(posixpath.basename(f),) for f in present], "file string")
        covered.coalesce(1).write.parquet(self._beside("files", run))
        number = versions[-1].version + 1 if versions else 1
        self.spark.createDataFrame([(number, run)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(self._beside("published"))
        return True

    def current(self, group: str | Column | None = None) -> DataFrame:
        """Current positions (``current_commits``), optionally of one group."""
        commits = self.read()
        if group is not None:
            commits = commits.where(F.col("group_id") == group)
        return current_commits(commits)

    def last(self, group: str) -> DataFrame:
        """Per partition, a group's current ``next_offset``, if it has one, and its highest ``commit_seq``."""
        usable = F.when(F.col("next_offset") >= 0, F.col("commit_seq"))
        commits = self.read().where(F.col("group_id") == group)
        return commits.groupBy(*PARTITION_KEY).agg(F.max_by("next_offset", usable).alias("next_offset"), F.max("commit_seq").alias("commit_seq"))

    def next_batch_seq(self, group: str) -> int:
        """One more than the group's highest ``commit_seq`` on any partition."""
        top = self.read().where(F.col("group_id") == group).agg(F.max("commit_seq")).first()[0]
        return 1 if top is None else int(top) + 1

    def seed(self, commits: DataFrame) -> "CommitLog":
        """Start this log as a copy of existing commit rows (one parallel write)."""
        commits.select(*COMMIT_SCHEMA.fieldNames()).write.mode("append").parquet(self.path)
        return self

    def append(
        self, rows: DataFrame, metadata: str | None = None, single_file: bool = True, return_rows: bool = True
    ) -> DataFrame | None:
        """Append commit rows and return exactly the rows written.

        ``rows`` has ``group_id, topic, partition, next_offset`` and optionally
        ``commit_seq``; without it each row gets one more than the highest
        ``commit_seq`` of its group and partition (rows with -1 included).
        The rows are materialised once, so the returned frame does not change
        when the log grows. A failed write raises. ``single_file=False`` lets
        every task write its share (for large appends such as per-record
        commits). With ``return_rows=False`` nothing is materialised or
        returned, saving a pass when the caller does not need the rows.
        """
        if "commit_seq" not in rows.columns:
            top = self.read().groupBy(*GROUP_PARTITION).agg(F.max("commit_seq").alias("_top"))
            rows = rows.join(top, GROUP_PARTITION, "left").withColumn(
                "commit_seq", F.coalesce(F.col("_top"), F.lit(0).cast("long")) + 1
            )
        if "metadata" in rows.columns and metadata is None:
            meta = F.col("metadata")
        else:
            meta = F.lit(metadata).cast("string")
        out = rows.select(
            "group_id",
            "topic",
            F.col("partition").cast("int").alias("partition"),
            F.col("next_offset").cast("long").alias("next_offset"),
            F.col("commit_seq").cast("long").alias("commit_seq"),
            F.localtimestamp().alias("committed_at"),
            meta.alias("metadata"),
        )
        if return_rows:
            out = cut_lineage(out)
        (out.coalesce(1) if single_file else out).write.mode("append").parquet(self.path)
        return out if return_rows else None
