"""Results and offsets in one database transaction per log partition and batch.

Executors write: each Spark task holds whole log partitions of a batch (rows
are clustered by ``topic, partition`` and sorted by offset), and for each one
opens a transaction that moves the stored offset from the batch start to the
batch end with a compare-and-set and inserts the results. Either both land or
neither does, so replays and retries change nothing:

* the stored offset equals the batch start: update it and insert the rows;
* it is already at or past the batch end: the batch was stored, skip it;
* anything else (a gap) raises, because records would be lost.

The database is reached through a DB-API ``connect`` callable that must work
on every executor (a shared database on a cluster). The default SQLite file
is shared only by processes of one machine and suits local runs and tests.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from logcursor.functions import decode_utf8
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.records import latest_versions
from logcursor.schema import PARTITION_KEY
from logcursor.workspace import cut_lineage

OFFSETS_DDL = (
    'CREATE TABLE IF NOT EXISTS offsets (topic TEXT NOT NULL, "partition" INTEGER NOT NULL, '
    'next_offset INTEGER NOT NULL, PRIMARY KEY (topic, "partition"))'
)
RESULTS_DDL = (
    'CREATE TABLE IF NOT EXISTS results (topic TEXT NOT NULL, "partition" INTEGER NOT NULL, '
    '"offset" INTEGER NOT NULL, value TEXT, PRIMARY KEY (topic, "partition", "offset"))'
)


STARTS_DDL = (
    'CREATE TABLE IF NOT EXISTS starts (topic TEXT NOT NULL, "partition" INTEGER NOT NULL, '
    'start_offset INTEGER NOT NULL, PRIMARY KEY (topic, "partition"))'
)
# Records may arrive after the stored offset has passed them, and again after a replay.
INSERT_RESULTS = (
    'INSERT INTO results (topic, "partition", "offset", value) VALUES (?, ?, ?, ?) ON CONFLICT DO NOTHING'
)


class BatchGapError(RuntimeError):
    """A batch does not start where the stored offset says the partition is."""


def sqlite_connector(path: str) -> Callable[[], sqlite3.Connection]:
    """A picklable ``connect`` for a SQLite file (single-machine use)."""

    def connect() -> sqlite3.Connection:
        con = sqlite3.connect(path, timeout=120, isolation_level=None)
        con.execute(OFFSETS_DDL)
        con.execute(RESULTS_DDL)
        con.execute(STARTS_DDL)
        return con

    return connect


def store_partition_batch(con, topic: str, partition: int, start: int, end: int, rows: Iterable[tuple]) -> str:
    """Store one log partition's batch ``[start, end)`` in one transaction.

    Returns ``stored`` or ``skipped`` (already stored); raises ``BatchGapError``
    when the stored offset lies before ``start``.
    """
    con.execute("BEGIN IMMEDIATE")
    try:
        cur = con.execute(
            'UPDATE offsets SET next_offset = ? WHERE topic = ? AND "partition" = ? AND next_offset = ?',
            (end, topic, partition, start),
        )
        if cur.rowcount == 1:
            con.executemany(INSERT_RESULTS, rows)
            con.execute("COMMIT")
            return "stored"
        found = con.execute(
            'SELECT next_offset FROM offsets WHERE topic = ? AND "partition" = ?', (topic, partition)
        ).fetchone()
        if found is None:
            # A partition seen for the first time starts at its first record.
            con.execute(
                'INSERT INTO offsets (topic, "partition", next_offset) VALUES (?, ?, ?)', (topic, partition, end)
            )
            con.executemany(INSERT_RESULTS, rows)
            con.execute("COMMIT")
            return "stored"
        con.execute("ROLLBACK")
    except BaseException:
        con.execute("ROLLBACK")
        raise
    if found[0] >= end:
        return "skipped"
    raise BatchGapError(f"{topic}/{partition}: stored offset {found} does not match batch [{start}, {end})")


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _store_partitions(connect: Callable) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Store rows sorted by (topic, partition, offset), one transaction per log partition.

    Rows are inserted as they arrive, so a partition's batch is never held in memory.
    """
    columns = ["topic", "partition", "from_offset", "until_offset", "offset", "value"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        con = connect()
        rows = (row for pdf in batches for row in zip(*(pdf[c].astype(object).where(pdf[c].notna(), None) for c in columns)))
        out = []
        try:
            for (topic, partition, start, end), part in groupby(rows, key=lambda r: r[:4]):
                values = ((topic, partition, offset, value) for *_, offset, value in part)
                out.append((topic, partition, start, end, store_partition_batch(con, topic, partition, start, end, values)))
            yield pd.DataFrame(out, columns=STATUS_SCHEMA.fieldNames())
        finally:
            con.close()

    return run


def seed_offsets(positions: DataFrame, connect: Callable) -> None:
    """Insert starting offsets (``topic, partition, next_offset``) not yet stored, on an executor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        con = connect()
        n = 0
        try:
            for pdf in batches:
                rows = list(zip(pdf["topic"], pdf["partition"].astype(int), pdf["next_offset"].astype("int64")))
                con.execute("BEGIN IMMEDIATE")
                con.executemany(
                    'INSERT OR IGNORE INTO offsets (topic, "partition", next_offset) VALUES (?, ?, ?)',
                    [(t, int(p), int(o)) for t, p, o in rows],
                )
                con.executemany(
                    'INSERT OR IGNORE INTO starts (topic, "partition", start_offset) VALUES (?, ?, ?)',
                    [(t, int(p), int(o)) for t, p, o in rows],
                )
                con.execute("COMMIT")
                n += len(rows)
        finally:
            con.close()
        yield pd.DataFrame({"n": [n]})

    positions.select("topic", "partition", "next_offset").coalesce(1).mapInPandas(run, "n long").collect()


def stored_offsets(spark: SparkSession, partitions: DataFrame, connect: Callable) -> DataFrame:
    """The stored offsets of ``partitions``, read by executors (one query per task)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        con = connect()
        try:
            for pdf in batches:
                out = []
                for t, p in zip(pdf["topic"], pdf["partition"]):
                    row = con.execute(
                        'SELECT next_offset, coalesce(start_offset, 0) FROM offsets LEFT JOIN starts USING (topic, "partition")'
                        ' WHERE topic = ? AND "partition" = ?',
                        (t, int(p)),
                    ).fetchone()
                    if row is not None:
                        out.append((t, int(p), int(row[0]), int(row[1])))
                yield pd.DataFrame(out, columns=["topic", "partition", "stored_offset", "start_offset"])
        finally:
            con.close()

    return partitions.select(*PARTITION_KEY).mapInPandas(
        run, "topic string, partition int, stored_offset long, start_offset long"
    )


def read_results(partitions: DataFrame, connect: Callable) -> DataFrame:
    """Stored results, read in parallel: each task reads the log partitions it is given."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        con = connect()
        try:
            for pdf in batches:
                for t, p in zip(pdf["topic"], pdf["partition"]):
                    rows = con.execute(
                        'SELECT topic, "partition", "offset", value FROM results WHERE topic = ? AND "partition" = ?',
                        (t, int(p)),
                    )
                    while part := rows.fetchmany(10_000):
                        yield pd.DataFrame(part, columns=["topic", "partition", "offset", "value"])
        finally:
            con.close()

    return partitions.select(*PARTITION_KEY).distinct().mapInPandas(
        run, "topic string, partition int, offset long, value string"
    )


class TransactionalPartitionRunner:
    """``foreachBatch`` step storing each log partition's batch in one transaction.

    Rows before a partition's start are dropped. The batch range of each
    partition runs from its stored offset to one past the last record read so
    far, and the executors store rows and offsets together. Records that arrive
    after the stored offset has passed them are added; those stored already are
    left alone. Nothing is collected to the driver.
    """

    def __init__(self, spark: SparkSession, connect: Callable, topics: list[str]):
        self.spark = spark
        self.connect = connect
        self.topics = topics

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        recs = latest_versions(batch.where(F.col("topic").isin(self.topics))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.store(recs)
        finally:
            recs.unpersist()

    def store(self, recs: DataFrame) -> None:
        parts = recs.select(*PARTITION_KEY).distinct()
        # Fixed once per batch, so task retries see the offsets the batch started from.
        stored = cut_lineage(stored_offsets(self.spark, parts, self.connect))
        rows = recs.join(bounded_broadcast(stored, stored.count()), PARTITION_KEY, "left").where(
            F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
        )
        ranges = cut_lineage(
            rows.groupBy(*PARTITION_KEY).agg(
                F.coalesce(F.first("stored_offset"), F.min("offset")).alias("from_offset"),
                F.greatest(F.max("offset") + 1, F.first("stored_offset")).alias("until_offset"),
            )
        )
        prepared = (
            rows.join(bounded_broadcast(ranges, ranges.count()), PARTITION_KEY)
            .select(*PARTITION_KEY, "offset", decode_utf8("value").alias("value"), "from_offset", "until_offset")
            .repartition(*PARTITION_KEY)
            .sortWithinPartitions(*PARTITION_KEY, "offset")
        )
        # One status row per stored log partition; counting runs the writes.
        prepared.mapInPandas(_store_partitions(self.connect), STATUS_SCHEMA).count()
