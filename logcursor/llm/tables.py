"""Shared steps of the corpus operators: reading tables, labelled samples, result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that a task turns into Python objects at a time.
SLICE_ROWS = 512


#: What this process keeps for its next tasks, by the function that made it and what it was given.
kept: dict = {}


def keep_in_process(make: Callable, given: str):
    """``make(given)``, once for all tasks that a Python process runs with it.

    One such thing is kept at a time. Tasks that gather much of their own call
    ``kept.clear()`` first: Spark reuses the process for other jobs, and what one
    of them left behind would take memory from the next.
    """
    if (make, given) not in kept:
        kept.clear()
        kept[make, given] = make(given)
    return kept[make, given]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold, from 0, that a document belongs to: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``text`` and ``label`` of at most ``bound`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label are left out; of several labels for one id
    the greatest counts. Only the chosen ids and labels are broadcast, so their
    number never exceeds ``bound``.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    parts = 1 << 24
    # Aim a little below the bound, so that the limit has nothing to cut.
    share = min(parts, int(parts * 0.95 * bound / max(1, known.count())))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share).limit(bound)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def text_udf(make: Callable[[], Callable[[list], list]], result: str, kind: pa.DataType):
    """A column function over text: ``make`` sets up a task, what it returns maps a list of texts.

    ``result`` and ``kind`` are the same type, for Spark and for Arrow. Texts
    arrive whole, a few hundred at a time.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            done: list = []
            for at in range(0, len(batch), SLICE_ROWS):
                done.extend(work(batch.slice(at, SLICE_ROWS).to_pylist()))
            yield pa.array(done, kind)

    return F.arrow_udf(apply, result)
