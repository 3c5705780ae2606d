"""Exact nearest vectors by inner product, from tiles of a matrix product.

Vectors are gathered into blocks of bounded size. Every block of queries meets
every block of vectors in one matrix product; each tile keeps the best few of
each query, and those lists are merged per query. Only blocks are copied and
only short lists are shuffled.

Defined results: vectors that are null, or hold nulls or numbers that are not
finite, take no part; rows that repeat an id, or an id and its vector, are
candidates and queries of their own, each with its own ranks; vectors of different lengths are never compared; equal scores go to the smaller
id. Scores beyond 64 bits are not supported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

BLOCK_ROWS = 2048


def usable_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id``, ``vector`` (the components times ``scale``, rounded down) and ``mark``, which tells vectors of one id apart."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = rows.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = whole.select("vec_id", numbers.alias("vector")).withColumn("mark", F.xxhash64("vector"))
    copy = F.row_number().over(Window.partitionBy("vec_id", "mark").orderBy("vector"))
    return vectors.withColumn("mark", F.xxhash64("mark", copy))


def blocks(vectors: DataFrame) -> DataFrame:
    """One row per block: the vectors' length, their ids in order, their marks and the matrix."""

    def work(batches):
        waiting: dict[int, tuple[list, list, list]] = {}

        def block(width, ids, marks, rows):
            order = np.argsort(ids, kind="stable")
            matrix = np.array(rows, np.float64).reshape(len(rows), width)[order]
            ids, marks = (np.array(c, np.int64)[order].tobytes() for c in (ids, marks))
            return pa.RecordBatch.from_pydict({"width": [width], "ids": [ids], "marks": [marks], "matrix": [matrix.tobytes()]})

        for batch in batches:
            for vec_id, mark, vector in zip(batch.column("vec_id").to_pylist(), batch.column("mark").to_pylist(), batch.column("vector").to_numpy(zero_copy_only=False), strict=True):
                ids, marks, rows = waiting.setdefault(len(vector), ([], [], []))
                ids.append(vec_id)
                marks.append(mark)
                rows.append(vector)
                if len(ids) == BLOCK_ROWS:
                    yield block(len(vector), *waiting.pop(len(vector)))
        for width, held in waiting.items():
            yield block(width, *held)

    return vectors.mapInArrow(work, "width long, ids binary, marks binary, matrix binary")


def best_of_tile(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, count: int):
    """For each query, places and scores of its best vectors in this tile, its ``own`` row last."""
    small = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1]) < 2**52
    scores = (queries @ vectors.T).astype(np.int64) if small else queries.astype(np.int64) @ vectors.T.astype(np.int64)
    scores[own] = np.iinfo(np.int64).min
    # Ids are in order, so a stable sort of falling scores gives ties to the smaller id.
    if scores.shape[1] > 4 * count:
        floor = np.partition(scores, -count, axis=1)[:, -count]
        for q, row in enumerate(scores):
            places = np.flatnonzero(row >= floor[q])
            yield q, places[np.argsort(-row[places], kind="stable")[:count]], row
    else:
        for q, row in enumerate(scores):
            yield q, np.argsort(-row, kind="stable")[:count], row


def nearest(rows: DataFrame, is_query: Column, vector: str = "embedding", count: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``count`` best vectors for each query.

    Queries are the rows of which ``is_query`` (over ``vec_id``) holds; every
    other row is a candidate for each of them.
    """
    vectors = usable_vectors(rows, vector, scale)
    candidates = blocks(vectors)
    chosen = vectors.filter(is_query)
    queries = blocks(chosen.repartition(chosen.count() // BLOCK_ROWS + 1))
    # Copies of the query blocks go where the vector blocks are: one for each of a number of shards.
    shards = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left = candidates.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    right = queries.select("width", F.col("ids").alias("query_ids"), F.col("marks").alias("query_marks"), F.col("matrix").alias("queries"), every.alias("shard"))

    def tiles(batches):
        for batch in batches:
            for tile in batch.to_pylist():
                ids, query_ids = np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["query_ids"], np.int64)
                marks, query_marks = np.frombuffer(tile["marks"], np.int64), np.frombuffer(tile["query_marks"], np.int64)
                own = (query_ids[:, None] == ids) & (query_marks[:, None] == marks)
                vectors = np.frombuffer(tile["matrix"]).reshape(len(ids), tile["width"])
                queries = np.frombuffer(tile["queries"]).reshape(len(query_ids), tile["width"])
                best = best_of_tile(queries, vectors, own, count)
                found = [(np.full(len(p), q), p, row[p]) for q, p, row in best]
                query, place, score = (np.concatenate(c) for c in zip(*found, strict=True))
                other = ~own[query, place]
                query, place, score = query[other], place[other], score[other]
                columns = {"query_id": query_ids[query], "query_mark": query_marks[query], "vec_id": ids[place], "score": score}
                yield pa.RecordBatch.from_pydict(columns)

    # The copies are many times larger than the rows they come from, by which Spark would judge whether they can be broadcast.
    lists = left.join(right.hint("merge"), ["shard", "width"]).select("width", "ids", "marks", "matrix", "query_ids", "query_marks", "queries")
    lists = lists.mapInArrow(tiles, "query_id long, query_mark long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_mark").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
