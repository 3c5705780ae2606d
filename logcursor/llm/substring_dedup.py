"""Removal of passages that an earlier document already has.

A window is a fixed number of consecutive words. A word goes if it lies in a
window whose words also occur, in the same order, in a document with a smaller
id.

Windows are first dealt out by the smallest hash of the short word groups in
them: equal windows have equal smallest groups, and neighbouring windows mostly
share theirs, so that a document falls into a few runs of windows. Runs whose
group occurs in one document only are unique and drop out, and those whose group
has the same words around it everywhere need no search. The other distinct runs
go to shards of bounded size. Each shard builds a compressed
full-text index of its runs and searches all of them backwards, which gives
every window the smallest document that has it. A word group with very many
different runs around it is spread over several shards; their windows are then
brought together by fingerprint.

Defined results: a null text counts as empty; repeats within one document stay;
rows that repeat an id neither cut each other nor mix; a row without an id is
left whole and cuts none. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcursor.llm.fm_index import PassageIndex
from logcursor.llm.tables import SLICE_ROWS
from logcursor.workspace import cut_lineage

GROUP_WORDS = 8
#: Windows in a run, at most: one bit each in a long.
RUN_WINDOWS = 48
#: Runs in a shard, about; with 60 to 100 words each this bounds a task's index.
SHARD_RUNS = 4_000
WORD_CACHE = 500_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > WORD_CACHE:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        return np.array([self[w] for w in split_words(text)], np.uint64)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ value >> np.uint64(29)


class Prints:
    """Fingerprints of any stretches of a sequence of word hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.back = np.cumprod(np.full(len(words) + 1, INVERSE), dtype=np.uint64) * BASE
        power = np.cumprod(np.full(len(words), BASE), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power, dtype=np.uint64)])

    def of(self, start: np.ndarray, size) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.back[start])


def runs_of(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, word group and content of each run."""
    windows = len(words) - window + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4
    group = min(GROUP_WORDS, window)
    prints = Prints(words)
    groups = prints.of(np.arange(len(words) - group + 1), group)
    least = np.lib.stride_tricks.sliding_window_view(groups, window - group + 1).min(1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(first, append=windows)
    pieces = -(-sizes // RUN_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first, pieces) + nth * RUN_WINDOWS
    size = np.diff(start, append=windows)
    return start, size, least[start].view(np.int64), prints.of(start, size + window - 1).view(np.int64)


def find_runs(documents: DataFrame, window: int) -> DataFrame:
    """All runs of all ``documents (row, doc_id, text)``."""

    def work(batches):
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = [runs_of(hashes.of(t), window) for t in part.column("text").to_pylist()]
                counts = [len(f[0]) for f in found]
                columns = [np.repeat(part.column(c).to_numpy(), counts) for c in ("row", "doc_id")]
                columns += [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "doc_id", "start", "windows", "gram", "content"])

    return documents.mapInArrow(work, "row long, doc_id long, start long, windows long, gram long, content long")


def fetch_words(keyed: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``runs`` with their word hashes, taken from the documents that they name.

    The documents keep all their columns up to here: the texts are then dealt out
    just as for the final cut, and Spark shuffles them once for both.
    """
    wanted = runs.groupBy(F.col("row").alias("cut")).agg(F.collect_list(F.struct("start", "windows", "gram", "content", "first", "shard", "spread")).alias("cut runs"))

    def work(batches):
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                runs = part.column("cut runs")
                rows = runs.flatten()
                begin = rows.field("start").to_numpy()
                end = begin + rows.field("windows").to_numpy() + window - 1
                owner = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
                texts = [hashes.of(t) for t in part.column("text").to_pylist()]
                words = [texts[o][a:b].tobytes() for o, a, b in zip(owner, begin, end, strict=True)]
                names = ["gram", "content", "first", "shard", "spread"]
                yield pa.RecordBatch.from_arrays([*(rows.field(n) for n in names), pa.array(words, pa.binary())], [*names, "words"])

    return keyed.join(wanted, "cut").mapInArrow(work, "gram long, content long, first long, shard long, spread boolean, words binary")


def search_shard(window: int):
    """Indexes the runs of one shard and finds the first document of each of their windows."""

    def work(runs: pa.Table) -> pa.Table:
        raw = runs.column("words").to_pylist()
        sizes = np.array([len(w) // 8 for w in raw])
        words = np.frombuffer(b"".join(raw), np.uint64)
        index = PassageIndex(np.unique(words, return_inverse=True)[1] + 1, sizes, window)
        passage, start, group = index.matches()
        first = index.least_of_groups(runs.column("first").to_numpy())[group]
        spread = runs.column("spread").to_numpy()[passage]
        # A window of a spread group stays alone; others of one run are put together by first document.
        prints = np.zeros(len(passage), np.int64)
        if spread.any():
            place = (np.cumsum(sizes) - sizes)[passage] + start
            prints[spread] = Prints(words).of(place[spread], window).view(np.int64)
        order = np.lexsort((prints, first, passage))
        keys = np.column_stack([passage, first, prints])[order]
        begin = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
        mask = np.bitwise_or.reduceat(np.left_shift(1, start[order]), begin)
        passage = passage[order][begin]
        out = {"gram": runs.column("gram").to_numpy()[passage], "content": runs.column("content").to_numpy()[passage], "mask": mask}
        return pa.table(out | {"first": first[order][begin], "print": prints[order][begin], "spread": spread[order][begin]})

    return work


def earlier_windows(keyed: DataFrame, window: int) -> DataFrame:
    """``(row, hits)``: for documents ``(cut, doc_id, text, ...)``, ``cut`` being the row's key, where windows of earlier documents are.

    ``hits`` holds first windows and bit masks of the windows from there on.
    """
    alike = Window.partitionBy("gram")
    runs = find_runs(keyed.filter("doc_id IS NOT NULL").select(F.col("cut").alias("row"), "doc_id", "text"), window)
    repeated = runs.withColumn("low", F.min("doc_id").over(alike)).withColumn("high", F.max("doc_id").over(alike)).filter("low < high")
    repeated = cut_lineage(repeated.drop("low", "high"))
    distinct = repeated.groupBy("gram", "content").agg(F.min(F.struct("doc_id", "row", "start", "windows")).alias("one"))
    distinct = distinct.select("gram", "content", F.col("one.doc_id").alias("first"), "one.row", "one.start", "one.windows")
    distinct = cut_lineage(distinct.withColumn("n", F.count("*").over(alike)))
    # Where all runs of a word group are equal, so are their windows: the first document is known.
    equal = distinct.filter("n = 1").withColumn("mask", F.expr("shiftleft(1L, int(windows)) - 1"))
    various = distinct.filter("n > 1")
    shards = various.count() // SHARD_RUNS + 1
    parts = F.ceil(F.col("n") / SHARD_RUNS)
    dealt = various.withColumn("spread", F.col("n") > SHARD_RUNS)
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("gram", F.pmod("content", parts)), F.lit(shards)))
    searched = fetch_words(keyed, dealt, window).groupBy("shard").applyInArrow(
        search_shard(window), "gram long, content long, mask long, first long, print long, spread boolean"
    )
    # Windows of spread groups meet by fingerprint; others keep the document that their shard found.
    same = Window.partitionBy("gram", "print", F.when(~F.col("spread"), F.col("first")))
    searched = searched.withColumn("first", F.min("first").over(same))
    found = searched.select("gram", "content", "mask", "first").unionByName(equal.select("gram", "content", "mask", "first"))
    hits = repeated.join(found, ["gram", "content"]).filter("first < doc_id")
    return hits.groupBy("row").agg(F.collect_list(F.struct("start", "mask")).alias("hits"))


def keep_words(window: int):
    """What cuts texts: the number of words, of removed ones, and the others joined by one space."""

    def work(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bits = np.arange(RUN_WINDOWS)
        for texts, hits in batches:
            total, gone, kept = [], [], []
            for i in range(len(texts)):
                words = split_words(texts[i].as_py())
                total.append(len(words))
                if hits[i].is_valid:
                    rows = hits[i].values
                    run, bit = np.nonzero(rows.field("mask").to_numpy()[:, None] >> bits & 1)
                    start = rows.field("start").to_numpy()[run] + bit
                    step = np.zeros(len(words) + 1, np.int64)
                    np.add.at(step, start, 1)
                    np.add.at(step, start + window, -1)
                    stay = np.cumsum(step)[:-1] == 0
                    words = [w for w, s in zip(words, stay.tolist(), strict=True) if s]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])

    return F.arrow_udf(work, "struct<n_words:long,n_removed:long,kept:string>")


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with a struct column ``cut``: ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` is the text without the words that earlier documents have, joined
    by single spaces. An own column called ``cut`` is replaced.
    """
    if window > 64:
        raise ValueError("windows of more than 64 words do not fit the runs")
    keyed = documents.withColumn("cut", F.xxhash64("doc_id", "text"))
    hits = earlier_windows(keyed, window).withColumnRenamed("row", "cut").withColumnRenamed("hits", "cut hits")
    joined = keyed.join(hits, "cut", "left")
    return joined.withColumn("cut", keep_words(window)("text", "cut hits")).select(*[c for c in documents.columns if c != "cut"], "cut")
