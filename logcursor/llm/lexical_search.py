"""Ranked search for the documents that share the most telling terms with given texts.

Documents of similar length have the same normaliser m, so that a term's share
of their score depends on nothing but how often it occurs. The index therefore
groups documents by m into strata, and lists each term's documents within a
stratum by number of occurrences: each such list has one impact, computed once.
A stratum's highest impacts bound the score of everything in it. For each text
the most promising strata are visited first, and those that cannot reach its
list any more are left out.

The score of a document is the sum, over the text's terms with repeats, of the
term's weight times its impact, in whole numbers:

* weight: floor(1000 ln((2N + 2) / (2 df + 1)))
* impact: 10**9 tf div (1000 tf + 12 m), with m = 75 + 25 n N div L

where N documents have a term, df this term, n is a document's number of terms,
L that of all documents, and tf counts the term in the document.

The texts searched for are taken in blocks of bounded size. For each block the
documents are read once; the index holds the block's terms only and is dealt
out by m and id, so that a stratum with very many documents falls into parts.

Defined results: terms are runs of ASCII letters and digits and of all other
characters beyond ASCII; only A to Z are lower-cased; null texts have no terms;
a document without an id counts in N, df and L but is never listed; rows that
repeat an id are documents of their own; equal texts of one item id count once,
different ones have ranks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcursor.llm.tables import SLICE_ROWS
from logcursor.workspace import cut_lineage

#: Bytes of text searched for at a time, about.
BLOCK_BYTES = 8 << 20
#: Postings of an index segment that a task holds at a time, about.
SEGMENT_POSTINGS = 2_000_000

TO_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_TERMS).split()


@dataclass
class Block:
    """Texts searched for: their ids, and for each the places of its different terms and how often it has them."""

    items: list
    vocabulary: dict[bytes, int]
    starts: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Block:
        vocabulary: dict[bytes, int] = {}
        items, starts, terms, repeats = [], [0], [], []
        for item, text in rows:
            places = np.array([vocabulary.setdefault(t, len(vocabulary)) for t in split_terms(text)], np.int64)
            if len(places):
                different, count = np.unique(places, return_counts=True)
                items.append(item)
                terms.append(different)
                repeats.append(count)
                starts.append(starts[-1] + len(different))
        none = [np.zeros(0, np.int64)]
        return cls(items, vocabulary, np.array(starts), np.concatenate(terms or none), np.concatenate(repeats or none))


def postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For every document with a term: id, number of terms, and how often it has those of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                split = [split_terms(t) for t in part.column(1).to_pylist()]
                sizes = np.array([len(s) for s in split], np.int64)
                place = np.fromiter(map(vocabulary.get, chain.from_iterable(split), repeat(-1)), np.int64, int(sizes.sum()))
                known = place >= 0
                pairs = (np.repeat(np.arange(len(split)) << 32, sizes) | place)[known]
                pairs, often = np.unique(pairs, return_counts=True)
                cuts = np.searchsorted(pairs >> 32, np.arange(1, len(split)))
                terms = [a.tobytes() for a in np.split((pairs & 0xFFFFFFFF).astype(np.int32), cuts)]
                counts = [a.tobytes() for a in np.split(often.astype(np.int32), cuts)]
                columns = [part.column(0), pa.array(sizes), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
                out = pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])
                yield out.filter(pa.array(sizes > 0))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n long, terms binary, counts binary")


def document_frequencies(rows: DataFrame, terms: int) -> np.ndarray:
    """In how many of the postings' documents each of the block's terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "df": total[held]})

    sums = rows.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(terms, np.int64)
    out[sums["term"].to_numpy()] = sums["df"].to_numpy()
    return out


class Segment:
    """A part of the index: strata of documents with equal m, each with its terms' lists by number of occurrences."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        self.norms, self.first = np.unique(norms, return_index=True)  # documents come ordered by m
        self.ids, self.n_terms = ids, n_terms
        self.last = np.append(self.first[1:], len(ids))
        document = np.repeat(np.arange(len(ids)), sizes)
        stratum = np.searchsorted(self.norms, norms)[document]
        levels, level = np.unique(counts, return_inverse=True)
        lists = (stratum * n_terms + terms) * len(levels) + (len(levels) - 1 - level)
        order = np.argsort(lists, kind="stable")
        lists = lists[order]
        self.documents = document[order] - self.first[stratum[order]]
        begin = np.flatnonzero(np.diff(lists, prepend=-1))
        often = levels[len(levels) - 1 - lists[begin] % len(levels)].astype(np.int64)
        owner = lists[begin] // len(levels)
        impact = 1_000_000_000 * often // (1000 * often + 12 * self.norms[owner // n_terms])
        self.impacts = np.repeat(impact, np.diff(begin, append=len(lists)))
        # All lists of a term within a stratum follow one another, the highest impact first.
        top = np.flatnonzero(np.diff(owner, prepend=-1))
        self.keys, self.begin, self.highest = owner[top], begin[top], impact[top]
        self.end = np.append(self.begin[1:], len(lists))

    def bounds(self, block: Block, weights: np.ndarray) -> np.ndarray:
        """The highest score that each stratum could give each text."""
        out = np.zeros((len(self.norms), len(block.items)))
        cuts = np.searchsorted(self.keys, np.arange(len(self.norms) + 1) * self.n_terms)
        highest = np.zeros(self.n_terms)
        for stratum, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            highest[:] = 0
            highest[self.keys[a:b] % self.n_terms] = self.highest[a:b]
            out[stratum] = np.add.reduceat(highest[block.terms] * weights, block.starts[:-1])
        return out

    def scores(self, stratum: int, terms: np.ndarray, weights: np.ndarray, exact: bool) -> np.ndarray:
        """Scores of all documents of a stratum for one text."""
        keys = stratum * self.n_terms + terms
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = self.keys[place] == keys
        place, weights = place[held], weights[held]
        sizes = self.end[place] - self.begin[place]
        take = np.arange(sizes.sum()) + np.repeat(self.begin[place] - np.cumsum(sizes) + sizes, sizes)
        shares = self.impacts[take] * np.repeat(weights, sizes)
        size = self.last[stratum] - self.first[stratum]
        if exact:  # sums of whole numbers below 2**53 are exact in doubles
            return np.bincount(self.documents[take], shares, size).astype(np.int64)
        out = np.zeros(size, np.int64)
        np.add.at(out, self.documents[take], shares)
        return out


def best_of(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > 4 * count:
        able = scores >= np.partition(scores, -count)[-count]
        ids, scores = ids[able], scores[able]
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def visit(segment: Segment, block: Block, weights: np.ndarray, lists: list, count: int) -> None:
    """Bring each text's list of best documents up to date with a segment."""
    bounds = segment.bounds(block, weights)
    for item in range(len(block.items)):
        own = slice(block.starts[item], block.starts[item + 1])
        ids, scores = lists[item]
        for stratum in np.argsort(-bounds[:, item], kind="stable"):
            least = scores[-1] if len(scores) == count else 1
            if bounds[stratum, item] < least:
                break
            found = segment.scores(stratum, block.terms[own], weights[own], bounds[stratum, item] < 2**52)
            able = np.flatnonzero(found >= least)
            if len(able):
                new = segment.ids[segment.first[stratum] + able]
                ids, scores = best_of(np.concatenate([ids, new]), np.concatenate([scores, found[able]]), count)
        lists[item] = ids, scores


def search_block(documents: DataFrame, block: Block, count: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score``: for each text of the block, its best documents of each part of the index."""
    rows = cut_lineage(postings(documents, block.vocabulary))
    n_documents, length = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_terms = len(block.vocabulary)
    frequency = document_frequencies(rows, n_terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    weights = weight[block.terms] * block.repeats
    block = Block(block.items, {}, block.starts, block.terms, block.repeats)  # tasks need no vocabulary any more

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        lists = [(none, none)] * len(block.items)
        held: list[pa.RecordBatch] = []
        size = 0

        def take() -> None:
            table = pa.Table.from_batches(held)
            terms, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int32).astype(np.int64) for c in ("terms", "counts"))
            sizes = np.array([len(t) // 4 for t in table["terms"].to_pylist()], np.int64)
            segment = Segment(table["doc_id"].to_numpy(), table["m"].to_numpy(), sizes, terms, counts, n_terms)
            visit(segment, block, weights, lists, count)

        for batch in batches:
            held.append(batch)
            size += batch.column("terms").nbytes // 4
            if size >= SEGMENT_POSTINGS:
                take()
                held, size = [], 0
        if held:
            take()
        for item, (ids, scores) in enumerate(lists):
            if len(ids):
                yield pa.RecordBatch.from_pydict({"item": np.full(len(ids), item), "doc_id": ids, "score": scores})

    index = rows.filter("doc_id IS NOT NULL AND octet_length(terms) > 0")
    norm = F.expr(f"75 + (25 * n * {n_documents}L) div {max(1, length)}L").alias("m")
    index = index.select("doc_id", norm, "terms", "counts").repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    return index.mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``count`` best documents for each text of ``items``.

    Only documents with a score above 0 are listed; equal scores go to the smaller id.
    """
    texts = items.filter("text IS NOT NULL").select("item_id", "text").distinct()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    spark, out = documents.sparkSession, None
    names = items.select("item_id").schema
    for number in range(blocks):
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()
        block = Block.of(sorted(map(tuple, part), key=repr))
        if not block.items:
            continue
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found = search_block(documents, block, count).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
        ids = spark.createDataFrame(list(enumerate(block.items)), f"item long, item_id {names[0].dataType.simpleString()}")
        found = found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], f"item_id {names[0].dataType.simpleString()}, rank int, doc_id long, score long")
    return out
