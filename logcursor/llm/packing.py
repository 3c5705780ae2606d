"""Packs tokenized documents into sequences of fixed length with little padding.

Documents longer than a sequence fill whole sequences first; what is left of
each is a piece. Shortest-pack-first packing needs only the histogram of piece
lengths: lengths are placed longest first, each into the emptiest packs that
are open, many equal packs at a time. Its result says which packs take the
first, second, ... piece of each length; pieces find their place by their rank
among those of the same length. Ranks are counted within each task and added
up over tasks, so no length is ever gathered in one place.

Defined results: a null or empty text has the closing token only; repeated ids
are separate documents; an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logcursor.llm.bpe import byte_letters, is_latin, word_pattern
from logcursor.llm.tables import SLICE_ROWS, keep_in_process
from logcursor.workspace import cut_lineage

WORD_CACHE = 1_000_000
#: How lower-casing word tokenizers cut text; as their definitions have it, and with L, N and S for letters, numbers and white space.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[L]+|[N]|[^SLN]+"
LOWER_CASING = ["NFC", "Replace", "Lowercase"]


class PartIds(dict):
    """Ids of lower-case word parts, which the tokenizer's model encodes one by one."""

    def __init__(self, model) -> None:
        super().__init__()
        self.model = model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, part: str) -> bytes:
        # Printable ASCII characters stand for themselves.
        shown = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(shown)
        ids = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        if len(self) < WORD_CACHE:
            self[part] = ids
        return ids


class WordTokens(dict):
    """Token ids of words between ASCII white space, which no token crosses.

    Where the definition is a lower-casing word tokenizer, new words of Latin
    letters are cut into its word parts here, since parts recur more often.

    The first words seen are kept, most of the frequent ones among them. Once
    many others had to be encoded, the texts have changed and it starts anew.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(definition)
        marks = [re.escape(t["content"]) for t in steps["added_tokens"]]
        self.find_mark = re.compile("|".join(marks) or "(?!)").search
        normal = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
        cuts = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.has_parts = normal == LOWER_CASING and cuts[0].get("pattern") == {"Regex": CUTS} and [c["type"] for c in cuts[1:]] == ["ByteLevel"]
        self.parts = PartIds(self.tokenizer.model)
        self.cut = word_pattern(256, PATTERN).findall
        self.missed = 0

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.has_parts and (text.isascii() or is_latin(text)) and not self.find_mark(text):
            ids = b"".join(map(self.parts.__getitem__, self.cut(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self.missed += 1
        if self.missed <= WORD_CACHE:
            self[word] = ids
        return ids

    def encode(self, texts: list[str | None], closing: bytes) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, with ``closing`` at the end."""
        if self.missed > 8 * WORD_CACHE:
            self.clear()
            self.parts.clear()
            self.missed = 0
        return [b"".join([*map(self.__getitem__, (t or "").encode().split()), closing]) for t in texts]


def pack_histogram(counts: dict[int, int], size: int) -> np.ndarray:
    """Where pieces go: rows of length, first rank, number of pieces, first sequence, offset.

    The pieces of one row go to consecutive sequences at the same offset. Rows
    are sorted by length and rank; how many there are depends on the lengths
    that occur, not on the number of pieces.
    """
    open_packs: list[tuple[int, int, int]] = []  # tokens so far, first sequence, how many such packs
    sequences, rows = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, first, packs = heapq.heappop(open_packs)
            else:
                # Only as many new packs as these pieces can fill together.
                used, first, packs = 0, sequences, -(-left // (size // length))
                sequences += packs
            placed = min(left, packs)
            rows.append((length, rank, placed, first, used))
            if placed < packs:
                heapq.heappush(open_packs, (used, first + placed, packs - placed))
            if used + length < size:
                heapq.heappush(open_packs, (used + length, first, placed))
            rank, left = rank + placed, left - placed
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_into_pieces(documents: DataFrame, definition: str, closing_id: int, size: int, with_ids: bool) -> DataFrame:
    """One row per piece, numbered within its task among those of its length."""
    closing = np.array([closing_id], "<u4").tobytes()

    def work(batches):
        words, task = keep_in_process(WordTokens, definition), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                owner, rows, pieces = [], [], []
                for i, ids in enumerate(words.encode(part.column("text").to_pylist(), closing)):
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        length = len(piece) // 4
                        owner.append(i)
                        rows.append((start, length, crc32(piece), total, task, seen[length]))
                        seen[length] += 1
                        if with_ids:
                            pieces.append(piece)
                columns = [pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 6).T]
                columns = [part.column("doc_id").take(pa.array(owner, pa.int64())), *columns]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(pieces, pa.binary())] * with_ids, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"] + ["ids"] * with_ids
    kinds = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, kinds)


def pack_documents(documents: DataFrame, tokenizer: str, closing_id: int = 2, size: int = 4096, with_ids: bool = False) -> DataFrame:
    """Pieces of all ``documents (doc_id, text)`` and the sequence and offset where each goes.

    ``tokenizer`` is the path of a tokenizer definition whose tokens do not
    cross white space; ``closing_id`` ends every document. ``with_ids`` adds
    the token ids themselves, as little-endian 32-bit integers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    pieces = cut_lineage(cut_into_pieces(documents, definition, closing_id, size, with_ids))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pack_histogram(histogram, size)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = 1 + (places[:, 1] + places[:, 2]).max()
        keys = places[:, 0] * span + places[:, 1]
        for length, rank in batches:
            rank = rank.to_numpy()
            row = places[np.searchsorted(keys, length.to_numpy() * span + rank, "right") - 1]
            columns = [pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])]
            yield pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    at = F.arrow_udf(place, "struct<sequence_id:long,offset:long>")
    ranked = pieces.join(before, ["length", "task"]).withColumn("at", at("length", F.col("before") + F.col("nth")))
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids, "at.sequence_id", "at.offset")
