"""Probabilities of texts under a class-based trigram model with Brown classes.

Every word belongs to one class. A text's probability is the product, over its
words and its end, of the probability of the word's class after the two classes
before it, and of the word within its class.

All counts cover every text learned from:

1. Words are counted. Those that occur most often, as many as a task may hold
   in memory, get numbers; all others form the class of rare words, whose counts
   are looked up by a join.
2. The most frequent words are put into classes by exchange: each word in turn
   moves to the class that makes the pairs of neighbouring words most probable.
3. Every other numbered word joins the class that its neighbours make most
   probable at most of its places.
4. Sequences of three classes are counted; they are smoothed by those of two,
   and these by single classes.

A word that no learned text has counts as one event, "some new word", beside
the known words. Its share of the class of rare words is what discounting takes
from them.

Defined results: a null text is empty and has only its end; rows that repeat an
id are texts of their own; without texts to learn from, every word is new.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcursor.llm.tables import SLICE_ROWS
from logcursor.workspace import cut_lineage

#: Numbered words and their bytes, at most: what each task holds in memory.
NUMBERED_WORDS, NUMBERED_BYTES = 200_000, 8 << 20
#: Words that take part in the exchange; the table of their pairs is held by the driver.
EXCHANGED_WORDS = 1_023
CLASSES = 63
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000
#: Word numbers that a task gathers before it counts their pairs or triples.
GATHERED_WORDS = 2_000_000
#: Ends every text. No word is empty.
END = b""
#: Weight of the shorter sequence of classes when the longer one is seldom seen.
SMOOTHING = 4.0


def split_tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word, and the end, occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())}, pa.schema([("word", pa.binary()), ("n", pa.int64())]))

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(split_tokens(text))
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Totals:
    """Sums over all learned words, and over the rare ones: those that occur less than ``least`` times."""

    tokens: int
    words: int
    least: int
    rare_tokens: int
    rare_words: int
    discount: float

    @property
    def new_share(self) -> float:
        """The probability, within the class of rare words, of a word that was never seen."""
        return self.discount * self.rare_words / self.rare_tokens if self.rare_tokens else 1.0


def totals(counts: DataFrame) -> Totals:
    """Choose how often a numbered word must occur: twice at least, and so that all of them fit."""
    step = F.floor(F.log2("n") * 8).cast("long").alias("step")  # a few hundred steps, whatever the counts
    is_end = (F.col("word") == F.lit(END)).alias("is_end")
    size = F.sum(F.octet_length("word").cast("long"))
    rows = counts.groupBy(is_end, step).agg(F.count("*"), size, F.sum("n"), F.min("n")).orderBy(F.desc("step")).collect()
    ends, rows = [r[4] for r in rows if r[0]], [r[1:] for r in rows if not r[0]]
    tokens, words = sum(r[3] for r in rows), sum(r[1] for r in rows)
    least, held, held_bytes, held_tokens = 1 << 62, 0, 0, 0
    for _, number, size, n, lowest in rows:
        if lowest < 2 or held + number > NUMBERED_WORDS or held_bytes + size > NUMBERED_BYTES:
            break
        least, held, held_bytes, held_tokens = lowest, held + number, held_bytes + size, held_tokens + n
    once, twice = (sum(r[1] for r in rows if r[4] == n) for n in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    return Totals(tokens + sum(ends), words + len(ends), least, tokens - held_tokens, words - held, discount)


def numbered(texts: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """All columns but ``text``, the ``numbers`` of its words, from 1, and the ``others`` (number 0) with their counts."""
    kept = [c for c in texts.columns if c != "text"]
    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept)
    other = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {word: i for i, word in enumerate(vocabulary, 1)}
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                numbers, others = [], []
                for text in batch.column("text").to_pylist():
                    tokens = split_tokens(text)
                    own = np.fromiter(map(places.get, tokens, repeat(0)), np.int32, len(tokens))
                    numbers.append(own.tobytes())
                    rest = Counter(tokens[i] for i in np.flatnonzero(own == 0))
                    others.append([{"word": w, "times": n} for w, n in rest.items()])
                columns = [*map(batch.column, kept), pa.array(numbers, pa.binary()), pa.array(others, other)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "numbers", "others"])

    return texts.mapInArrow(number, f"{schema}, numbers binary, others array<struct<word: binary, times: bigint>>")


def count_keys(rows: DataFrame, keys_of) -> DataFrame:
    """``key`` and ``n`` over the texts of ``rows``; ``keys_of`` turns the word numbers of some texts into keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(keys_of(np.frombuffer(b"".join(held), np.int32)), return_counts=True)
            return pa.RecordBatch.from_pydict({"key": keys.astype(np.int64), "n": n.astype(np.int64)})

        for batch in batches:
            for numbers in batch.column(0).to_pylist():
                held.append(numbers)
                size += len(numbers) // 4
                if size >= GATHERED_WORDS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return rows.select("numbers").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def dense(counts: DataFrame, size: int) -> np.ndarray:
    """Counts as an array; keys are below ``size``, which bounds what is collected."""
    rows = counts.toArrow()
    out = np.zeros(size)
    out[rows["key"].to_numpy()] = rows["n"].to_numpy()
    return out


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each word, from the counts of word pairs; word 0, which stands for all others, stays in class 0.

    Maximises the mutual information of neighbouring classes: each word, most
    frequent first, is taken out and put where it adds most, until none moves.
    """
    size = len(pairs)
    of = np.concatenate([[0], 1 + np.arange(size - 1) % (classes - 1)]) if size > 1 else np.zeros(1, np.int64)
    member = np.zeros((size, classes))
    member[np.arange(size), of] = 1
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = False
        for word in range(1, size):
            after = np.bincount(of, pairs[word], classes)
            before = np.bincount(of, pairs[:, word], classes)
            own, itself = of[word], pairs[word, word]
            after[own] -= itself
            before[own] -= itself
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= itself
            firsts, seconds = table.sum(1), table.sum(0)
            new = np.diagonal(table) + after + before + itself
            gain = (x_log_x(table + after) - x_log_x(table)).sum(1) + (x_log_x(table.T + before) - x_log_x(table.T)).sum(1)
            # The pair of a class with itself changes by both at once.
            held = np.diagonal(table)
            gain += x_log_x(new) - x_log_x(held + after) - x_log_x(held + before) + x_log_x(held)
            gain -= x_log_x(firsts + after.sum() + itself) - x_log_x(firsts)
            gain -= x_log_x(seconds + before.sum() + itself) - x_log_x(seconds)
            best = 1 + int(np.argmax(gain[1:]))
            if gain[best] <= gain[own] + 1e-6:
                best = own
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
            moved |= best != own
            of[word] = best
        if not moved:
            break
    return of


def neighbours(numbers: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers before and after each word; a text begins after an end and is followed by one."""
    before = np.concatenate([[end], numbers[:-1]])
    return before, np.where(numbers == end, end, np.concatenate([numbers[1:], [end]]))


def learn_classes(rows: DataFrame, words: int, end: int) -> np.ndarray:
    """The class of each word number; class 0 has the rare words."""
    some = min(words, EXCHANGED_WORDS)
    size = some + 1

    def word_pairs(numbers: np.ndarray) -> np.ndarray:
        numbers = np.where(numbers <= some, numbers, 0).astype(np.int64)
        return neighbours(numbers, end)[0] * size + numbers

    pairs = dense(count_keys(rows, word_pairs), size * size).reshape(size, size)
    of = np.zeros(words + 1, np.int64)
    of[:size] = exchange(pairs, CLASSES + 1)
    if words == some:
        return of
    # For each pair of neighbouring classes, the class that fits best between them.
    member = np.zeros((size, CLASSES + 1))
    member[np.arange(size), of[:size]] = 1
    table = member.T @ pairs @ member + 0.1
    fit = np.log(table)[:, 1:, None] + np.log(table / table.sum(1, keepdims=True))[None, 1:, :]
    between = 1 + (fit - np.log(table.sum(0))[None, 1:, None]).argmax(1)

    def votes(numbers: np.ndarray) -> np.ndarray:
        before, after = neighbours(numbers, end)
        chosen = numbers > some
        return numbers[chosen].astype(np.int64) * (CLASSES + 1) + between[of[before[chosen]], of[after[chosen]]]

    word, vote = F.expr(f"key div {CLASSES + 1}").alias("word"), F.col("key") % (CLASSES + 1)
    most = F.max(F.struct("n", (-vote).alias("vote"))).alias("most")
    found = count_keys(rows, votes).groupBy(word).agg(most).select("word", (-F.col("most.vote")).alias("vote")).toArrow()
    of[found["word"].to_numpy()] = found["vote"].to_numpy()
    return of


def follow(triples: np.ndarray, used: np.ndarray) -> np.ndarray:
    """log10 probabilities of a class after two others, from the counts of triples; ``used`` tells classes that have words."""
    pairs = triples.sum(0)
    single = (pairs.sum(0) + used) / (pairs.sum() + used.sum())
    double = (pairs + SMOOTHING * single) / (pairs.sum(1, keepdims=True) + SMOOTHING)
    return np.log10(np.maximum((triples + SMOOTHING * double) / (triples.sum(2, keepdims=True) + SMOOTHING), 1e-300))


def class_triples(of: np.ndarray, end: int):
    """Keys of three classes in a row, for the word numbers of texts that each end in ``end``."""
    kinds, stop = CLASSES + 1, int(of[end])

    def keys(numbers: np.ndarray) -> np.ndarray:
        own = of[numbers]
        first = np.concatenate([[stop], own[:-1]])
        second = np.concatenate([[stop], first[:-1]])
        begins = np.concatenate([[True], numbers[:-1] == end])
        second[begins] = stop
        return (second * kinds + first) * kinds + own

    return keys


def text_probabilities(documents: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of every text, with its ``doc_id``.

    Rows for which ``learn`` holds are learned from and marked ``learned``. Adds
    ``n_tokens`` (words and the end), ``n_known`` (those that a learned text has),
    ``train_tokens`` (of all learned texts), ``base_score`` (from single words,
    each counted once more than it occurs) and ``score`` (of the class model).
    """
    texts = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    counts = cut_lineage(word_counts(texts.filter("learned")))
    sums = totals(counts)
    is_end = F.col("word") == F.lit(END)
    head = {r["word"]: r["n"] for r in counts.filter((F.col("n") >= sums.least) | is_end).toArrow().to_pylist()}
    head.setdefault(END, 0)
    vocabulary = sorted(head, key=lambda w: (-head[w], w))
    end, often = vocabulary.index(END) + 1, np.array([0] + [head[w] for w in vocabulary], np.float64)

    # The rows' own numbers are fixed once they are written.
    split = cut_lineage(numbered(texts.withColumn("row", F.monotonically_increasing_id()), vocabulary))
    learned = split.filter("learned")
    of = learn_classes(learned, len(vocabulary), end)
    keys, kinds = class_triples(of, end), CLASSES + 1
    used = np.arange(kinds) == 0
    used[of[1:]] = True
    after = follow(dense(count_keys(learned, keys), kinds**3).reshape(kinds, kinds, kinds), used).ravel()
    within = np.log10(np.maximum(often, 1) / np.maximum(np.bincount(of, often, kinds)[of], 1))
    base = np.log10(often + 1)
    within[0] = 0  # rare words are looked up below

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for numbers in batch.column("numbers").to_pylist():
                own = np.frombuffer(numbers, np.int32)
                known = int(np.count_nonzero(often[own]))
                found.append((len(own), known, float(base[own].sum()), float(after[keys(own)].sum() + within[own].sum())))
            columns = [pa.array(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_tokens", "n_known", "base", "model"])

    scored = split.select("row", "numbers").mapInArrow(score, "row long, n_tokens long, n_known long, base double, model double")
    rare = split.select("row", F.explode("others").alias("o")).select("row", "o.word", "o.times")
    rare = rare.join(counts.filter((F.col("n") < sums.least) & ~is_end), "word", "left")
    share = F.coalesce((F.col("n") - sums.discount) / max(1, sums.rare_tokens), F.lit(sums.new_share))
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
        F.sum(F.col("times") * F.log10(share)).alias("rare_model"),
    )
    each = np.log10(float(sums.tokens + sums.words + 1))
    zero = F.lit(0.0)
    return split.select("row", "doc_id", "learned").join(scored, "row").join(rare, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(sums.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * float(each)).alias("base_score"),
        (F.col("model") + F.coalesce("rare_model", zero)).alias("score"),
    )
