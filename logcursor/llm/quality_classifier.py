"""Text quality from pooled random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector; a word's meaning
vector is the sum of the random vectors of the words around it in the training
texts. Words share a fixed number of slots by hash, so the table stays the same
size whatever the vocabulary, and no word is unknown. A document is the mean
and the spread of its words' vectors and of the steps from word to word. A
network of two layers turns that into logits, and a temperature fitted on
texts unseen in training turns the logits into probabilities.

Defined results: a null text counts as empty; a text without words is pooled to
zeros and scored like any other. Equal texts get equal scores. With no labelled
rows, or labels of one kind only, every text gets that kind's share (0 without
labels).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcursor.llm.calibration import fit_temperature, sigmoid
from logcursor.llm.tables import labelled_sample, text_udf

SLOTS = 1 << 15
WIDTH = 48
#: So many slots' vectors travel together.
SLOTS_A_ROW = 1 << 10
WORD_CACHE = 1_000_000
#: A word and the marks after it; marks alone are words, too.
PARTS = re.compile(r"(\w+|[^\w]+)(.*)", re.DOTALL)


class WordSlots(dict):
    """Slots of a word and of the marks after it (0 for none), packed into one number."""

    def __missing__(self, word: str) -> int:
        if len(self) > WORD_CACHE:
            self.clear()
        head, marks = PARTS.match(word).groups()
        slot = crc32(head.encode("utf-8", "surrogatepass")) % (SLOTS - 1) + 1
        if marks:
            slot |= (crc32(marks.encode("utf-8", "surrogatepass")) % (SLOTS - 1) + 1) << 32
        self[word] = slot
        return slot


def slots_of(text: str | None, cache: WordSlots) -> tuple[np.ndarray, np.ndarray]:
    words = (text or "").split()
    packed = np.array([cache[w] for w in words], np.int64)
    return packed & 0xFFFFFFFF, packed >> 32


def index_vectors() -> np.ndarray:
    """Each slot's sparse random vector: a few entries of 1 or -1; none for slot 0."""
    rng = np.random.default_rng(7)
    out = np.zeros((SLOTS, WIDTH), np.float32)
    rows = np.arange(SLOTS)
    for _ in range(6):
        out[rows, rng.integers(0, WIDTH, SLOTS)] += rng.choice([-1.0, 1.0], SLOTS)
    out[0] = 0
    return out


def unit_length(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.sqrt((rows**2).sum(1, keepdims=True)), 1e-9)).astype(np.float32)


def context_vectors(sample: DataFrame, tasks: int = 6) -> DataFrame:
    """``(slot, vectors)``: meaning vectors of ``SLOTS_A_ROW`` slots from ``slot`` on.

    A slot's vector is its own random vector plus those of its neighbours in the
    sample, at length one. Every task sums up its own texts; the sums are added
    up range by range, so that no table but the finished one leaves the tasks.
    """

    def sums(batches):
        index, cache = index_vectors(), WordSlots()
        total = np.zeros((SLOTS, WIDTH), np.float32)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                word, marks = slots_of(text, cache)
                if not len(word):
                    continue
                around = index[marks]
                for back in (1, 2):
                    around[back:] += index[word[:-back]]
                    around[:-back] += index[word[back:]]
                slot = np.concatenate([word, marks])
                order = np.argsort(slot, kind="stable")
                starts = np.flatnonzero(np.diff(slot[order], prepend=-1))
                total[slot[order[starts]]] += np.add.reduceat(np.concatenate([around, index[word]])[order], starts)
        for at in range(0, SLOTS, SLOTS_A_ROW):
            yield pa.RecordBatch.from_pydict({"slot": [at], "sums": [total[at : at + SLOTS_A_ROW].tobytes()]})

    def add(parts: pa.Table) -> pa.Table:
        at = parts["slot"][0].as_py()
        total = index_vectors()[at : at + SLOTS_A_ROW].astype(np.float64)
        for part in parts["sums"]:
            total += np.frombuffer(part.as_py(), np.float32).reshape(-1, WIDTH)
        return pa.table({"slot": [at], "vectors": [unit_length(total).tobytes()]})

    parts = sample.select("text").repartition(tasks).mapInArrow(sums, "slot long, sums binary")
    return parts.groupBy("slot").applyInArrow(add, "slot long, vectors binary")


def word_vectors(sample: DataFrame) -> np.ndarray:
    vectors = unit_length(index_vectors())  # all there is without any text
    rows = context_vectors(sample).toArrow()
    for at, part in zip(rows["slot"].to_pylist(), rows["vectors"], strict=True):
        vectors[at : at + SLOTS_A_ROW] = np.frombuffer(part.as_buffer(), np.float32).reshape(-1, WIDTH)
    vectors[0] = 0
    return vectors


def pooler(vectors: np.ndarray):
    """What pools texts within a task: one row of numbers for each."""
    cache = WordSlots()

    def pool(texts: list) -> np.ndarray:
        out = np.zeros((len(texts), 3 * WIDTH + 3), np.float32)
        for i, text in enumerate(texts):
            word, marks = slots_of(text, cache)
            if not len(word):
                continue
            each = vectors[word]
            mean = each.mean(0)
            out[i, :WIDTH] = mean
            out[i, WIDTH : 2 * WIDTH] = vectors[marks].mean(0)
            out[i, 2 * WIDTH : 3 * WIDTH] = np.einsum("ij,ij->j", each, each) / len(each) - mean**2
            steps = np.einsum("ij,ij->i", each[1:], each[:-1])
            out[i, -3:] = steps.mean() if len(steps) else 0, mean @ mean, np.log1p(len(word)) / 10
        return out

    return pool


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return network((pooled - self.centre) / self.scale, self.layers)[1]

    def scorer(self):
        pool = pooler(self.vectors)
        return lambda texts: sigmoid(self.logits(pool(texts)) / self.temperature).astype(float).tolist()

    def score(self, text: Column) -> Column:
        """The probability that a text is of good quality."""
        return text_udf(self.scorer, "double", pa.float64())(text)


def network(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and logits of the two layers."""
    first, shift, second, bias = layers
    hidden = np.tanh(x @ first + shift)
    return hidden, hidden @ second + bias


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, rounds: int = 60, decay: float = 1e-3) -> list[np.ndarray]:
    """Weights of the network, by Adam on log loss with weight decay."""
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            values, logits = network(x[rows], layers)
            error = (sigmoid(logits) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - values**2)
            slopes = [x[rows].T @ back + decay * layers[0], back.sum(0), values.T @ error + decay * layers[2], np.array([error.sum()])]
            step += 1
            for w, slope, a, b in zip(layers, slopes, first, second, strict=True):
                a += 0.1 * (slope - a)
                b += 0.001 * (slope**2 - b)
                w -= 0.003 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", bound: int = 6_000) -> QualityModel:
    """Learn word vectors and network from at most ``bound`` labelled documents."""
    sample = labelled_sample(documents, labels, label, bound)
    vectors = word_vectors(sample)

    def pooled():
        pool = pooler(vectors)
        return lambda texts: list(pool(texts))

    rows = sample.select("label", text_udf(pooled, "array<float>", pa.list_(pa.float32()))("text").alias("x")).toArrow()
    width = 3 * WIDTH + 3
    x = rows["x"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, width)
    y = rows["label"].to_numpy().astype(np.float64)
    if not len(y) or y.min() == y.max():
        sure = 30.0 if len(y) and y[0] > 0 else -30.0
        return QualityModel(vectors, np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([sure])], 1.0)
    order = np.lexsort((x[:, 0], x[:, -1], y))  # a fixed order, whatever order the rows came in
    x, y, held = x[order], y[order], np.arange(len(y)) % 5 == 0
    centre, scale = x.mean(0), x.std(0) + 1e-4
    layers = train((x[~held] - centre) / scale, y[~held])
    model = QualityModel(vectors, centre, scale, layers, 1.0)
    logits = model.logits(x[held])
    model.temperature = fit_temperature(np.column_stack([np.zeros_like(logits), logits]), y[held].astype(int))
    return model
