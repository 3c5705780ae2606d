"""Toxicity scores from a support vector machine on a gapped string kernel.

Two words are similar when they share subsequences of three letters; letters
skipped on the way cost a factor each. A word is compared with a fixed set of landmark words (the Nyström method), and
a sentence is the sum over its words. The machine is linear on those features,
which makes every word worth one number: a sentence is scored by adding up its
words and a document by its worst sentence.

Insults that labelled texts show often, and only in toxic texts, are also
looked for in disguise: "idxiot" holds all of "idiot", with letters put in
between, and counts like it. Words of harmless texts are never disguises.

Defined results: a null text counts as empty; a text without letters has no
words and gets the score of a harmless sentence; punctuation, digits and the
spaces of letters written apart ("i d i o t") are ignored within a word. Equal
texts get equal scores. With no labelled rows, or labels of one kind only,
every text gets that kind's share (0 without labels).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcursor.llm.calibration import fit_logistic, sigmoid
from logcursor.llm.tables import kept, labelled_sample, text_udf

LETTERS = 1 << 14
#: Offsets of the second and third letter after the first, and what the skipped letters cost.
GAPS = [(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25)]
SHARPNESS = 4
#: Below this, two words have nothing in common; it also spares most words the full comparison.
LEAST_SIMILARITY = 0.45
#: In so many places labelled texts must show a word, all of them toxic, before it is looked for in disguise.
SURE_INSULT = 20
SENTENCE_WORDS = 40
WORD_CACHE = 400_000
NOT_LETTERS = re.compile(r"[\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def is_letter(word: str) -> bool:
    """Whether a word is a single letter, perhaps with punctuation."""
    return len(word) < 4 and len(NOT_LETTERS.sub("", word)) == 1


def ends_sentence(word: str) -> bool:
    return word[-1] in ".!?"


def join_letters(words: list[str]) -> list[str]:
    """The words, with four and more single letters in a row put together as one.

    The first or last letter may be a word of its own ("a m o r o n"), so each
    is also left out once.
    """
    out: list[str] = []
    for single, run in groupby(words, is_letter):
        part = list(run)
        out.extend(["".join(part[:-1]), "".join(part[1:]), "".join(part)] if single and len(part) > 3 else part)
    return out


def triples_of(words: list[str]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each kind of gap: which word has which letter triple, and what it weighs.

    Words are framed by spaces, so that beginnings and ends count as letters.
    """
    framed = [f" {NOT_LETTERS.sub('', w)}  " for w in words]
    sizes = np.fromiter(map(len, framed), np.int64, len(framed))
    owner = np.repeat(np.arange(len(words)), sizes)
    last = np.repeat(np.cumsum(sizes), sizes) - 1  # the frame's second closing space takes no part
    left = last - np.arange(len(owner))
    code = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for second, third, weight in GAPS:
        first = np.flatnonzero(left > third)
        mixed = (code[first] * 0x9E3779B1 + code[first + second]) * 0x85EBCA77 + code[first + third]
        found.append((owner[first], ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64), weight))
    return found


def unit_vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same triples summed up: owner, triple and weight, each word's weights having length one."""
    found = triples_of(words)
    key, same = np.unique(np.concatenate([o * LETTERS + t for o, t, _ in found]), return_inverse=True)
    weight = np.bincount(same, np.concatenate([np.full(len(o), w) for o, _, w in found]), len(key))
    owner = key // LETTERS
    length = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, key % LETTERS, (weight / length[owner]).astype(np.float32)


@dataclass
class Landmarks:
    """Words that others are compared with.

    A word that begins and ends like one of the ``insults`` among them and holds
    all its letters in order, with others in between, is taken for that insult
    in disguise, unless it is one of the ``harmless`` words.

    Tasks are sent the words only and make the tables, which are far larger, anew.
    """

    words: list[str]
    insults: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        owner, triple, weight = unit_vectors(self.words)
        self.table = np.zeros((LETTERS, len(self.words)), np.float32)
        self.table[triple, owner] = weight
        self.most = self.table.max(1).astype(np.float64)
        sought = np.array([w in self.insults and len(w) > 3 for w in self.words])
        owner, triple, _ = triples_of(self.words)[0]
        self.plain = np.zeros((LETTERS, len(self.words)), np.float32)
        self.plain[triple, owner] = sought[owner]
        self.any_plain = self.plain.max(1)
        self.needed = np.where(sought, self.plain.sum(0), np.inf)

    def __reduce__(self) -> tuple:
        return Landmarks, (self.words, self.insults, self.harmless)

    def near(self, words: list[str]) -> np.ndarray:
        """Places of the words that can reach the least similarity to any landmark, or hold one."""
        top, size, shared = np.zeros(len(words)), np.full(len(words), 1e-9), np.zeros(len(words))
        for owner, triple, weight in triples_of(words):
            top += weight * np.bincount(owner, self.most[triple], len(words))
            size += weight**2 * np.bincount(owner, minlength=len(words))
            shared += np.bincount(owner, self.any_plain[triple], len(words))
        return np.flatnonzero((top >= (LEAST_SIMILARITY - 1e-4) * np.sqrt(size)) | (shared >= self.needed.min()))

    def compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The kernel between each word and each landmark, and whether the word holds the landmark."""
        alike, holds = np.zeros((len(words), len(self.words)), np.float32), np.zeros((len(words), len(self.words)), bool)
        near = self.near(words)
        if len(near):
            owner, triple, weight = unit_vectors([words[i] for i in near])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            place = near[owner[starts]]
            alike[place] = np.add.reduceat(self.table[triple] * weight[:, None], starts)
            holds[place] = np.add.reduceat(self.plain[triple], starts) >= self.needed
            for i, mark in np.argwhere(holds):
                word, insult = NOT_LETTERS.sub("", words[i]), self.words[mark]
                holds[i, mark] = (word[0], word[-1]) == (insult[0], insult[-1]) and len(word) < 2 * len(insult) and word not in self.harmless
        return alike, holds

    def similarity(self, words: list[str]) -> np.ndarray:
        """What each word has of each landmark: from 0 to 1, sharpened; 1 for a landmark in disguise."""
        alike, holds = self.compare(words)
        return np.where(holds, 1, np.where(alike >= LEAST_SIMILARITY, alike, 0) ** SHARPNESS)


def sentence_starts(ends: np.ndarray) -> np.ndarray:
    """Where sentences begin, given which words end one; after so many words a new one begins anyway."""
    first = np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1])
    sizes = np.append(first[1:], len(ends)) - first
    if sizes.max() <= SENTENCE_WORDS:
        return first
    pieces = -(-sizes // SENTENCE_WORDS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(first, pieces) + nth * SENTENCE_WORDS


class WordNumbers(dict):
    """Numbers words in the order they turn up and notes the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordValues:
    """Looks words up in a table that ``work`` fills for many new words at a time."""

    def __init__(self, work) -> None:
        kept.clear()
        self.work, self.numbers, self.table = work, WordNumbers(), None

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The values of each text's words. Once there are too many words, all are forgotten."""
        if len(self.numbers) > WORD_CACHE:
            self.numbers, self.table = WordNumbers(), None
        numbers = self.numbers
        places = [np.array([numbers[w] for w in words], np.int64) for words in texts]
        new, numbers.new = numbers.new, []
        parts = [self.work(new[at : at + 512]) for at in range(0, len(new), 512)]
        if parts:
            self.table = np.concatenate(parts if self.table is None else [self.table, *parts])
        return [self.table[p] if len(p) else p for p in places]


@dataclass
class ToxicityModel:
    landmarks: Landmarks | None
    weights: np.ndarray
    bias: float

    def scorer(self):
        """What scores lists of texts within a task."""
        if self.landmarks is None:
            return lambda texts: [float(sigmoid(self.bias))] * len(texts)

        def value(words: list[str]) -> np.ndarray:
            """A word's worth, and 1j if it ends a sentence plus 2j if it is a letter."""
            marks = np.fromiter((ends_sentence(w) + 2 * is_letter(w) for w in words), int, len(words))
            return self.landmarks.similarity(words) @ self.weights + 1j * marks

        values = WordValues(value)

        def score(texts: list) -> list[float]:
            worst = np.zeros(len(texts))
            for i, each in enumerate(values.of([words_of(t) for t in texts])):
                letter = each.imag >= 2
                if (letter[3:] & letter[2:-1] & letter[1:-2] & letter[:-3]).any():
                    words = join_letters(words_of(texts[i]))
                    each = value(words)
                if len(each):
                    worst[i] = np.add.reduceat(each.real, sentence_starts(each.imag % 2 == 1)).max()
            return sigmoid(worst + self.bias).tolist()

        return score

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic."""
        return text_udf(self.scorer, "double", pa.float64())(text)


def choose_landmarks(sample: DataFrame, count: int) -> dict[str, int]:
    """Words that set toxic texts apart, no two of them nearly alike, and how often each is an insult.

    A word counts once for each word it follows, so that many copies of one
    document count once. The number is 0 for words that harmless texts use too,
    or that are too rare to be sure of.
    """

    def pairs(texts: list) -> list[list[str]]:
        found = []
        for text in texts:
            words = [NOT_LETTERS.sub("", w) for w in words_of(text)]
            found.append(list({f"{b} {a}" for a, b in zip(["", *words], words, strict=False) if len(b) > 2}))
        return found

    seen = sample.select("label", F.explode(text_udf(lambda: pairs, "array<string>", pa.list_(pa.string()))("text")).alias("pair"))
    seen = seen.groupBy("pair").agg(F.max("label").alias("toxic"), F.min("label").alias("always"))
    counts = seen.groupBy(F.split("pair", " ")[0].alias("word")).agg(F.sum("always").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    value = F.col("toxic") * F.log((F.col("toxic") + 0.1) / (F.col("clean") + 1.0))
    best = counts.filter("toxic > 1").orderBy(value.desc(), "word").limit(count * 8).collect()
    words = [r["word"] for r in best]
    taken: list[int] = []
    if words:
        # A few landmarks at a time: the driver needn't hold the tables of all.
        alike = np.concatenate([Landmarks(words[at : at + 64]).similarity(words) for at in range(0, len(words), 64)], axis=1)
        for i in range(len(words)):
            if len(taken) < count and (not taken or alike[i, taken].max() < 0.4):
                taken.append(i)
    return {words[i]: best[i]["toxic"] if best[i]["toxic"] >= SURE_INSULT and not best[i]["clean"] else 0 for i in taken}


def harmless_words(sample: DataFrame, marks: Landmarks) -> frozenset[str]:
    """Words of harmless texts that look like a disguised insult."""

    def work(texts: list) -> list[list[str]]:
        words = sorted({NOT_LETTERS.sub("", w) for t in texts for w in words_of(t)})
        found = [words[i] for at in range(0, len(words), 512) for i in at + np.flatnonzero(marks.compare(words[at : at + 512])[1].any(1))]
        return [found] + [[]] * (len(texts) - 1)

    found = sample.filter("label = 0").select(F.explode(text_udf(lambda: work, "array<string>", pa.list_(pa.string()))("text")).alias("word"))
    return frozenset(r["word"] for r in found.distinct().collect())


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", bound: int = 6_000, landmarks: int = 96) -> ToxicityModel:
    """Learn from at most ``bound`` labelled documents.

    Each document is represented by the sentence nearest to the landmarks, and
    each sure insult also stands by itself as often as texts show it, since most
    sentences hold several and one must be enough. The machine minimises squared hinge loss on features whitened by the
    landmarks' own similarities; a fifth of the rows, unseen by it, turns its
    margins into probabilities.
    """
    sample = labelled_sample(documents, labels, label, bound)
    insults = choose_landmarks(sample, landmarks)
    words = list(insults)
    if not words:
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return ToxicityModel(None, np.zeros(0), 30.0 * (2 * round(share) - 1))
    marks = Landmarks(words, frozenset(w for w, n in insults.items() if n))
    marks = Landmarks(words, marks.insults, harmless_words(sample, marks))

    def nearest() -> object:
        values = WordValues(marks.similarity)

        def work(texts: list) -> list:
            split = [join_letters(words_of(t)) for t in texts]
            found = []
            for part, each in zip(split, values.of(split), strict=True):
                if not part:
                    found.append(np.zeros(len(words), np.float32))
                    continue
                ends = np.fromiter(map(ends_sentence, part), bool, len(part))
                sums = np.add.reduceat(each, sentence_starts(ends))
                found.append(sums[sums.sum(1).argmax()])
            return found

        return work

    rows = sample.select("label", text_udf(nearest, "array<float>", pa.list_(pa.float32()))("text").alias("x")).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, len(words))
    y = rows["label"].to_numpy().astype(np.float64)
    alone = np.repeat(marks.similarity(words), list(insults.values()), axis=0)
    x, y = np.concatenate([x, alone]), np.concatenate([y, np.ones(len(alone))])
    order = np.lexsort((x.sum(1), y))  # a fixed order, whatever order the rows came in
    x, y, held = x[order], y[order], np.arange(len(y)) % 5 == 0
    size, axes = np.linalg.eigh(marks.similarity(words).astype(np.float64))
    white = axes / np.sqrt(np.maximum(size, 1e-3))
    weights, bias = squared_hinge(x[~held] @ white, 2 * y[~held] - 1)
    weights = white @ weights
    slope, shift = fit_logistic(x[held] @ weights + bias, y[held])
    return ToxicityModel(marks, weights * slope, bias * slope + shift)


def squared_hinge(x: np.ndarray, side: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine, by Newton steps on the rows within the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        inside = side * (x @ weights) < 1
        near = x[inside]
        step = np.linalg.solve(ridge + 2 * cost * near.T @ near, 2 * cost * near.T @ side[inside])
        if np.allclose(step, weights, atol=1e-6):
            break
        weights = (weights + step) / 2 if _ > 20 else step
    return weights[:-1], float(weights[-1])
