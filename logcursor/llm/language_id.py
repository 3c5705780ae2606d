"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are reduced to lower-case letters and single spaces. Their one-, two- and
three-letter groups fall into a fixed number of slots by hash; a slot counts by
the logarithm of its frequency times its inverse document frequency over the
whole corpus. The regression learns one example at a time with the
follow-the-regularised-leader rule, whose elastic-net penalties leave most
weights at zero. A temperature fitted on texts unseen in training makes the
scores probabilities.

Every language that occurs in the labels is learned, however many there are.
The work of learning grows with the number of languages times that of rows.

Defined results: a null text, or one without a letter, is ``und`` with score 0.
Without labelled rows every text is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcursor.llm.calibration import fit_temperature
from logcursor.llm.tables import SLICE_ROWS, text_udf

SLOTS = 1 << 13
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
#: Rows that each language is learned from, if it has them, however many languages there are.
LANGUAGE_ROWS = 40


def slot_counts(text: str | None) -> np.ndarray | None:
    """How often each slot's n-grams occur, or None for a text without a letter."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # numerals such as fractions are no letters
        return None
    code = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    two = code[:-1] * np.uint32(0x9E3779B1) + code[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + code[2:]
    grams = np.concatenate([code, two * np.uint32(0xC2B2AE3D) + np.uint32(1), three * np.uint32(0x27D4EB2F) + np.uint32(2)])
    return np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=SLOTS)


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and how many texts have letters."""

    def work(batches):
        total, texts = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                for text in batch.column(0).slice(at, SLICE_ROWS).to_pylist():
                    counts = slot_counts(text)
                    if counts is not None:
                        total += counts > 0
                        texts += 1
        yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, SLOTS), "n": np.append(texts, total)})

    found = documents.select("text").mapInArrow(work, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(SLOTS + 1, np.int64)
    for row in found:
        out[row["slot"] + 1] = row["n"]
    return out[1:], int(out[0])


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    value = np.log1p(counts) * rarity
    return value / max(np.sqrt(value @ value), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray  # slots by languages
    temperature: float

    def scorer(self):
        weights = np.ascontiguousarray(self.weights.T)

        def work(texts: list) -> list[dict]:
            found = []
            for text in texts:
                counts = slot_counts(text) if self.languages else None
                if counts is None:
                    found.append({"language": UNKNOWN, "score": 0.0})
                    continue
                logits = weights @ weighted(counts, self.rarity) / self.temperature
                chance = np.exp(logits - logits.max())
                best = int(chance.argmax())
                found.append({"language": self.languages[best], "score": float(chance[best] / chance.sum())})
            return found

        return work

    def identify(self, text: Column) -> Column:
        """A struct of the most likely ``language`` and its probability, ``score``."""
        return text_udf(self.scorer, "struct<language:string,score:double>", pa.struct([("language", pa.string()), ("score", pa.float64())]))(text)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, classes: int, rounds: int = 2) -> np.ndarray:
    """Weights after some rounds over sparse rows (slots, values).

    ``sums`` holds what the gradients have asked for; weights follow from it
    with penalties on their size and their squares.
    """
    rate, steady, lasso, ridge = 0.5, 1.0, 0.02, 0.02
    sums, squares = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def weights(slots):
        z = sums[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - lasso, 0)
        return -shrunk / ((steady + np.sqrt(squares[slots])) / rate + ridge)

    rng = np.random.default_rng(5)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slots, values = rows[i]
            now = weights(slots)
            logits = values @ now
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label[i]] -= 1
            slope = np.outer(values, error)
            grown = squares[slots] + slope**2
            sums[slots] += slope - (np.sqrt(grown) - np.sqrt(squares[slots])) / rate * now
            squares[slots] = grown
    return weights(slice(None))


def fit_language(documents: DataFrame, learn: Column, bound: int = 4_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``bound`` of the rows where ``learn`` holds.

    Rarer languages get as many rows as frequent ones where they have them, and
    each gets ``LANGUAGE_ROWS`` even if that makes more than ``bound``. Document
    frequencies are counted over all rows where ``learn`` holds.
    """
    learnable = documents.filter(learn)
    known = learnable.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().collect()
    frequency, texts = document_frequencies(learnable)
    rarity = np.log((1 + texts) / (1 + frequency))
    if not sizes:
        return LanguageModel([], rarity, np.zeros((SLOTS, 0)), 1.0)
    each = max(bound / len(sizes), LANGUAGE_ROWS)
    shares = documents.sparkSession.createDataFrame([(r["lang"], each / r["count"]) for r in sizes], "lang string, share double")
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 24)) / float(1 << 24)
    sample = known.join(F.broadcast(shares), "lang").filter(chance < F.col("share"))

    def sparse():
        def work(texts: list) -> list:
            found = []
            for text in texts:
                counts = slot_counts(text)
                slots = np.flatnonzero(counts) if counts is not None else np.zeros(0, int)
                found.append(slots * 65536 + np.minimum(counts[slots], 65535) if len(slots) else slots)
            return found

        return work

    rows = sample.select("lang", F.xxhash64("text").alias("order"), text_udf(sparse, "array<int>", pa.list_(pa.int32()))("text").alias("x"))
    rows = rows.filter(F.size("x") > 0).toArrow().sort_by("order")
    languages = sorted(set(rows["lang"].to_pylist()))
    places = {lang: i for i, lang in enumerate(languages)}
    label = np.array([places[x] for x in rows["lang"].to_pylist()], int)
    examples = []
    for packed in rows["x"]:
        packed = packed.values.to_numpy()
        examples.append((packed >> 16, weighted(packed & 65535, rarity[packed >> 16])))
    # Every fifth row of a language is held back, but never its first ones.
    nth = np.zeros(len(label), int)
    for i in range(len(languages)):
        nth[label == i] = np.arange((label == i).sum())
    held = nth % 5 == 4
    learned = [x for x, h in zip(examples, held, strict=True) if not h]
    weights = follow_the_leader(learned, label[~held], len(languages))
    logits = np.array([v @ weights[s] for (s, v), h in zip(examples, held, strict=True) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, rarity, weights, fit_temperature(logits, label[held]))
