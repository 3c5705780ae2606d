"""The class model: exact counts, sound probabilities, and texts it has not learned. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logcursor.llm import class_model
from logcursor.llm.class_model import exchange, text_probabilities

SCHEMA = "doc_id long, text string, score string, row string"


def two_languages(n: int, seed: int) -> list[tuple]:
    """Texts of nouns and verbs in turn, in one of two invented languages."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        tongue = rng.choice("ab")
        words = [f"{tongue}{'nv'[k % 2]}{int(rng.paretovariate(0.8)) % 300}" for k in range(rng.randint(3, 60))]
        rows.append((i, " ".join(words).title(), "x", None))
    return rows


def base_scores(rows: list[tuple], learned) -> list[tuple]:
    split = [(i, (t or "").lower().encode().split() + [b""]) for i, t, *_ in rows]
    counts = Counter(w for i, words in split if learned(i) for w in words)
    out = []
    for i, words in split:
        score = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        out.append((i, bool(learned(i)), len(words), sum(w in counts for w in words), counts.total(), round(score, 6)))
    return sorted(out, key=str)


@pytest.mark.parametrize("numbered", [200_000, 40])
def test_base_is_exact_and_the_model_better(spark, monkeypatch, numbered):
    monkeypatch.setattr(class_model, "NUMBERED_WORDS", numbered)  # 40: most words are looked up by the join
    rows = two_languages(400, 5)
    odd = [(400, None, "x", "y"), (401, " \n", "x", "y"), (402, "new " * 3000, "x", "y"), (None, "an1", "x", "y"), (3, "an1 av1", "x", "y")]
    found = text_probabilities(spark.createDataFrame(rows + odd, SCHEMA), F.col("doc_id") % 4 != 1).collect()
    exact = [(r.doc_id, r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found]
    assert sorted(exact, key=str) == base_scores(rows + odd, lambda i: i is not None and i % 4 != 1)
    held = [r for r in found if not r.learned and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    assert all(r.score <= 0 for r in found)


def test_probabilities_of_one_word_texts_sum_to_that_of_one_word(spark):
    """Each known word once, and one new word, followed by the end: no more than all there is."""
    rows = two_languages(200, 6)
    known = sorted({w for _, t, *_ in rows for w in t.lower().split()})
    asked = [(1000 + i, w, "", "") for i, w in enumerate([*known, "new"])]
    found = text_probabilities(spark.createDataFrame(rows + asked, SCHEMA), F.col("doc_id") < 1000)
    assert 0 < sum(10**r.score for r in found.filter("doc_id >= 1000").collect()) <= 1 + 1e-9


def test_nothing_to_learn_from(spark):
    rows = two_languages(3, 7)
    found = text_probabilities(spark.createDataFrame(rows, SCHEMA), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in found] == [(0, 0, 0.0)] * 3
    assert all(math.isfinite(r.score) for r in found)
    assert text_probabilities(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_exchange_finds_words_that_behave_alike():
    """Words of three kinds that follow one another in turn end up in three classes."""
    rng = np.random.default_rng(8)
    kind = np.arange(30) % 3
    pairs = np.zeros((31, 31))
    pairs[1:, 1:] = rng.integers(5, 50, (30, 30)) * ((kind[:, None] + 1) % 3 == kind)
    of = exchange(pairs, 4)
    assert of[0] == 0
    assert len({(k, c) for k, c in zip(kind, of[1:], strict=True)}) == 3
