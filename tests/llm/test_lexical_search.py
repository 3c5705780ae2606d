"""Ranked search against scores computed for every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from logcursor.llm import lexical_search
from logcursor.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCUMENTS, ITEMS = "doc_id long, text string, m string, terms string", "item_id long, text string, rank int"


def terms_of(text: str | None) -> Counter:
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def all_scores(documents: list, items: list, count: int) -> list[tuple]:
    counted = [(i, terms_of(t)) for i, t, *_ in documents if terms_of(t)]
    total = sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in {(i, t) for i, t, *_ in items}:
        scores = []
        for doc_id, terms in counted:
            m = 75 + 25 * terms.total() * len(counted) // total
            score = 0
            for term, times in terms_of(text).items():
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * frequency[term] + 1)))
                score += times * weight * (10**9 * terms[term] // (1000 * terms[term] + 12 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


def made_up_tables(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    words = ["The", "tHE", "of", "ÄRGER", "ärger", "x9", "don't", "a-b", " n", "日本"] + [f"w{i}" for i in range(80)]
    def text(longest):
        return " ".join(rng.choices(words, weights=[20] * 5 + [1] * 85, k=rng.randint(1, longest)))
    documents = [(i, text(rng.choice([4, 30, 300])), "x", None) for i in range(150)]
    copies = [(200 + i, documents[7][1], "x", None) for i in range(60)]
    odd = [(300, None, "x", "y"), (301, "", "x", "y"), (302, "... !", "x", "y"), (None, "the w1 w2", "x", "y"), (5, documents[6][1], "x", "y"), (303, "of the " * 5000, "", "")]
    items = [(i, text(25), 1) for i in range(12)]
    return documents + copies + odd, items + [items[0], (20, None, 1), (21, "?", 1), (22, "nowhere", 1), (23, documents[7][1], 1)]


@pytest.mark.parametrize(("segment", "block"), [(2_000_000, 8 << 20), (300, 200)])
def test_the_best_documents_are_found(spark, monkeypatch, segment, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    documents, items = made_up_tables(block)
    found = ranked_documents(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS), count=8)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == all_scores(documents, items, 8)


def test_empty_tables_give_nothing(spark):
    documents, items = made_up_tables(1)
    none, some = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame(documents, DOCUMENTS)
    assert ranked_documents(none, spark.createDataFrame(items, ITEMS)).collect() == []
    assert ranked_documents(some, spark.createDataFrame([], ITEMS)).collect() == []
