"""Periodic runs against comparison of all words. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from logcursor.llm import periodic_runs
from logcursor.llm.queries import run_digests


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, period and length of every run, by trying every period at every place."""
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, period, end - start) for (start, end), period in found.items())


def repetitive_text(rng: random.Random) -> str:
    words: list = []
    for _ in range(rng.randint(0, 6)):
        part = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(rng.choice([1, 2, 5, 15, 16, 17, 31, 32, 33, 34, 65]))]
        words += (part * 9)[: int(len(part) * rng.choice([1, 2, 3.9, 4, 4.1, 8]))]
    return rng.choice([" ", "\n", " \t"]).join(words)


def expected(doc_id, text) -> tuple:
    words = (text or "").encode().split()
    runs = all_runs(words)
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    top = (None,) * 4
    if runs:
        start, period, length = min(runs, key=lambda r: (-Fraction(r[2], r[1]), r[0], r[1]))
        top = start, length, period, 1000 * length // period
    lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    return (doc_id, len(runs), *top, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("block", [400_000, 50])
def test_all_runs_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", block)
    rng = random.Random(block)
    rows = [(i, repetitive_text(rng), "x") for i in range(150)]
    rows += [(150, None, "x"), (151, "", None), (152, " \n\t", "x"), (None, "a b " * 9, "x"), (3, rows[3][1], "x"), (154, "so  so " * 2000, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, run_digests(documents).collect()), key=str)
    assert found == sorted((expected(i, t) for i, t, _ in rows), key=str)


def test_no_rows_give_no_runs(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
