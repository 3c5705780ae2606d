"""Near duplicates, repeated passages and vector search against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logcursor.llm import simhash, substring_dedup
from logcursor.llm.components import smallest_reachable
from logcursor.llm.fm_index import PassageIndex
from logcursor.llm.simhash import near_duplicates
from logcursor.llm.substring_dedup import remove_repeated_passages
from logcursor.llm.vector_search import nearest

SCHEMA = "doc_id long, text string, print string, cut long"


def made_up_documents(n: int, seed: int) -> list[tuple]:
    """Random words with shared passages, copies, nulls, empties, a long text and a text of one word."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(15, 40))) for _ in range(6)]
    rows = []
    for i in range(n):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 20))), rng.choice(passages), " ".join(rng.choices(words, k=9))]
        rows.append((i * 3 % 101, " \n".join(parts[: rng.randint(1, 3)]), "x", 1))
    rows += [(200, None, None, None), (201, "", "y", 2), (202, " \t\n", "y", 2), (None, passages[0], "z", 3), (204, "ok " * 3000, "", 0), (205, "ok " * 400, "", 0)]
    return rows + [(206, rows[0][1], "", 0), (206, rows[0][1], "", 0), (207, "one", None, 5), (208, "One", None, 5)]


def without_repeats(rows: list[tuple], window: int) -> list[tuple]:
    split = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first: dict = {}
    for i, words in split:
        for a in range(len(words) - window + 1):
            key = tuple(words[a : a + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        keep = [True] * len(words)
        for a in range(len(words) - window + 1):
            if i is not None and first[tuple(words[a : a + window])] < i:
                keep[a : a + window] = [False] * window
        out.append((i, len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode()))
    return out


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("shard", [4000, 2])
def test_passages_go_where_an_earlier_document_has_them(spark, monkeypatch, shard):
    monkeypatch.setattr(substring_dedup, "SHARD_RUNS", shard)  # 2: word groups spread over many shards
    rows = made_up_documents(90, 1)
    cut = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=12)
    assert cut.columns == ["doc_id", "text", "print", "cut"]
    assert in_order(cut.select("doc_id", "cut.*").collect()) == in_order(without_repeats(rows, 12))


@pytest.mark.parametrize("remove", [remove_repeated_passages, lambda docs: corpus_pipeline.cut_repeated_passages(docs.sparkSession, docs, "")])
def test_texts_are_shuffled_once(spark, remove):
    """The search for repeats and the final cut share one shuffle of the texts."""
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage, 0), (2, f"own {passage} words", 0), (3, f"{passage} end", 0)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = remove(spark.createDataFrame(rows, "doc_id long, text string, n_chars int"))
        cut.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"ReusedExchange \[[^\]]*\btext#", cut._jdf.queryExecution().executedPlan().toString())


def test_equal_surroundings_are_not_searched(spark, monkeypatch):
    """Of copies, the first document is known; their words need not be fetched."""
    fetched = []
    fetch = substring_dedup.fetch_words
    monkeypatch.setattr(substring_dedup, "fetch_words", lambda keyed, runs, window: fetched.append(runs.count()) or fetch(keyed, runs, window))
    text = " ".join(f"c{i}" for i in range(200))
    cut = remove_repeated_passages(spark.createDataFrame([(i, text) for i in (5, 3, 9)], "doc_id long, text string"))
    assert sorted(cut.select("doc_id", "cut.n_removed").collect()) == [(3, 0), (5, 200), (9, 200)]
    assert fetched == [0]


def test_passage_index_finds_every_window():
    rng = np.random.default_rng(2)
    sizes = np.array([30, 9, 10, 55, 1])
    words = rng.integers(1, 3, sizes.sum())
    index = PassageIndex(words, sizes, 10)
    starts = np.cumsum(sizes) - sizes
    groups: dict = {}
    for passage, start, group in zip(*index.matches()):
        at = starts[passage] + start
        groups.setdefault(tuple(words[at : at + 10]), set()).add(group)
    assert sum(max(0, s - 9) for s in sizes) == len(index.matches()[0])
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def components_of(rows, distance=2):
    prints = {(t or ""): simhash.fingerprint_of(t, 3) for _, t, *_ in rows}
    nodes: dict = dict.fromkeys(prints.values(), 1 << 60)  # rows without an id link others too
    for i, t, *_ in rows:
        if i is not None:
            nodes[prints[t or ""]] = min(i, nodes[prints[t or ""]])
    label = {p: i for p, i in nodes.items()}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return [(i, prints[t or ""], label[prints[t or ""]] if label[prints[t or ""]] < 1 << 60 else None) for i, t, *_ in rows]


@pytest.mark.parametrize("bucket", [100_000, 1])
def test_near_duplicates_are_all_linked(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket)  # 1: every bucket is searched by variants
    rng = random.Random(3)
    base = [f"t{i}" for i in range(500)]
    rows = made_up_documents(20, 4)
    for i in range(40):
        text = list(base)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(500)] = f"u{rng.randrange(9)}"
        rows.append((300 + i, " ".join(text), "", 0))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert in_order(found.collect()) == in_order(components_of(rows))


def test_thresholds_cover_the_distance():
    bits = np.random.default_rng(4).integers(0, 2, (500, 64)).astype(float)
    for n in (500, 10**9):
        parts = simhash.plan_parts(bits.T @ bits * n / 500, n, 2)
        unused = 3 if n == 500 else 2
        assert sum(p.threshold for p in parts) >= 2 - unused + 1
        assert sorted(b for p in parts for b in p.bits) == list(range(64))


def test_components_of_long_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[50:150] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [1.0, None] + [0.0] * 6), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [1.0] * 8), (404, [1.0]), (50, vectors[50].tolist())]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    ids = np.append(np.arange(300), 50)  # row 50 is there twice, as a query and as a candidate
    whole = np.floor(vectors[ids] * 256).astype(int)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(int(ids[q]), r + 1, int(ids[i]), int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_every_vector_of_a_repeated_id_takes_part(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 1.0]), (1, [2.0, 5.0]), (1, [2.0, 5.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, scale=1)
    want = [(0, 1, 1, 3), (0, 2, 1, 2), (0, 3, 1, 2), (0, 4, 0, 0), (0, 1, 1, 5), (0, 2, 1, 5), (0, 3, 1, 1), (0, 4, 0, 0)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).collect() == []
    assert near_duplicates(empty).collect() == []
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect() == []


def test_copies_of_query_vectors_are_not_broadcast(spark):
    """Queries are copied for every shard; that is too much for the driver, however small the queries are."""
    found = nearest(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(100)], "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert found.count() == 10 and len(found.collect()) == 10
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
