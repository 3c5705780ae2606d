"""Approximate statistics within their allowed error, and the per-partition sample's laws."""

import pytest
from pyspark.sql import functions as F

from logcursor.plans import stats as s
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_keys_within_five_percent(spark, dataset):
    base = data_dir(dataset)
    got = {(r.topic, r.partition): r.approx_keys for r in s.approx_distinct_keys(spark, base).collect()}
    want = duck(base).execute(s.APPROX_DISTINCT_KEYS_EXACT_SQL).fetchall()
    assert len(got) == len(want)
    for topic, part, exact in want:
        est = got[(topic, part)]
        assert abs(est - exact) <= 0.05 * exact
        if exact == 0:
            assert est == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_keys(spark, dataset):
    base = data_dir(dataset)
    got = {(r.topic, bytes(r.key)): r.approx_share for r in s.approx_heavy_keys(spark, base).collect()}
    want = {(t, bytes(k)): sh for t, k, sh in duck(base).execute(s.HEAVY_KEYS_EXACT_SQL).fetchall()}
    assert set(want) <= set(got)
    for key, share in got.items():
        assert share >= 0.005
        if key in want:
            assert abs(share - want[key]) <= 0.1 * want[key]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_value_size_quantiles(spark, dataset):
    base = data_dir(dataset)
    got = {r.topic: r for r in s.approx_value_size_quantiles(spark, base).collect()}
    want = duck(base).execute(s.VALUE_SIZE_QUANTILES_EXACT_SQL).fetchall()
    assert len(got) == len(want)
    for topic, n, *qs in want:
        row = got[topic]
        assert row.n_values == n
        for est, ref in zip([row.p50, row.p90, row.p99], qs):
            assert abs(est - ref) <= 0.05 * ref


def test_sample_laws(spark):
    base = data_dir("odd")
    a = s.sample_per_partition(spark, base, k=100, seed=7)
    rows = a.collect()
    keys = [(r.topic, r.partition, r.offset) for r in rows]
    assert len(keys) == len(set(keys))
    counts = duck(base).execute(
        'SELECT topic, "partition", least(100, count(DISTINCT "offset")) FROM log_records GROUP BY ALL'
    ).fetchall()
    per = a.groupBy("topic", "partition").agg(F.count("*").alias("n")).collect()
    assert sorted((r.topic, r.partition, r.n) for r in per) == sorted(counts)
    again = sorted((r.topic, r.partition, r.offset) for r in s.sample_per_partition(spark, base, k=100, seed=7).collect())
    assert again == sorted(keys)
    other = sorted((r.topic, r.partition, r.offset) for r in s.sample_per_partition(spark, base, k=100, seed=8).collect())
    assert other != sorted(keys)


def test_frequent_keys_bound_with_tiny_capacity(spark):
    import random

    from logcursor.operators.sketches import frequent_keys

    rnd = random.Random(5)
    # A skewed key mix made up for the test: one key holds a third of the rows.
    keys = ["hot"] * 3000 + [f"k{rnd.randint(0, 400)}" for _ in range(6000)] + [None] * 200
    rnd.shuffle(keys)
    df = spark.createDataFrame([("t", k) for k in keys], "topic string, key string").repartition(5)
    capacity = 20
    est, tot = frequent_keys(df, "topic", "key", capacity)
    n = tot.first().n
    assert n == len(keys)
    got = {r.key: r.est for r in est.collect()}
    exact = {}
    for k in keys:
        if k is not None:
            exact[k] = exact.get(k, 0) + 1
    slack = n / (capacity + 1)
    for k, c in got.items():
        assert c <= exact[k] and exact[k] - c <= slack
    for k, c in exact.items():
        if c > slack:
            assert k in got
