"""Property tests: blocked windows and range counts equal brute-force results.

Inputs are generated: random sparse offsets over several partitions, random
block sizes, random repeats and random group positions.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logcursor.operators import positions as pos
from logcursor.operators.sequence import with_neighbour, with_prefix

KEYS = ["topic", "partition"]
partitions = st.dictionaries(
    st.integers(0, 3), st.sets(st.integers(0, 400), min_size=1, max_size=40), min_size=1, max_size=4
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, parts):
    rows = [("t", p, o, (o * 7) % 5) for p, offs in parts.items() for o in offs]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, w long")


@SETTINGS
@given(parts=partitions, block=st.sampled_from([1, 3, 16, 1 << 16]))
def test_neighbours_and_prefixes(spark, parts, block):
    df = _frame(spark, parts)
    prev = with_neighbour(df, KEYS, "offset", ["offset"], "prev", block_size=block)
    pre = with_prefix(
        df, KEYS, "offset", [("n", "count", F.lit(1), True), ("s", "sum", F.col("w"), True), ("m", "max", F.col("w"), False)],
        block_size=block,
    )
    got_prev = {(r.partition, r.offset): (r.has_prev, r.prev_offset) for r in prev.collect()}
    got_pre = {(r.partition, r.offset): (r.n, r.s, r.m) for r in pre.collect()}
    for p, offs in parts.items():
        ordered = sorted(offs)
        for i, o in enumerate(ordered):
            assert got_prev[(p, o)] == (i > 0, ordered[i - 1] if i else None)
            ws = [(x * 7) % 5 for x in ordered]
            assert got_pre[(p, o)] == (i + 1, sum(ws[: i + 1]), max(ws[:i]) if i else None)


@SETTINGS
@given(parts=partitions, starts=st.lists(st.integers(0, 450), min_size=1, max_size=3), repeats=st.integers(1, 2))
def test_range_counts(spark, parts, starts, repeats):
    rows = [("t", p, o) for p, offs in parts.items() for o in offs for _ in range(repeats)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long")
    ranges = spark.createDataFrame(
        [(f"g{i}", "t", p, s, 10_000) for i, s in enumerate(starts) for p in range(4)],
        "group_id string, topic string, partition int, from_offset long, until_offset long",
    )
    got = {(r.group_id, r.partition): r.n_records for r in pos.count_records_in_ranges(log, ranges, 100).collect()}
    for i, s in enumerate(starts):
        for p in range(4):
            want = len([o for o in parts.get(p, ()) if o >= s])
            assert got[(f"g{i}", p)] == want


values = st.lists(st.integers(-5000, 5000), min_size=1, max_size=60)


@SETTINGS
@given(groups=st.dictionaries(st.sampled_from(["a", "b", "c"]), values, min_size=1), block=st.sampled_from([1, 64, 1 << 20]))
def test_exact_percentiles_nearest_rank(spark, groups, block):
    import math

    from logcursor.operators.quantiles import exact_percentiles

    rows = [(g, v / 1000.0) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double")
    ps = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "x", ps, scale=1000, with_max="mx", block_size=block).collect()}
    for g, vs in groups.items():
        ordered = sorted(v / 1000.0 for v in vs)
        n = len(ordered)
        row = got[g]
        assert row.n == n and row.mx == ordered[-1]
        for name, p in ps.items():
            rank = math.ceil(round(p * n, 9))
            assert row[name] == ordered[rank - 1]
