"""Operators on a tiny hand-built log covering the edge cases.

Topic ``test`` declares partitions 0 to 3; partition 2 is empty, partition 1
has a trimmed head, a gap, a NULL and an invalid UTF-8 payload, partition 3
holds one empty payload. The payloads are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logcursor.functions import decode_utf8, format_record
from logcursor.operators import positions as pos
from logcursor.operators.records import latest_versions
from logcursor.operators.sequence import with_neighbour, with_prefix
from logcursor.schema import COMMIT_SCHEMA, LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


LOG = [
    ("test", 0, 0, b"a", 0),
    ("test", 0, 1, b"b", 30),
    ("test", 0, 2, b"STOP", 60),
    ("test", 0, 3, b"d", 90),
    ("test", 1, 5, "é".encode(), 10),
    ("test", 1, 6, None, 70),
    ("test", 1, 9, b"a\xffb", 130),
    ("test", 3, 0, b"", 20),
]
COMMITS = {
    "full": {0: 2, 1: 6, 2: 0, 3: 1},
    "partial": {0: 2, 1: 6, 3: 1},
    "stale": {0: 99, 1: 2, 2: 0, 3: 0},
}


@pytest.fixture(scope="module")
def tables(spark):
    log_rows = [
        (t, p, o, None, None if v is None else bytearray(v), ts(s), 0, None) for t, p, o, v, s in LOG
    ]
    # Repeat one row to check that landed repeats change nothing.
    log_rows.append(log_rows[0])
    log = spark.createDataFrame(log_rows, LOG_SCHEMA)
    commits = [
        (g, "test", p, o, 1, ts(0), None) for g, per in COMMITS.items() for p, o in per.items()
    ] + [("rewound", "test", 0, 3, 1, ts(0), None), ("rewound", "test", 0, 1, 2, ts(1), None)]
    commits = spark.createDataFrame(commits, COMMIT_SCHEMA)
    groups = spark.createDataFrame(
        [(g, "test") for g in ["full", "partial", "stale", "rewound"]], "group_id string, topic string"
    )
    partitions = spark.createDataFrame([("test", p) for p in range(4)], "topic string, partition int")
    return log, commits, groups, partitions


def by_partition(df, col, group=None):
    if group is not None:
        df = df.where(F.col("group_id") == group)
    return {r.partition: r[col] for r in df.collect()}


def test_log_bounds(tables):
    log, _, _, parts = tables
    b = pos.log_bounds(log, parts).collect()
    assert {r.partition: (r.earliest, r.latest, r.n_records) for r in b} == {
        0: (0, 4, 4),
        1: (5, 10, 3),
        2: (0, 0, 0),
        3: (0, 1, 1),
    }


def test_offset_for_time(tables):
    log, _, _, parts = tables
    got = by_partition(pos.offset_for_time(log, parts, str(ts(60))), "offset")
    assert got == {0: 2, 1: 6, 2: 0, 3: 1}


def test_committed_offsets_rewound(tables):
    log, commits, groups, parts = tables
    got = by_partition(pos.committed_offsets(commits, groups, parts), "next_offset", "rewound")
    assert got == {0: 1, 1: None, 2: None, 3: None}


def test_start_all_or_latest(tables):
    log, commits, groups, parts = tables
    df = pos.start_all_or_latest(log, commits, groups, parts)
    assert by_partition(df, "start_offset", "full") == {0: 2, 1: 6, 2: 0, 3: 1}
    assert by_partition(df, "start_offset", "partial") == {0: 4, 1: 10, 2: 0, 3: 1}


def test_start_committed_or_default(tables):
    log, commits, groups, parts = tables
    df = pos.start_committed_or_default(commits, groups, parts, default=7)
    assert by_partition(df, "start_offset", "partial") == {0: 2, 1: 6, 2: 7, 3: 1}


def test_clamp_and_reset(tables):
    log, commits, groups, parts = tables
    assert by_partition(pos.clamp_to_earliest(log, commits, groups, parts), "start_offset", "stale") == {
        0: 99,
        1: 5,
        2: 0,
        3: 0,
    }
    reset = pos.reset_out_of_range(log, commits, groups, parts)
    assert by_partition(reset, "start_offset", "stale") == {0: 4, 1: 10, 2: 0, 3: 0}
    assert by_partition(reset, "was_reset", "stale") == {0: True, 1: True, 2: False, 3: False}
    assert by_partition(reset, "was_reset", "partial")[2] is False


def test_ranges_and_counts(tables):
    log, commits, groups, parts = tables
    ranges = pos.batch_ranges(log, commits, groups, parts)
    full = {r.partition: (r.from_offset, r.until_offset) for r in ranges.where(F.col("group_id") == "full").collect()}
    assert full == {0: (2, 4), 1: (6, 10), 2: (0, 0), 3: (1, 1)}
    counted = pos.count_records_in_ranges(log, ranges, 100)
    assert by_partition(counted, "n_records", "full") == {0: 2, 1: 2, 2: 0, 3: 0}


def test_decode_and_format(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,), (bytearray(b""),)], "v binary")
    got = [r.s for r in df.select(decode_utf8("v").alias("s")).collect()]
    assert got == ["a�b", None, ""]
    lines = [r.s for r in df.select(format_record(F.lit(9), "v").alias("s")).collect()]
    assert lines == ["Offset 9, message: a�b", "Offset 9, message: null", "Offset 9, message: "]


def test_versions_pick_latest(spark):
    rows = [
        ("t", 0, 1, None, bytearray(b"old"), ts(0), 0, None),
        ("t", 0, 1, None, bytearray(b"new"), ts(5), 0, None),
        ("t", 0, 2, None, bytearray(b"x"), ts(3), 0, None),
        ("t", 0, 2, None, bytearray(b"y"), ts(3), 0, None),
    ]
    got = latest_versions(spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    assert {r.offset: bytes(r.value) for r in got} == {1: b"new", 2: b"y"}


@pytest.mark.parametrize("block", [1, 2, 1 << 16])
def test_blocked_windows_equal_plain_ones(spark, block):
    offsets = [0, 1, 2, 5, 6, 7, 8, 20, 21, 40]
    df = spark.createDataFrame([("t", 0, o, o % 3) for o in offsets], "topic string, partition int, offset long, w long")
    nxt = with_neighbour(df, ["topic", "partition"], "offset", ["offset"], "next", block_size=block)
    got = {r.offset: (r.has_next, r.next_offset) for r in nxt.collect()}
    want = {o: (i + 1 < len(offsets), offsets[i + 1] if i + 1 < len(offsets) else None) for i, o in enumerate(offsets)}
    assert got == want
    pre = with_prefix(
        df,
        ["topic", "partition"],
        "offset",
        [("n", "count", F.lit(1), True), ("s", "sum", F.col("w"), False), ("m", "max", F.col("w"), False)],
        block_size=block,
    )
    got = {r.offset: (r.n, r.s, r.m) for r in pre.collect()}
    ws = [o % 3 for o in offsets]
    want = {o: (i + 1, sum(ws[:i]), max(ws[:i]) if i else None) for i, o in enumerate(offsets)}
    assert got == want
