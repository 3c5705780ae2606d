"""Spreading a topic over more partitions, compared with the same done row by row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from logcursor.operators.records import latest_facts
from logcursor.plans import repartition
from logcursor.plans.repartition import number_rows, repartition_topic
from logcursor.schema import TABLE_SCHEMAS
from logcursor.sinks.commits import CommitLog
from tests.conftest import data_dir
from tests.oracle import canon_rows, duck
from tests.test_scans import plan_of


def moved_row_by_row(base: str, topic: str, count: int) -> tuple[list, dict]:
    con = duck(base)
    records = con.execute(
        """SELECT "partition", "offset", key, value, "timestamp" FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset"
           ORDER BY "timestamp" DESC, value DESC NULLS LAST, key DESC NULLS LAST) AS rn FROM log_records WHERE topic = ?) WHERE rn = 1 ORDER BY 1, 2""",
        [topic],
    ).fetchall()
    reached, new = {}, defaultdict(list)
    for record in records:
        partition, offset, key, _, time = record
        reached[partition] = max(time, reached.get(partition, time))
        new[(partition if key is None else crc32(key)) % count].append((reached[partition], partition, offset, record))
    commits = con.execute(
        'SELECT group_id, "partition", arg_max(next_offset, commit_seq) FROM commits WHERE topic = ? AND next_offset >= 0 GROUP BY ALL', [topic]
    ).fetchall()
    at = {(group, partition): position for group, partition, position in commits}
    rows, positions = [], {}
    for target in range(count):
        ordered = [record for *_, record in sorted(new[target], key=lambda r: r[:3])]
        rows += [(topic, p, o, target, i, key, value, time) for i, (p, o, key, value, time) in enumerate(ordered)]
        for group in {group for group, *_ in commits}:
            unread = (i for i, (p, o, *_) in enumerate(ordered) if o >= at.get((group, p), 0))
            positions[group, target] = next(unread, len(ordered))
    return rows, positions


@pytest.mark.parametrize(("dataset", "topic", "count"), [("sf0.01", "meter-readings", 16), ("odd", "account-events", 5)])
def test_log_and_positions(spark, scratch, dataset, topic, count):
    base = data_dir(dataset)
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    default = dataset == "sf0.01"
    got = repartition_topic(spark, base, topic, None if default else count, commits_dir=log.path, log_dir=f"{scratch}/log")
    rows, positions = moved_row_by_row(base, topic, count)
    assert canon_rows(got.collect()) == canon_rows(rows)
    current = log.read().where(f"topic = '{topic}' AND metadata = 'repartitioned'").collect()
    assert {(r.group_id, r.partition): r.next_offset for r in current} == positions
    latest = {(r.group_id, r.partition): r.next_offset for r in log.current().where(f"topic = '{topic}'").collect()}
    assert latest.items() >= positions.items()


def test_one_key_in_many_ranges(spark):
    rows = spark.range(5000).selectExpr("CAST(id % 10 = 0 AS INT) AS k", "id * 7919 % 5000 AS x")
    found = number_rows(rows, "k", ["x"], "n").orderBy("k", "x").collect()
    assert [r.n for r in found] == [*range(4500), *range(500)]


def test_copies_versions_missing_keys_and_an_empty_topic(spark, scratch):
    """Made-up rows: records landed twice, rewritten at the same or a later time, and without key or value."""
    minutes = [dt.datetime(2026, 3, 2, 5, i) for i in range(4)]
    a, b = bytearray(b"a"), bytearray(b"b")
    kinds = [(None, None, 0), (a, None, 1), (a, b, 1), (b, b, 0), (bytearray(), a, 3), (None, a, 2)]
    log = [("t", o % 3, o // 3, key, value, minutes[at], 0, None) for o in range(60) for key, value, at in kinds[o % 6 : o % 6 + 1 + o % 2]]
    commits = [("g", "t", 0, 5, 1, minutes[0], None), ("g", "t", 0, 3, 2, minutes[1], None), ("h", "t", 2, -1, 1, minutes[1], None), ("h", "t", 1, 90, 2, minutes[1], None)]
    for name, schema in TABLE_SCHEMAS.items():
        rows = {"log_records": log + log[::4], "commits": commits + commits[:1]}.get(name, [])
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{scratch}/{name}.parquet")
    log = CommitLog(spark, f"{scratch}/live").seed(spark.read.parquet(f"{scratch}/commits.parquet"))
    got = repartition_topic(spark, scratch, "t", 4, commits_dir=log.path)
    rows, positions = moved_row_by_row(scratch, "t", 4)
    assert canon_rows(got.collect()) == canon_rows(rows)
    assert {(r.group_id, r.partition): r.next_offset for r in log.read().where("metadata = 'repartitioned'").collect()} == positions
    assert repartition_topic(spark, scratch, "unknown", 4).count() == 0


def test_the_log_is_read_once(spark, monkeypatch):
    """The new numbers are taken from the records kept for the new log, and these are given up afterwards."""
    plans, kept = [], spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(repartition, "latest_facts", lambda log, *args: plans.append(plan_of(log)) or latest_facts(log, *args))
    repartition_topic(spark, data_dir("sf0.001"))
    assert [plan.count("InMemoryTableScan") for plan in plans] == [1]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
