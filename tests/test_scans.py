"""What the jobs' plans read and shuffle: offset bounds reach the scan, payloads stay where they are."""

from __future__ import annotations

import re

import pytest

from logcursor.operators.positions import unread_predicate
from logcursor.plans import maintenance, records, stats
from logcursor.schema import ADDRESS
from logcursor.sinks.commits import CommitLog
from logcursor.sources import LogTables
from logcursor.streaming.runner import GroupPositions
from tests.conftest import data_dir

START = "group_id string, topic string, partition int, start_offset long"


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_streams_read_from_their_start_on(spark, scratch):
    """The filter that all stream jobs put on their source, here on the log as a table."""
    t = LogTables(spark, data_dir("sf0.01"))
    start = spark.createDataFrame([("billing-loader", "meter-readings", p, 300_000 + p) for p in range(4)], START)
    positions = GroupPositions(spark, "billing-loader", CommitLog(spark, f"{scratch}/commits"), t.groups, start)
    plan = plan_of(positions.readable(t.log).select(*ADDRESS, "value", "timestamp"))
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan, re.S)[1]
    assert "GreaterThanOrEqual(offset,300000)" in pushed
    assert "headers" not in plan and "key" not in plan


@pytest.mark.parametrize(
    ("starts", "lost"),
    [
        ([("g", "t", 0, 5), ("g", "t", 1, 7)], {(0, 2), (0, 4), (1, 4)}),
        ([("g", "t", 0, 5), ("h", "t", 0, 3)], {(0, 2)}),
        ([("g", "t", 1, 5)], set()),
        ([("g", "t", 0, 5), ("g", "t", 1, None)], set()),
        ([("g", "t", 0, 5), ("h", "t", None, None)], set()),
        ([], set()),
    ],
)
def test_only_what_every_group_has_read_is_skipped(spark, starts, lost):
    rows = {(0, 2), (0, 4), (0, 6), (1, 4), (1, 8), (2, 0)}
    log = spark.createDataFrame([("t", p, o) for p, o in sorted(rows)], "topic string, partition int, offset long")
    kept = {(r.partition, r.offset) for r in log.where(unread_predicate(spark.createDataFrame(starts, START))).collect()}
    assert rows - kept == lost


@pytest.mark.parametrize("job", [records.take_until, records.record_handler, stats.approx_value_size_quantiles])
def test_payloads_are_not_shuffled(spark, job):
    """Each scan that reads payloads for more than a few addresses reduces them before the first exchange."""
    df = job(spark, data_dir("sf0.01"))
    for node in re.findall(r"(?:Sort|Hash|ObjectHash)Aggregate\(keys=\[topic.*?\n", plan_of(df)):
        assert "value#" not in node
    df.collect()


def test_the_record_consumer_stops_at_the_first_stop_after_its_start(spark):
    out = maintenance.partition_record_consumer(spark, data_dir("odd"))
    ends = {}
    for r in out.collect():
        ends[r.topic, r.partition] = max(ends.get((r.topic, r.partition), (0, "")), (r.offset, r.line))
    assert ends and sum("message: STOP" in line for _, line in ends.values()) == out.where("line LIKE '%message: STOP'").count()
