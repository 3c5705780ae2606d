"""Past lag, past plans, and recovery from a lost commit log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logcursor.plans import history
from logcursor.schema import ACK_SCHEMA, COMMIT_SCHEMA, LOG_SCHEMA
from logcursor.sinks.commits import CommitLog
from tests.conftest import data_dir
from tests.oracle import assert_same, canon_rows

START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.lag_history, history.LAG_HISTORY_SQL),
        (history.account_plan_history, history.ACCOUNT_PLAN_HISTORY_SQL),
        (history.recovery_plan, history.RECOVERY_PLAN_SQL),
    ],
)
def test_same_as_sql(spark, dataset, job, sql):
    assert_same(job(spark, data_dir(dataset)), sql, data_dir(dataset))


def write_log(spark, base: str, rows: list[tuple]) -> None:
    """Records of partition 0, made up for the test: topic, offset, key, value and hours since the start."""
    full = [(topic, 0, offset, key, value, START + dt.timedelta(hours=hours), 0, None) for topic, offset, key, value, hours in rows]
    spark.createDataFrame(full, LOG_SCHEMA).write.parquet(f"{base}/log_records.parquet")


def test_periods_of_a_plan(spark, scratch):
    values = [b'{"plan":"a"}', b'{"plan":"a"}', b"{}", b'{"plan":"b"}', None, b'{"plan":"b"}', b'{"plan":7}', b'{"plan":"b"} x', None, None]
    write_log(spark, scratch, [("account-events", i, b"Acct \t" if i % 2 else b"acct", v, i) for i, v in enumerate(values)])
    rows = history.account_plan_history(spark, scratch).orderBy("from_offset").collect()
    assert [(r.account, r.plan, r.from_offset, r.until_offset) for r in rows] == [("acct", "a", 0, 3), ("acct", "b", 3, 4), ("acct", "b", 5, 8)]


def test_hours_without_commits_keep_the_position(spark, scratch):
    write_log(spark, scratch, [("t", i, None, b"", hours) for i, hours in enumerate([-30, 0.5, 2.5, 2.6, 9])])
    commits = [("g", "t", 0, 1, 1, START + dt.timedelta(hours=0.9), None), ("g", "t", 0, 4, 2, START + dt.timedelta(hours=3), None)]
    spark.createDataFrame(commits, COMMIT_SCHEMA).write.parquet(f"{scratch}/commits.parquet")
    rows = history.lag_history(spark, scratch).orderBy("hour").collect()
    assert [((r.hour - START).total_seconds() / 3600, r.position, r.log_end, r.lag) for r in rows] == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 4, 3), (3, 4, 4, 0)]


def test_without_commits_there_is_no_history(spark, scratch):
    write_log(spark, scratch, [("t", 0, None, b"", 0)])
    spark.createDataFrame([], COMMIT_SCHEMA).write.parquet(f"{scratch}/commits.parquet")
    assert history.lag_history(spark, scratch).collect() == []


def test_recovered_positions(spark, scratch):
    base = data_dir("odd")
    history.recovery_plan(spark, base, commits_dir=f"{scratch}/commits")
    acks, deliveries = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("acks", "deliveries"))
    key = ["group_id", "topic", "partition"]
    last = [df.groupBy(*key).agg((F.max("offset") + 1).alias(name)) for df, name in ((acks, "a"), (deliveries, "d"))]
    want = last[0].join(last[1], key, "full").select(*key, F.coalesce("a", "d"))
    assert canon_rows(CommitLog(spark, f"{scratch}/commits").current().select(*key, "next_offset").collect()) == canon_rows(want.collect())


def test_holes_across_missing_offsets(spark, scratch):
    write_log(spark, scratch, [("t", i, None, b"", 0) for i in (0, 2, 3, 6, 7, 9, 12)])
    acks = spark.createDataFrame([("g", "t", 0, i, i, START) for i in (2, 5, 7)], ACK_SCHEMA)
    acks.write.parquet(f"{scratch}/acks.parquet")
    acks.limit(0).selectExpr("group_id", "topic", "partition", "offset", "ack_seq AS delivery_seq", "acked_at AS delivered_at", "group_id AS consumer_id").write.parquet(f"{scratch}/deliveries.parquet")
    rows = history.recovery_plan(spark, scratch).orderBy("from_offset").collect()
    assert [tuple(r)[3:] for r in rows] == [(3, 4, 1, False), (6, 7, 1, False), (9, 13, 2, True)]
