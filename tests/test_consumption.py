"""Delivery, acknowledgement and commit-history diagnostics against SQL statements."""

import pytest

from logcursor.plans import consumption as c
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (c.commit_rewinds, c.COMMIT_REWINDS_SQL),
    (c.commit_rate_hourly, c.COMMIT_RATE_HOURLY_SQL),
    (c.redelivered_records, c.REDELIVERED_RECORDS_SQL),
    (c.undelivered_records, c.UNDELIVERED_RECORDS_SQL),
    (c.flag_stale_offsets, c.FLAG_STALE_OFFSETS_SQL),
    (c.consumer_restarts, c.CONSUMER_RESTARTS_SQL),
    (c.ack_coverage, c.ACK_COVERAGE_SQL),
    (c.commit_record_offsets, c.COMMIT_RECORD_OFFSETS_SQL),
    (c.ack_latency, c.ACK_LATENCY_SQL),
    (c.consumer_group_report, c.CONSUMER_GROUP_REPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, job, sql, dataset):
    base = data_dir(dataset)
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_latency_within_five_percent(spark, dataset):
    base = data_dir(dataset)
    got = {(r.group_id, r.topic): r for r in c.approx_ack_latency_quantiles(spark, base).collect()}
    want = duck(base).execute(c.APPROX_ACK_LATENCY_QUANTILES_EXACT_SQL).fetchall()
    assert len(got) == len(want)
    for g, t, n, *qs in want:
        row = got[(g, t)]
        assert row.n == n
        for est, ref in zip([row.p50, row.p95, row.p99], qs):
            assert abs(est - ref) <= 0.05 * abs(ref) + 1e-9


def test_commit_record_offsets_saves_positions(spark, scratch):
    from logcursor.sinks.commits import CommitLog

    base = data_dir("odd")
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    saved = {(r.group_id, r.topic, r.partition): r.next_offset for r in c.commit_record_offsets(spark, base, log.path).collect()}
    cur = {(r.group_id, r.topic, r.partition): r.next_offset for r in log.current().collect()}
    for key, offset in saved.items():
        assert cur[key] == offset
