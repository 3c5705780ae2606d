"""Writing jobs: results against SQL statements, and what they leave behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logcursor.plans import maintenance as m
from logcursor.schema import LOG_SCHEMA
from logcursor.sinks.commits import CommitLog
from tests.conftest import data_dir
from tests.oracle import assert_same, canon_rows, duck, utf8
from tests.test_scans import plan_of

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_commit_batch_offsets(spark, dataset, scratch):
    base = data_dir(dataset)
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    before = log.read().count()
    out = m.commit_batch_offsets(spark, base, commits_dir=log.path)
    assert_same(out, m.COMMIT_BATCH_OFFSETS_SQL, base)
    assert log.read().count() == before + out.count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_reset_group_to_time(spark, dataset, scratch):
    base = data_dir(dataset)
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    out = m.reset_group_to_time(spark, base, commits_dir=log.path)
    assert_same(out, m.RESET_GROUP_TO_TIME_SQL, base)
    cur = {(r.topic, r.partition): r.next_offset for r in log.current("billing-loader").collect()}
    for r in out.collect():
        assert cur[(r.topic, r.partition)] == r.next_offset
    again = m.reset_group_to_time(spark, base, commits_dir=log.path).collect()
    first = {(r.topic, r.partition): r for r in out.collect()}
    for r in again:
        assert r.next_offset == first[(r.topic, r.partition)].next_offset
        assert r.commit_seq == first[(r.topic, r.partition)].commit_seq + 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_retention_trim(spark, dataset, scratch):
    base = data_dir(dataset)
    plan = m.retention_trim(spark, base, out_dir=f"{scratch}/log")
    assert_same(plan, m.RETENTION_TRIM_SQL, base)
    trimmed = spark.read.parquet(f"{scratch}/log")
    removed = plan.agg(F.sum("records_removed")).first()[0] or 0
    n_addr = lambda df: df.select("topic", "partition", "offset").distinct().count()
    assert n_addr(spark.read.parquet(f"{base}/log_records.parquet")) - n_addr(trimmed) == removed


@pytest.mark.parametrize("dataset", DATASETS)
def test_rate_limited_backfill(spark, dataset, scratch):
    base = data_dir(dataset)
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    plan = m.rate_limited_backfill(spark, base, commits_dir=log.path)
    assert_same(plan, m.RATE_LIMITED_BACKFILL_SQL, base)
    last = plan.groupBy("group_id", "topic", "partition").agg(F.max_by("until_offset", "batch_no").alias("u"))
    cur = log.current().select("group_id", "topic", "partition", "next_offset")
    joined = last.join(cur, ["group_id", "topic", "partition"]).where(F.col("u") != F.col("next_offset"))
    assert joined.count() == 0


def test_backfill_batch_by_batch(spark, scratch):
    base = data_dir("sf0.01")
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    seen = []
    plan = m.rate_limited_backfill(spark, base, commits_dir=log.path, process_batch=lambda b, rows: seen.append(b))
    assert seen == list(range(plan.agg(F.max("batch_no")).first()[0] + 1))
    assert_same(plan, m.RATE_LIMITED_BACKFILL_SQL, base)


@pytest.mark.parametrize("dataset", DATASETS)
def test_partition_record_consumer(spark, dataset, scratch):
    base = data_dir(dataset)
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    got = m.partition_record_consumer(spark, base, commits_dir=log.path).collect()
    want = [
        (t, p, o, seq, f"Offset {o}, message: {utf8(v) if v is not None else 'null'}")
        for t, p, o, seq, v in duck(base).execute(m.PARTITION_RECORD_CONSUMER_BYTES_SQL).fetchall()
    ]
    assert canon_rows(got) == canon_rows(want)
    last = {}
    for r in got:
        last[(r.topic, r.partition)] = max(last.get((r.topic, r.partition), -1), r.offset)
    cur = {(r.topic, r.partition): r.next_offset for r in log.current("capacity-report").collect()}
    for k, o in last.items():
        assert cur[k] == o + 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_land_raw_log_and_rerun(spark, dataset, scratch):
    base = data_dir(dataset)
    clean = m.land_raw_log(spark, base, out_dir=scratch)
    assert_same(clean, m.LAND_RAW_LOG_SQL, base)
    first = canon_rows(clean.collect())
    again = m.land_raw_log(spark, base, out_dir=scratch)
    assert canon_rows(again.collect()) == first
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= set(m.QUARANTINE_REASONS)


def test_write_lines(spark, scratch):
    base = data_dir("odd")
    got = [r.line for r in m.write_lines(spark, base, out_dir=f"{scratch}/text").collect()]
    rows = duck(base).execute(
        'SELECT value FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" '
        'ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn FROM log_records) WHERE rn = 1'
    ).fetchall()
    want = []
    for (v,) in rows:
        text = "null" if v is None else utf8(v)
        want.extend(text.replace("\r\n", "\n").replace("\r", "\n").split("\n"))
    assert sorted(got) == sorted(want)


def test_land_raw_log_quarantines_each_kind(spark, scratch):
    base = data_dir("odd")
    t = dt.datetime(2026, 3, 2)
    no_time = dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    v = bytearray(b"v")
    rows = [
        (None, 0, 1, None, v, t, 0, None),  # missing topic
        ("meter-readings", 0, -1, None, v, t, 0, None),  # negative offset
        ("meter-readings", 99, 5, None, v, t, 0, None),  # undeclared partition
        ("meter-readings", 0, 7, None, bytearray(b"a"), t, 0, None),  # conflicting versions
        ("meter-readings", 0, 7, None, bytearray(b"b"), t, 0, None),
        ("meter-readings", 0, 8, None, v, no_time, 0, None),  # repeated, no time set
        ("meter-readings", 0, 8, None, v, no_time, 0, None),
    ]
    log_path = f"{scratch}/landed"
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(log_path)
    clean = m.land_raw_log(spark, base, out_dir=f"{scratch}/out", log_path=log_path).collect()
    assert [(r.topic, r.partition, r.offset, r.timestamp) for r in clean] == [("meter-readings", 0, 8, None)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert reasons == sorted(
        ["missing_address", "negative_offset", "undeclared_partition", "conflicting_versions", "conflicting_versions"]
    )


def test_land_raw_log_reads_and_shuffles_the_rows_once(spark, scratch, monkeypatch):
    """Made-up rows, some of them repeated; the plan is that of the rows kept for both writes."""
    time = dt.datetime(2026, 3, 2)
    header = [(("h", bytearray(b"1")),), (("h", bytearray(b"2")),)]
    rows = [
        *[(None, None, None, None, None, time, 0, None)] * 40,
        *[("meter-readings", None, 1, None, bytearray(b"v"), time, 0, None)] * 2,
        *[("meter-readings", 0, 1, None, None, time, 0, list(header[0]))] * 3,  # one record, landed three times
        *[("meter-readings", 0, 2, None, None, time, 0, list(header[0]))] * 2,  # these two kinds differ in a header
        ("meter-readings", 0, 2, None, None, time, 0, list(header[1])),
        ("meter-readings", 0, 3, None, None, time, 0, None),  # a missing value is not an empty one
        ("meter-readings", 0, 3, None, bytearray(), time, 0, None),
        ("meter-readings", 0, 3, None, bytearray(b"v"), time, 0, None),
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{scratch}/landed")
    frame, plans = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: plans.append(plan_of(df)) or persist(df, *level))
    clean = m.land_raw_log(spark, data_dir("odd"), out_dir=f"{scratch}/out", log_path=f"{scratch}/landed").collect()
    assert [(r.topic, r.partition, r.offset) for r in clean] == [("meter-readings", 0, 1)]
    reasons = spark.read.parquet(f"{scratch}/out/quarantine").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"missing_address": 42, "conflicting_versions": 6}
    (plan,) = plans
    assert plan.count("/landed]") == 1
    assert plan.count("Exchange hashpartitioning(") == 2  # the rows, and the declared partitions
