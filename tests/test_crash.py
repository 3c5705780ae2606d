"""Crash and restart behaviour of the runners over a log landed as three files.

The log is split per partition into three consecutive offset thirds, one file
each, with increasing modification times, and streamed one file per batch.
Failures are injected at the stated points; the job is then restarted.
"""

import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logcursor.operators.records import latest_versions
from logcursor.plans import streams as s
from logcursor.sinks.commits import CommitLog
from logcursor.sources import LogTables
from logcursor.streaming.runner import (
    AtLeastOnceRunner,
    ExactlyOnceTableRunner,
    GroupPositions,
    read_committed,
    run_stream,
)
from logcursor.streaming.transactional import (
    BatchGapError,
    TransactionalPartitionRunner,
    store_partition_batch,
    seed_offsets,
    sqlite_connector,
)
from tests.conftest import data_dir
from tests.oracle import canon_rows

GROUP = "search-indexer"
TABLES = ["commits", "consumer_groups", "topic_partitions", "topics", "acks", "deliveries"]


class Boom(RuntimeError):
    """Injected failure."""


@pytest.fixture(scope="module")
def three_file_base(spark, tmp_path_factory):
    src = data_dir("sf0.01")
    base = str(tmp_path_factory.mktemp("threefile"))
    for t in TABLES:
        shutil.copy(f"{src}/{t}.parquet", f"{base}/{t}.parquet")
    log = spark.read.parquet(f"{src}/log_records.parquet")
    w = Window.partitionBy("topic", "partition")
    thirds = log.withColumn("_part", F.ntile(3).over(w.orderBy("offset")))
    folder = f"{base}/log_records.parquet"
    os.makedirs(folder)
    for i in (1, 2, 3):
        tmp = f"{base}/_tmp{i}"
        thirds.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = f"{folder}/part-{i}.parquet"
        shutil.move(f"{tmp}/{part}", target)
        stamp = time.time() - 100 + i * 10
        os.utime(target, (stamp, stamp))
    return base


def _expected_once(spark, base):
    t = LogTables(spark, base)
    cur = CommitLog(spark, f"{base}/commits.parquet").current(GROUP).select("topic", "partition", "next_offset")
    topics = [r.topic for r in t.groups.where(F.col("group_id") == GROUP).collect()]
    recs = latest_versions(t.log).where(F.col("topic").isin(topics))
    keep = recs.join(cur, ["topic", "partition"], "left").where(
        F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    )
    return sorted((r.topic, r.partition, r.offset) for r in keep.select("topic", "partition", "offset").collect())


class FlakyCommitLog(CommitLog):
    """Raises once, on the n-th append, before writing."""

    def __init__(self, spark, path, fail_on):
        super().__init__(spark, path)
        self.calls = 0
        self.fail_on = fail_on

    def append(self, rows, *args, **kwargs):
        self.calls += 1
        if self.calls == self.fail_on:
            raise Boom("before commit")
        return super().append(rows, *args, **kwargs)


def _positions(spark, base, log):
    return GroupPositions(spark, GROUP, log, LogTables(spark, base).groups)


def _stream(spark, base):
    return LogTables(spark, base).stream_log(max_files_per_trigger=1)


def _at_least_once_output(out):
    def output(rows, batch_id):
        rows.select("topic", "partition", "offset").write.mode("append").parquet(out)

    return output


def test_batches_follow_files(spark, three_file_base, scratch):
    base = three_file_base
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    batches = []

    def output(rows, batch_id):
        batches.append(batch_id)

    run_stream(_stream(spark, base), AtLeastOnceRunner(_positions(spark, base, log), output), f"{scratch}/cp")
    assert batches == [0, 1, 2]


@pytest.mark.parametrize("crash", ["before_commit", "after_commit", "lost_checkpoint"])
def test_at_least_once(spark, three_file_base, scratch, crash):
    base = three_file_base
    CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    out = f"{scratch}/out"
    fail_on = 2 if crash == "before_commit" else None
    log = FlakyCommitLog(spark, f"{scratch}/commits", fail_on)
    runner = AtLeastOnceRunner(_positions(spark, base, log), _at_least_once_output(out))
    state = {"raised": False}

    def on_batch(df, batch_id):
        runner(df, batch_id)
        if crash != "before_commit" and batch_id == 1 and not state["raised"]:
            state["raised"] = True
            raise Boom("after commit")

    with pytest.raises(Exception):
        run_stream(_stream(spark, base), on_batch, f"{scratch}/cp")
    checkpoint = f"{scratch}/cp2" if crash == "lost_checkpoint" else f"{scratch}/cp"
    run_stream(_stream(spark, base), on_batch, checkpoint)
    got = sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(out).collect())
    want = _expected_once(spark, base)
    assert set(got) == set(want)
    if crash == "before_commit":
        assert len(got) > len(want)
    else:
        assert len(got) == len(want)


@pytest.mark.parametrize("crash", ["before_commit", "after_commit", "lost_checkpoint"])
def test_exactly_once(spark, three_file_base, scratch, crash):
    base = three_file_base
    CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    out = f"{scratch}/out"
    fail_on = 2 if crash == "before_commit" else None
    log = FlakyCommitLog(spark, f"{scratch}/commits", fail_on)
    runner = ExactlyOnceTableRunner(_positions(spark, base, log), out, s.RECORD_COLUMNS)
    state = {"raised": False}

    def on_batch(df, batch_id):
        runner(df, batch_id)
        if crash != "before_commit" and batch_id == 1 and not state["raised"]:
            state["raised"] = True
            raise Boom("after commit")

    with pytest.raises(Exception):
        run_stream(_stream(spark, base), on_batch, f"{scratch}/cp")
    if crash == "before_commit":
        # Readers never see the uncommitted batch.
        visible = read_committed(spark, out, log, GROUP, s.RECORD_SCHEMA).count()
        assert visible < len(_expected_once(spark, base))
    checkpoint = f"{scratch}/cp2" if crash == "lost_checkpoint" else f"{scratch}/cp"
    run_stream(_stream(spark, base), on_batch, checkpoint)
    got = sorted(
        (r.topic, r.partition, r.offset) for r in read_committed(spark, out, log, GROUP, s.RECORD_SCHEMA).collect()
    )
    assert got == _expected_once(spark, base)


def test_exactly_once_job_resumes_without_checkpoint(spark, three_file_base, scratch):
    base = three_file_base
    first = s.exactly_once_table_sink(spark, base, max_files_per_trigger=1)
    rows = sorted((r.topic, r.partition, r.offset) for r in first.collect())
    assert rows == _expected_once(spark, base)
    # inputFiles() also lists the commit log's files, in no fixed order.
    (root,) = {f.split("/out/")[0] for f in first.inputFiles() if "/out/" in f}
    again = s.exactly_once_table_sink(
        spark, base, max_files_per_trigger=1, work_dir=root, checkpoint_dir=f"{scratch}/new-checkpoint"
    )
    assert sorted((r.topic, r.partition, r.offset) for r in again.collect()) == rows


def _transactional(spark, base, db, checkpoint):
    t = LogTables(spark, base)
    connect = sqlite_connector(db)
    topics = ["account-events"]
    start = CommitLog(spark, f"{base}/commits.parquet").current("fraud-scorer").select(
        "topic", "partition", "next_offset"
    )
    seed_offsets(start, connect)
    run_stream(t.stream_log(1).where(F.col("topic").isin(topics)), TransactionalPartitionRunner(spark, connect, topics), checkpoint)
    return connect


def _db_rows(connect):
    con = connect()
    try:
        rows = con.execute('SELECT topic, "partition", "offset" FROM results').fetchall()
        offsets = dict(((t, p), o) for t, p, o in con.execute('SELECT topic, "partition", next_offset FROM offsets'))
    finally:
        con.close()
    return rows, offsets


def test_transactional_replay_changes_nothing(spark, three_file_base, scratch):
    base = three_file_base
    db = f"{scratch}/db.sqlite"
    connect = _transactional(spark, base, db, f"{scratch}/cp1")
    rows, offsets = _db_rows(connect)
    assert len(rows) == len(set(rows))
    # A full replay with a lost checkpoint finds every batch stored and skips it.
    _transactional(spark, base, db, f"{scratch}/cp2")
    assert _db_rows(connect) == (rows, offsets)
    t = LogTables(spark, base)
    latest = {
        (r.topic, r.partition): r.latest
        for r in t.log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("latest")).collect()
    }
    for key, offset in offsets.items():
        if key in latest:
            assert offset == latest[key]


def test_transactional_gap_fails(spark, three_file_base, scratch):
    connect = sqlite_connector(f"{scratch}/db.sqlite")
    con = connect()
    con.execute("BEGIN IMMEDIATE")
    con.execute('INSERT INTO offsets VALUES (?, ?, ?)', ("account-events", 0, 5))
    con.execute("COMMIT")
    with pytest.raises(BatchGapError):
        store_partition_batch(con, "account-events", 0, 7, 9, [("account-events", 0, 7, "x"), ("account-events", 0, 8, "y")])
    assert store_partition_batch(con, "account-events", 0, 5, 7, [("account-events", 0, 5, "a"), ("account-events", 0, 6, "b")]) == "stored"
    assert store_partition_batch(con, "account-events", 0, 5, 7, [("account-events", 0, 5, "a"), ("account-events", 0, 6, "b")]) == "skipped"
    con.close()


def _copy_file(src, dst, stamp):
    shutil.copy(src, dst)
    os.utime(dst, (stamp, stamp))


def test_stream_from_latest_emits_only_new_records(spark, three_file_base, scratch):
    src = f"{three_file_base}/log_records.parquet"
    folder = f"{scratch}/log"
    os.makedirs(folder)
    _copy_file(f"{src}/part-1.parquet", f"{folder}/part-1.parquet", time.time() - 50)
    query = s.follow_from_latest(spark, folder, f"{scratch}/out", f"{scratch}/cp", processing_time="1 second")
    try:
        query.processAllAvailable()
        _copy_file(f"{src}/part-2.parquet", f"{folder}/part-2.parquet", time.time())
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted(
        (r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{src}/part-2.parquet").collect()
    )
    assert got == want


def test_batch_ranges_meet(spark, three_file_base, scratch):
    report = s.batch_transform(spark, three_file_base, max_files_per_trigger=1).collect()
    assert sorted({r.batch_id for r in report}) == [0, 1, 2]
    per = {}
    for r in sorted(report, key=lambda r: r.batch_id):
        key = (r.topic, r.partition)
        if key in per:
            assert r.from_offset == per[key]
        per[key] = r.until_offset
    total = sum(r.n_records for r in report)
    assert total == spark.read.parquet(f"{three_file_base}/log_records.parquet").select("topic", "partition", "offset").distinct().count()


def test_batches_do_not_read_the_growing_commit_log(spark, three_file_base, scratch, monkeypatch):
    reads = []
    read = CommitLog.read
    monkeypatch.setattr(CommitLog, "read", lambda log: reads.append(log) or read(log))
    s.micro_batch(spark, three_file_base)
    assert len(reads) == 1


def test_batch_ranges_go_on_after_a_restart(spark, three_file_base, scratch):
    log, t = CommitLog(spark, f"{scratch}/commits"), LogTables(spark, three_file_base)
    for run in (1, 2):  # the second one has lost its checkpoint and reads all again
        s.transform_batches(spark, s.summarised_log(t, 1), s.partition_summary, f"{scratch}/out-{run}", f"{scratch}/cp-{run}", log)
        for p in log.read().groupBy("topic", "partition").agg(F.sort_array(F.collect_list("commit_seq")).alias("n")).collect():
            assert p.n == list(range(1, len(p.n) + 1))
    end = log.current("batch-transform").agg(F.sum("next_offset")).first()[0]
    assert end == t.log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).agg(F.sum("end")).first()[0]


def test_multi_batch_results_equal_single_batch(spark, three_file_base):
    from logcursor.plans import records as rec

    merged = canon_rows(s.changelog_merge_stream(spark, three_file_base, max_files_per_trigger=1).collect())
    assert merged == canon_rows(rec.compact_latest_by_key(spark, three_file_base).collect())
    counts = canon_rows(s.throughput_stream(spark, three_file_base, max_files_per_trigger=1).collect())
    assert counts == canon_rows(s.throughput_stream(spark, three_file_base).collect())
    deduped = s.dedupe_stream(spark, three_file_base, max_files_per_trigger=1)
    keys = [(r.topic, r.partition, r.offset) for r in deduped.collect()]
    assert len(keys) == len(set(keys))
    stops = canon_rows(s.stop_across_batches(spark, three_file_base, max_files_per_trigger=1).collect())
    assert stops == canon_rows(s.stop_across_batches(spark, three_file_base).collect())


def test_restart_with_live_commit_log_reads_nothing_new(spark, three_file_base, scratch):
    base = three_file_base
    log = CommitLog(spark, f"{scratch}/commits").seed(spark.read.parquet(f"{base}/commits.parquet"))
    first = s.process_then_commit(spark, base, group=GROUP, max_files_per_trigger=1, commits_dir=log.path)
    assert first.count() > 0
    again = s.process_then_commit(spark, base, group=GROUP, max_files_per_trigger=1, commits_dir=log.path)
    assert again.count() == 0
    # A rewind (a new commit at an earlier offset) reads those records again.
    (cur,) = log.current(GROUP).orderBy("topic", "partition").limit(1).collect()
    back = cur.next_offset - 50
    log.append(spark.createDataFrame([(GROUP, cur.topic, cur.partition, back)], "group_id string, topic string, partition int, next_offset long"))
    want = (
        LogTables(spark, base).log.where(
            (F.col("topic") == cur.topic) & (F.col("partition") == cur.partition)
            & (F.col("offset") >= back) & (F.col("offset") < cur.next_offset)
        ).select("offset").distinct().count()
    )
    assert want > 0
    replayed = s.process_then_commit(spark, base, group=GROUP, max_files_per_trigger=1, commits_dir=log.path)
    assert replayed.count() == want


def test_stopped_partitions_stay_stopped(spark, three_file_base, scratch):
    base = three_file_base
    log = CommitLog(spark, f"{scratch}/commits")
    first = {(r.group_id, r.topic, r.partition): r for r in s.stop_across_batches(spark, base, 1, commits_dir=log.path).collect()}
    again = {(r.group_id, r.topic, r.partition): r for r in s.stop_across_batches(spark, base, 1, commits_dir=log.path).collect()}
    for key, row in first.items():
        if row.stopped:
            assert again[key].stopped and again[key].final_offset == row.final_offset
            assert again[key].n_processed == 0


def test_transactional_crash_after_store_replays_to_no_change(spark, three_file_base, scratch):
    base = three_file_base
    t = LogTables(spark, base)
    connect = sqlite_connector(f"{scratch}/db.sqlite")
    topics = ["account-events"]
    start = CommitLog(spark, f"{base}/commits.parquet").current("fraud-scorer").select("topic", "partition", "next_offset")
    seed_offsets(start, connect)
    runner = TransactionalPartitionRunner(spark, connect, topics)
    state = {"raised": False}

    def on_batch(df, batch_id):
        runner(df, batch_id)
        if batch_id == 1 and not state["raised"]:
            state["raised"] = True
            raise Boom("after the transactions")

    def stream():
        return t.stream_log(1).where(F.col("topic").isin(topics))

    with pytest.raises(Exception):
        run_stream(stream(), on_batch, f"{scratch}/cp")
    run_stream(stream(), on_batch, f"{scratch}/cp")
    rows, _ = _db_rows(connect)
    assert len(rows) == len(set(rows))
    cur = {(r.topic, r.partition): r.next_offset for r in start.collect()}
    want = {
        (r.topic, r.partition, r.offset)
        for r in t.log.where(F.col("topic").isin(topics)).select("topic", "partition", "offset").distinct().collect()
        if cur.get((r.topic, r.partition)) is None or r.offset >= cur[(r.topic, r.partition)]
    }
    assert set(rows) == want


def test_a_database_file_needs_a_local_folder(spark):
    with pytest.raises(ValueError, match="local folder"):
        s.transactional_partition_sink(spark, data_dir("sf0.001"), work_dir="hdfs://nowhere/run")
