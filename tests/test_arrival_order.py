"""Stream jobs over a log whose files are not in offset order: same results as in one batch, also after a restart."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from logcursor.plans import maintenance, streams
from logcursor.sinks.commits import CommitLog
from tests.conftest import data_dir
from tests.oracle import canon_rows

JOBS = [
    streams.process_then_commit,
    streams.exactly_once_table_sink,
    streams.transactional_partition_sink,
    streams.streaming_resume_commit_per_batch,
    streams.changelog_merge_stream,
    streams.stop_across_batches,
]
RESUMED = [
    streams.transactional_partition_sink,
    streams.process_then_commit,
    streams.exactly_once_table_sink,
    streams.changelog_merge_stream,
    streams.throughput_stream,
    streams.dedupe_stream,
    streams.stream_from_offsets,
]


def addresses(rows):
    """Which copy of a rewritten record comes first is open, so some jobs are compared by address."""
    return sorted((r.topic, r.partition, r.offset) for r in rows)


def addresses_or_all(rows):
    return addresses(rows) if rows and {"offset", "key"} & set(rows[0].asDict()) == {"offset"} else canon_rows(rows)


@pytest.fixture(scope="module")
def shuffled_files(spark, tmp_path_factory):
    """The tables, with the log in three files that each hold offsets from everywhere, oldest file first."""
    base = str(tmp_path_factory.mktemp("shuffled"))
    for name in ("commits", "consumer_groups", "topic_partitions", "topics"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", f"{base}/{name}.parquet")
    log = spark.read.parquet(f"{data_dir('sf0.001')}/log_records.parquet")
    os.makedirs(f"{base}/log_records.parquet")
    for i in range(3):
        part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)) == i
        log.where(part).coalesce(1).write.parquet(f"{base}/tmp{i}")
        (name,) = [f for f in os.listdir(f"{base}/tmp{i}") if f.endswith(".parquet")]
        target = f"{base}/log_records.parquet/part-{i}.parquet"
        shutil.move(f"{base}/tmp{i}/{name}", target)
        os.utime(target, (time.time() - 100 + i, time.time() - 100 + i))
    return base


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_batches_give_the_same_as_one(spark, shuffled_files, job):
    whole = addresses_or_all(job(spark, shuffled_files).collect())
    assert whole
    assert addresses_or_all(job(spark, shuffled_files, max_files_per_trigger=1).collect()) == whole


@pytest.mark.parametrize("job", RESUMED, ids=lambda j: j.__name__)
def test_a_resumed_job_loses_and_doubles_nothing(spark, shuffled_files, tmp_path, job):
    base, log = str(tmp_path / "tables"), "log_records.parquet"
    shutil.copytree(shuffled_files, base, ignore=lambda d, names: [n for n in names if n.startswith(("tmp", "part-2"))])
    job(spark, base, max_files_per_trigger=1, work_dir=str(tmp_path / "work"))
    shutil.copy(f"{shuffled_files}/{log}/part-2.parquet", f"{base}/{log}/part-2.parquet")
    compare = addresses if job is streams.dedupe_stream else addresses_or_all
    again = compare(job(spark, base, max_files_per_trigger=1, work_dir=str(tmp_path / "work")).collect())
    if job not in (streams.process_then_commit, streams.exactly_once_table_sink):  # their start depends on the log's end then
        assert again == compare(job(spark, base).collect())
    assert len(set(map(str, again))) == len(again)


def test_records_that_land_while_a_follower_is_down_are_read(spark, shuffled_files, tmp_path):
    folder = tmp_path / "log"
    os.makedirs(folder)
    shutil.copy(f"{shuffled_files}/log_records.parquet/part-0.parquet", folder / "a.parquet")
    run = [spark, str(folder), str(tmp_path / "out"), str(tmp_path / "checkpoint")]
    streams.follow_from_latest(*run)
    latest = spark.read.parquet(str(folder)).groupBy("topic", "partition").agg(F.max("offset").alias("last"))
    new = latest.select("topic", "partition", (F.col("last") + 1).alias("offset"))
    template = spark.read.parquet(str(folder)).drop("topic", "partition", "offset").limit(1)
    new.join(template).select(spark.read.parquet(str(folder)).columns).coalesce(1).write.parquet(str(tmp_path / "new"))
    expected = spark.read.parquet(str(tmp_path / "new")).count()
    (name,) = [f for f in os.listdir(tmp_path / "new") if f.endswith(".parquet")]
    shutil.copy(tmp_path / "new" / name, folder / "b.parquet")
    streams.follow_from_latest(*run)
    assert spark.read.parquet(str(tmp_path / "out")).count() == expected


@pytest.mark.parametrize("job", [maintenance.rate_limited_backfill, maintenance.partition_record_consumer, maintenance.commit_batch_offsets], ids=lambda j: j.__name__)
def test_a_second_run_finds_nothing_left(spark, tmp_path, job):
    base = data_dir("sf0.001")
    log = CommitLog(spark, str(tmp_path / "commits")).seed(spark.read.parquet(f"{base}/commits.parquet"))
    assert job(spark, base, commits_dir=log.path).count() > 0
    again = job(spark, base, commits_dir=log.path)
    if job is maintenance.partition_record_consumer:  # it goes on after a stop record, as after any other
        assert again.count() < job(spark, base).count()
    else:
        assert again.count() == 0
