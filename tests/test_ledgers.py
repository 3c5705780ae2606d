"""Jobs that save results and progress together: mixed order, crashes, lost checkpoints, later versions of records."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from logcursor.plans import exposure, ledgers, missed_acks
from logcursor.plans.ledgers import custom_logic_stream, daily_usage_stream, denied_actions, rejected_readings
from logcursor.plans.missed_acks import missed_ack_stream
from logcursor.sinks.commits import CommitLog
from logcursor.sources.tables import stream_log
from logcursor.streaming.ledger import HANDLED, RECORD
from tests.conftest import data_dir
from tests.oracle import assert_same, canon_rows, duck

DATASETS = ["sf0.01", "odd"]


def split_table(spark, source: str, target: str, keys: list[str], parts: int) -> None:
    """Copy a table into several files that each hold rows from everywhere, oldest file first."""
    rows = spark.read.parquet(source)
    os.makedirs(target)
    for i in range(parts):
        rows.where(F.pmod(F.xxhash64(*keys), F.lit(parts)) == i).coalesce(1).write.parquet(f"{target}-{i}")
        (name,) = [f for f in os.listdir(f"{target}-{i}") if f.endswith(".parquet")]
        shutil.copy(f"{target}-{i}/{name}", f"{target}/part-{i}.parquet")
        os.utime(f"{target}/part-{i}.parquet", (time.time() - 100 + i, time.time() - 100 + i))


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    """The tables with log and acknowledgements in three files; versions of one record lie in different files."""
    base = str(tmp_path_factory.mktemp("mixed"))
    for name in ("commits", "consumer_groups", "topic_partitions", "topics"):
        shutil.copy(f"{data_dir('odd')}/{name}.parquet", f"{base}/{name}.parquet")
    split_table(spark, f"{data_dir('odd')}/log_records.parquet", f"{base}/log_records.parquet", ["offset", "timestamp", "value"], 3)
    split_table(spark, f"{data_dir('odd')}/acks.parquet", f"{base}/acks.parquet", ["offset", "acked_at"], 3)
    return base


def denied(base: str) -> list:
    """The audit records that the job should list, computed row by row."""
    rows = duck(base).execute(
        """WITH rec AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
           FROM log_records), cur AS (SELECT topic, "partition", arg_max(next_offset, commit_seq) AS pos FROM commits
           WHERE group_id = 'audit-mirror' AND next_offset >= 0 GROUP BY ALL)
           SELECT topic, "partition", "offset", value FROM rec LEFT JOIN cur USING (topic, "partition")
           WHERE rn = 1 AND topic IN (SELECT topic FROM consumer_groups WHERE group_id = 'audit-mirror')
             AND (topic, "partition") IN (SELECT topic, "partition" FROM topic_partitions) AND "offset" >= coalesce(pos, 0)"""
    ).fetchall()
    out = []
    for topic, partition, offset, value in rows:
        words = [w.split("=", 1) for w in bytes(value or b"").decode("utf-8", "replace").split(" ") if "=" in w]
        fields = dict(reversed(words))
        if fields.get("result") == "denied":
            out.append((topic, partition, offset, *(fields.get(c) for c in ("actor", "action", "src"))))
    return canon_rows(out)


@pytest.mark.parametrize("dataset", DATASETS)
def test_results_of_one_batch(spark, dataset):
    base = data_dir(dataset)
    assert canon_rows(custom_logic_stream(spark, base).collect()) == denied(base)
    assert_same(daily_usage_stream(spark, base), ledgers.DAILY_USAGE_SQL, base)
    assert_same(missed_ack_stream(spark, base), missed_acks.MISSED_ACK_SQL, base)
    assert_same(exposure.crash_exposure(spark, base), exposure.CRASH_EXPOSURE_SQL, base)


@pytest.mark.parametrize(
    ("job", "count"), [(custom_logic_stream, None), (daily_usage_stream, ledgers.DAILY_USAGE_SQL), (missed_ack_stream, missed_acks.MISSED_ACK_SQL)]
)
def test_order_and_lost_checkpoints_change_nothing(spark, mixed, scratch, job, count):
    got = job(spark, mixed, max_files_per_trigger=1, work_dir=f"{scratch}/run").collect()
    base = data_dir("odd")
    if count is None:
        assert canon_rows(got) == denied(base)
    else:
        assert_same(spark.createDataFrame(got, job(spark, mixed, work_dir=f"{scratch}/run").schema), count, base)
    again = job(spark, mixed, work_dir=f"{scratch}/run", checkpoint_dir=f"{scratch}/new")
    assert canon_rows(again.collect()) == canon_rows(got)


def test_a_crash_before_the_commit_shows_nothing_and_loses_nothing(spark, mixed, scratch, monkeypatch):
    append, calls = CommitLog.append, []

    def fail_second(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("made up for the test")
        return append(self, *args, **kwargs)

    monkeypatch.setattr(CommitLog, "append", fail_second)
    with pytest.raises(Exception, match="made up for the test"):
        daily_usage_stream(spark, mixed, max_files_per_trigger=1, work_dir=scratch)
    assert_same(daily_usage_stream(spark, mixed, max_files_per_trigger=1, work_dir=scratch), ledgers.DAILY_USAGE_SQL, data_dir("odd"))
    readings = daily_usage_stream(spark, mixed, work_dir=scratch).agg(F.sum("n_readings")).first()[0]
    addresses = duck(data_dir("odd")).execute(
        """SELECT count(DISTINCT ("partition", "offset")) FROM log_records WHERE topic = 'meter-readings'"""
    ).fetchone()[0]
    assert readings + rejected_readings(spark, scratch).count() == addresses


def test_any_stream_and_function_will_do(spark, scratch):
    """Made-up records; the second run gets one new record and a later version of an old one."""
    base = f"{scratch}/tables"
    spark.createDataFrame([("g", "t", "earliest", None)], "group_id string, topic string, auto_offset_reset string, max_records_per_batch long").write.parquet(f"{base}/consumer_groups.parquet")
    spark.createDataFrame([("t", 0), ("t", 1)], "topic string, partition int").write.parquet(f"{base}/topic_partitions.parquet")
    spark.createDataFrame([("g", "t", 0, 2, 7)], "group_id string, topic string, partition int, next_offset long, commit_seq long").write.parquet(f"{base}/commits.parquet")

    def land(rows):
        typed = spark.createDataFrame(rows, "topic string, partition int, offset long, value string, timestamp string")
        columns = [F.col("value").cast("binary").alias("value"), F.col("timestamp").cast("timestamp_ntz").alias("timestamp")]
        typed.select("topic", "partition", "offset", *columns).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")

    def numbered(records):
        for place, record in enumerate(records):
            yield record.topic, record.partition, record.offset, place, bytes(record.value).decode()

    output = "topic string, partition int, offset long, place int, text string"
    schema = spark.createDataFrame([], output).schema

    def run():
        stream = stream_log(spark, f"{scratch}/landed")
        return sorted(map(tuple, custom_logic_stream(spark, base, "g", stream, numbered, schema, work_dir=f"{scratch}/run").collect()))

    day = "2026-01-01 00:00:00"
    land([("t", 0, o, f"v{o}", day) for o in (4, 2, 1, 3)] + [("t", 1, 5, "w5", day), ("other", 0, 9, "x", day), ("t", 2, 9, "x", day)])
    assert run() == [("t", 0, 2, 0, "v2"), ("t", 0, 3, 1, "v3"), ("t", 0, 4, 2, "v4"), ("t", 1, 5, 0, "w5")]
    land([("t", 0, 3, "newer", "2026-01-02 00:00:00"), ("t", 0, 2, "older", "2025-01-01 00:00:00"), ("t", 0, 6, "v6", day), ("t", 1, 5, "w5", day)])
    assert run() == [("t", 0, 2, 0, "v2"), ("t", 0, 3, 0, "newer"), ("t", 0, 4, 2, "v4"), ("t", 0, 6, 1, "v6"), ("t", 1, 5, 0, "w5")]
    commits = CommitLog(spark, f"{scratch}/run/commits").current("g").select("partition", "next_offset").collect()
    assert sorted(map(tuple, commits)) == [(0, 7), (1, 6)]
    assert list(denied_actions([])) == [] and set(RECORD.fieldNames()) >= {"key", "value"}


def test_a_timely_acknowledgement_takes_a_report_back(spark, scratch):
    """Made-up stream: record 1 is reported first, then its acknowledgement arrives late but was made in time."""
    watch = missed_acks.AckWatch(spark, f"{scratch}/watch", 60)

    def batch(*rows):
        full = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string, group_id string, acked_at string")
        times = {c: F.col(c).cast("timestamp_ntz") for c in ("timestamp", "acked_at")}
        watch(full.withColumns(times), 0)
        return sorted(r.offset for r in missed_acks.missed_acks(watch).collect())

    def record(offset, minute):
        return ("t", 0, offset, f"2026-01-01 00:{minute:02}:00", None, None)

    def ack(offset, minute):
        return ("t", 0, offset, None, "g", f"2026-01-01 00:{minute:02}:00")

    assert batch(record(1, 0), record(2, 10)) == []
    assert batch(ack(3, 5)) == [1]
    assert batch(ack(1, 1)) == []
    assert batch(ack(4, 30)) == [2]
    assert batch(ack(4, 30), record(2, 10)) == [2]
    assert watch.read("reports", missed_acks.REPORTS).count() == 3


def test_meter_payloads_are_parsed_once(spark):
    """Each table that a batch saves names the parser once per version of a record, not once per field and check."""
    tables = ledgers.usage_tables(spark.createDataFrame([], HANDLED))
    for name, most in (("totals", 4), ("rejected", 4)):
        plan = tables[name]._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.count("parseJson") <= most, name
