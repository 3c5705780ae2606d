"""Python record handlers: order, stop, veto and clean-up, against the built-in expression job."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logcursor.operators.handlers import RecordHandler, run_record_handler
from logcursor.operators.records import latest_versions
from logcursor.plans import records as r
from logcursor.schema import LOG_SCHEMA
from logcursor.sources import LogTables
from tests.conftest import data_dir
from tests.oracle import canon_rows

OUT = "topic string, partition int, offset long, seq long, running_bytes long, is_stop boolean"


class RunningBytes(RecordHandler):
    """Counts records and payload bytes; stops after a record whose value is exactly STOP."""

    def init(self, topic, partition):
        self.seq = 0
        self.total = 0
        return True

    def handle(self, rec):
        self.seq += 1
        value = rec["value"]
        self.total += 0 if value is None else len(value)
        stop = value is not None and bytes(value) == b"STOP"
        return [(rec["topic"], rec["partition"], rec["offset"], self.seq, self.total, stop)], not stop


def test_handler_matches_expression_job(spark):
    base = data_dir("odd")
    recs = latest_versions(LogTables(spark, base).log).select("topic", "partition", "offset", "value")
    # Shuffled input: the handler must still see offset order.
    recs = recs.repartition(7)
    got = run_record_handler(recs, RunningBytes, OUT).collect()
    want = r.record_handler(spark, base).collect()
    assert canon_rows(got) == canon_rows(want)


class Vetoing(RunningBytes):
    """Vetoes partition 1; made up for the test."""

    def init(self, topic, partition):
        super().init(topic, partition)
        return partition != 1


class Failing(RunningBytes):
    def handle(self, rec):
        if rec["offset"] == 2:
            raise ValueError("made-up failure for the test")
        return super().handle(rec)


def _tiny(spark):
    rows = [("t", p, o, None, bytearray(b"x"), None, 0, None) for p in (0, 1) for o in range(4)]
    return spark.createDataFrame(rows, LOG_SCHEMA).select("topic", "partition", "offset", "value")


def test_veto_skips_partition(spark):
    got = run_record_handler(_tiny(spark), Vetoing, OUT).collect()
    assert sorted({x.partition for x in got}) == [0]
    assert sorted(x.seq for x in got) == [1, 2, 3, 4]


def test_failure_raises(spark):
    with pytest.raises(Exception):
        run_record_handler(_tiny(spark), Failing, OUT).collect()


class Counted(RunningBytes):
    """Leaves a file in a folder at each release; ends the way it is told to."""

    def __init__(self, folder, ending):
        self.folder, self.ending = folder, ending

    def init(self, topic, partition):
        super().init(topic, partition)
        self.partition = partition
        return self.ending != "veto"

    def handle(self, rec):
        if self.ending == "failure" and rec["offset"] == 2:
            raise ValueError("made-up failure for the test")
        rows, go_on = super().handle(rec)
        return rows, go_on and not (self.ending == "stop" and rec["offset"] == 2)

    def release(self):
        os.close(tempfile.mkstemp(prefix=f"{self.partition}-", dir=self.folder)[0])


@pytest.mark.parametrize("ending", ["veto", "stop", "end of input", "failure"])
def test_release_runs_once(spark, tmp_path, ending):
    folder = str(tmp_path)
    records = _tiny(spark)
    if ending == "failure":
        records = records.where("partition = 0")  # the other partition's task may be cancelled
    run = run_record_handler(records, lambda: Counted(folder, ending), OUT)
    if ending == "failure":
        with pytest.raises(Exception, match="made-up failure"):
            run.collect()
    else:
        assert len(run.collect()) == {"veto": 0, "stop": 6, "end of input": 8}[ending]
    released = sorted(name.split("-")[0] for name in os.listdir(folder))
    assert released == (["0"] if ending == "failure" else ["0", "1"])


def test_one_task_many_partitions(spark):
    recs = _tiny(spark).coalesce(1)
    got = run_record_handler(recs, RunningBytes, OUT)
    per = {x.partition: x.n for x in got.groupBy("partition").agg(F.max("seq").alias("n")).collect()}
    assert per == {0: 4, 1: 4}
