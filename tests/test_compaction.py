"""Compacting a commit log that groups go on using."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logcursor.plans import maintenance
from logcursor.schema import COMMIT_SCHEMA, GROUP_PARTITION
from logcursor.sinks import commits as sink
from logcursor.sinks.commits import CommitLog
from tests.conftest import data_dir
from tests.oracle import assert_same, canon_rows


@pytest.fixture
def log(spark, scratch):
    return CommitLog(spark, f"{scratch}/commits").seed(spark.read.schema(COMMIT_SCHEMA).parquet(f"{data_dir('odd')}/commits.parquet"))


def positions(log):
    return canon_rows(log.current().collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_what_stays(spark, dataset):
    base = data_dir(dataset)
    assert_same(maintenance.compact_commit_log(spark, base), maintenance.COMPACT_COMMIT_LOG_SQL, base)


def test_positions_stay_and_no_commit_is_lost(spark, log):
    before, every, top = positions(log), canon_rows(log.read().distinct().collect()), log.next_batch_seq("billing-loader")
    assert log.compact()
    assert positions(log) == before and log.next_batch_seq("billing-loader") == top
    assert canon_rows(log.read().unionByName(log.archive()).collect()) == every == canon_rows(log.history().collect())
    live = canon_rows(log.read().collect())
    assert not log.compact()
    assert canon_rows(log.read().collect()) == live


def test_commits_made_meanwhile_survive(spark, log, monkeypatch):
    listed = sink.list_files
    mine = log.current("billing-loader").limit(1).select(*GROUP_PARTITION, (F.col("next_offset") + 5).alias("next_offset"))
    made = []

    def commit_after_listing(*args):
        files = listed(*args)
        if not made:
            made.append(1)
            log.append(mine, return_rows=False)
        return files

    monkeypatch.setattr(sink, "list_files", commit_after_listing)
    log.compact()
    assert log.current().join(mine, [*GROUP_PARTITION, "next_offset"]).count() == 1
    after = positions(log)
    assert log.compact() and positions(log) == after
    keys = [*GROUP_PARTITION, "commit_seq"]
    assert log.history().groupBy(*keys).count().where("count > 1").count() == 0


@pytest.mark.parametrize("step", ["kept", "archived", "files", "published"])
def test_a_crash_leaves_the_log_as_it_was(spark, log, monkeypatch, step):
    before, beside = canon_rows(log.read().distinct().collect()), CommitLog._beside

    def fail(self, name, *names):
        if name == step and names or name == step == "published" and failing:
            raise OSError("made up for the test")
        return beside(self, name, *names)

    failing: list = []
    if step == "published":
        monkeypatch.setattr(CommitLog, "_versions", lambda self: failing.append(1) or [])
    monkeypatch.setattr(CommitLog, "_beside", fail)
    with pytest.raises(OSError):
        log.compact()
    monkeypatch.undo()
    assert canon_rows(log.read().distinct().collect()) == before
    assert log.compact()
    assert canon_rows(log.history().collect()) == before
