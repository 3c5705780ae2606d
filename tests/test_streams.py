"""Streaming jobs drained over the tables, compared with their SQL statements."""

import pytest

from logcursor.plans import records as r
from logcursor.plans import streams as s
from tests.conftest import data_dir
from tests.oracle import assert_same, canon_rows, duck, utf8

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_stream_from_offsets(spark, dataset):
    base = data_dir(dataset)
    assert_same(s.stream_from_offsets(spark, base), s.STREAM_FROM_OFFSETS_SQL, base)


@pytest.mark.parametrize("dataset", DATASETS)
def test_exactly_once_table_sink(spark, dataset):
    base = data_dir(dataset)
    assert_same(s.exactly_once_table_sink(spark, base), s.EXACTLY_ONCE_TABLE_SINK_SQL, base)


def _decoded(sql, base, line=False):
    rows = duck(base).execute(sql).fetchall()
    if line:
        return [(t, p, o, utf8(v) if v is not None else "null") for t, p, o, v in rows]
    return [(t, p, o, utf8(v)) for t, p, o, v in rows]


@pytest.mark.parametrize("dataset", DATASETS)
def test_process_then_commit(spark, dataset):
    base = data_dir(dataset)
    got = s.process_then_commit(spark, base).collect()
    assert canon_rows(got) == canon_rows(_decoded(s.PROCESS_THEN_COMMIT_BYTES_SQL, base))


@pytest.mark.parametrize("dataset", DATASETS)
def test_streaming_job(spark, dataset):
    base = data_dir(dataset)
    got = s.streaming_resume_commit_per_batch(spark, base).collect()
    assert canon_rows(got) == canon_rows(_decoded(s.STREAMING_JOB_BYTES_SQL, base, line=True))


@pytest.mark.parametrize("dataset", DATASETS)
def test_transactional_partition_sink(spark, dataset):
    base = data_dir(dataset)
    got = s.transactional_partition_sink(spark, base).collect()
    assert canon_rows(got) == canon_rows(_decoded(s.TRANSACTIONAL_PARTITION_SINK_BYTES_SQL, base))


@pytest.mark.parametrize("dataset", DATASETS)
def test_changelog_merge_equals_compacted_view(spark, dataset):
    base = data_dir(dataset)
    assert_same(s.changelog_merge_stream(spark, base), r.COMPACT_LATEST_BY_KEY_SQL, base)


@pytest.mark.parametrize("dataset", DATASETS)
def test_throughput_stream(spark, dataset):
    base = data_dir(dataset)
    assert_same(s.throughput_stream(spark, base), s.THROUGHPUT_STREAM_SQL, base)


@pytest.mark.parametrize("dataset", DATASETS)
def test_dedupe_stream(spark, dataset):
    base = data_dir(dataset)
    got = s.dedupe_stream(spark, base).collect()
    keys = [(x.topic, x.partition, x.offset) for x in got]
    assert len(keys) == len(set(keys))
    rows = {tuple(x) for x in duck(base).execute(
        'SELECT topic, "partition", "offset", key, value, "timestamp" FROM log_records').fetchall()}
    n = duck(base).execute('SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_records)').fetchone()[0]
    assert len(keys) == n
    for x in got:
        assert (x.topic, x.partition, x.offset, None if x.key is None else bytes(x.key),
                None if x.value is None else bytes(x.value), x.timestamp) in rows


@pytest.mark.parametrize("dataset", DATASETS)
def test_stop_across_batches(spark, dataset):
    base = data_dir(dataset)
    assert_same(s.stop_across_batches(spark, base), s.STOP_ACROSS_BATCHES_SQL, base)
