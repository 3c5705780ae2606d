"""Record jobs against SQL statements (decoding done on the checking side)."""

import contextlib
import io

import pytest

from logcursor.plans import records as r
from tests.conftest import data_dir
from tests.oracle import assert_same, canon_rows, duck, utf8

REC = r.RECORD_BYTES_SQL

CASES = [
    ("take_until", r.take_until, r.TAKE_UNTIL_SQL, None),
    ("duplicate_records", r.duplicate_records, r.DUPLICATE_RECORDS_SQL, None),
    ("conflicting_offsets", r.conflicting_offsets, r.CONFLICTING_OFFSETS_SQL, None),
    ("offset_gaps", r.offset_gaps, r.OFFSET_GAPS_SQL, None),
    ("late_records", r.late_records, r.LATE_RECORDS_SQL, None),
    ("compact_latest_by_key", r.compact_latest_by_key, r.COMPACT_LATEST_BY_KEY_SQL, None),
    ("top_keys", r.top_keys, r.TOP_KEYS_SQL, None),
    ("hourly_throughput", r.hourly_throughput, r.HOURLY_THROUGHPUT_SQL, None),
    ("header_key_counts", r.header_key_counts, r.HEADER_KEY_COUNTS_SQL, None),
    (
        "key_value",
        r.key_value,
        REC,
        lambda x: (x[0], x[1], x[2], utf8(x[3]), utf8(x[4])),
    ),
    ("values_only", r.values_only, REC, lambda x: (utf8(x[4]),)),
    ("offset_payload", r.offset_payload, REC, lambda x: (x[0], x[1], x[2], x[2] + 1, x[4])),
    (
        "format_record",
        r.format_record,
        REC,
        lambda x: (x[0], x[1], x[2], f"Offset {x[2]}, message: {utf8(x[4]) if x[4] is not None else 'null'}"),
    ),
    (
        "decode_text",
        r.decode_text,
        'SELECT topic, "partition", "offset", key, value FROM log_records',
        lambda x: (x[0], x[1], x[2], utf8(x[3]), utf8(x[4])),
    ),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,fix", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, fix, dataset):
    base = data_dir(dataset)
    df = job(spark, base)
    if name == "values_only":
        sql = "SELECT * FROM (" + sql + ")"
    assert_same(df, sql if fix is None else sql, base, fix=fix) if fix is None else _check_fixed(df, sql, base, fix)


def _check_fixed(df, sql, base, fix):
    # The SQL returns more columns than the job; compare after mapping rows.
    from tests.oracle import canon_rows, duck

    want = [fix(x) for x in duck(base).execute(sql).fetchall()]
    got = [tuple(row) for row in df.collect()]
    assert canon_rows(got) == canon_rows(want)


def _fixed(df, sql, base, fix):
    want = [fix(x) for x in duck(base).execute(sql).fetchall()]
    assert canon_rows([tuple(x) for x in df.collect()]) == canon_rows(want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_batch_record_jobs(spark, dataset):
    base = data_dir(dataset)
    _fixed(r.tag_with_range(spark, base), r.TAG_WITH_RANGE_BYTES_SQL, base, lambda x: (*x[:5], utf8(x[5])))
    _fixed(r.partition_slice(spark, base), r.PARTITION_SLICE_BYTES_SQL, base, lambda x: (utf8(x[0]),))
    _fixed(
        r.per_partition_logic(spark, base),
        r.PER_PARTITION_LOGIC_BYTES_SQL,
        base,
        lambda x: (*x[:8], utf8(x[8]), utf8(x[9])),
    )
    _fixed(r.ordered_delivery(spark, base), r.ORDERED_DELIVERY_BYTES_SQL, base, lambda x: (*x[:4], utf8(x[4])))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_record_handler_and_scan(spark, dataset):
    base = data_dir(dataset)
    assert_same(r.record_handler(spark, base), r.RECORD_HANDLER_SQL, base)
    assert_same(r.scan_partition(spark, base), r.SCAN_PARTITION_SQL, base)


def explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_partition_bounds_reach_the_scan(spark):
    plan = explain(r.scan_partition(spark, data_dir("sf0.01"), until_offset=10**9))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(offset,0)" in pushed[0] and "LessThan(offset,1000000000)" in pushed[0]
    assert "EqualTo(topic,audit-trail)" in pushed[0] and "EqualTo(partition,0)" in pushed[0]


def test_progress_lookups_are_broadcast(spark):
    from logcursor.plans import progress

    plan = explain(progress.records_read(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


def test_batch_tagging_pushes_offset_floor_to_scan(spark):
    from logcursor.sources import LogTables

    tagged = r.tagged_batches(LogTables(spark, data_dir("sf0.01")))
    pushed = [line for line in explain(tagged).splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(offset" in line and "Or(" in line for line in pushed)
