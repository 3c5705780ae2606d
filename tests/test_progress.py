"""Group progress jobs against their SQL statement, on regular and dirty tables."""

import pytest

from logcursor.plans import progress as p
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (p.unread_slice_report, p.UNREAD_SLICE_REPORT_SQL),
    (p.committed_offsets, p.COMMITTED_OFFSETS_SQL),
    (p.log_bounds, p.LOG_BOUNDS_SQL),
    (p.offset_ranges, p.OFFSET_RANGES_SQL),
    (p.records_read, p.RECORDS_READ_SQL),
    (p.range_count, p.RANGE_COUNT_SQL),
    (p.distinct_range_tags, p.DISTINCT_RANGE_TAGS_SQL),
    (p.offset_for_time, p.OFFSET_FOR_TIME_SQL),
    (p.start_all_or_latest, p.START_ALL_OR_LATEST_SQL),
    (p.start_committed_or_default, p.START_COMMITTED_OR_DEFAULT_SQL),
    (p.clamp_to_earliest, p.CLAMP_TO_EARLIEST_SQL),
    (p.reset_out_of_range, p.RESET_OUT_OF_RANGE_SQL),
    (p.consumer_lag, p.CONSUMER_LAG_SQL),
    (p.group_lag_summary, p.GROUP_LAG_SUMMARY_SQL),
    (p.invalid_commits, p.INVALID_COMMITS_SQL),
    (p.time_lag, p.TIME_LAG_SQL),
    (p.stalled_partitions, p.STALLED_PARTITIONS_SQL),
    (p.position_as_of, p.POSITION_AS_OF_SQL),
    (p.partition_skew, p.PARTITION_SKEW_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, dataset):
    base = data_dir(dataset)
    assert_same(job(spark, base), sql, base)
