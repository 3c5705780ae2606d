"""Results do not depend on the session time zone (times are wall-clock UTC without zone)."""

import pytest

from logcursor.plans import consumption as c
from logcursor.plans import progress as p
from logcursor.plans import records as r
from logcursor.plans import streams as s
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (r.hourly_throughput, r.HOURLY_THROUGHPUT_SQL),
    (c.commit_rate_hourly, c.COMMIT_RATE_HOURLY_SQL),
    (r.late_records, r.LATE_RECORDS_SQL),
    (p.stalled_partitions, p.STALLED_PARTITIONS_SQL),
    (p.offset_for_time, p.OFFSET_FOR_TIME_SQL),
    (s.throughput_stream, s.THROUGHPUT_STREAM_SQL),
]


@pytest.fixture
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_same_result_in_other_zone(spark, half_hour_zone, job, sql):
    base = data_dir("sf0.01")
    assert_same(job(spark, base), sql, base)
