"""What a crash would have cost: made-up commits and deliveries compared with the SQL, and how often the log is read."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq

from logcursor.plans.exposure import CRASH_EXPOSURE_SQL, crash_exposure
from logcursor.schema import TABLE_SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_same
from tests.test_scans import plan_of


def test_rereads_rewinds_and_missing_keys(spark, scratch):
    """Made-up rows: equal times, gaps, copies, keys that are missing, and topics that only some tables know."""
    rng = random.Random(3)
    minutes = [dt.datetime(2026, 3, 2, 5) + dt.timedelta(minutes=i) for i in range(90)]
    log = [(rng.choice(["a", "b", None]), rng.choice([0, 1, None]), rng.choice([*range(400), None]), None, None, minutes[0], 0, None) for _ in range(3000)]
    delivered = [
        ("x", rng.choice(["g", "h", None]), rng.choice(["a", "c", None]), rng.choice([0, 1, None]), 4 * at + rng.randrange(60), i, minutes[at])
        for i, at in enumerate(sorted(rng.randrange(90) for _ in range(1500)))
    ]
    commits = [
        (rng.choice(["g", "h", "late", None]), rng.choice(["a", "b", None]), rng.choice([0, 1]), max(-1, 4 * at + rng.randrange(-20, 60)), i, minutes[at], None)
        for i, at in enumerate(sorted(rng.randrange(90) for _ in range(300)))
    ]
    rows = {"log_records": log, "deliveries": delivered + delivered[:50], "commits": commits + commits[:50]}
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(spark.createDataFrame(rows.get(name, []), schema).toArrow(), f"{scratch}/{name}.parquet")
    found = crash_exposure(spark, scratch)
    assert_same(found, CRASH_EXPOSURE_SQL, scratch)
    assert found.where("n_repeated > 0").count() > 20 and found.where("n_skipped > 0").count() > 20
    pq.write_table(spark.createDataFrame([], TABLE_SCHEMAS["deliveries"]).toArrow(), f"{scratch}/deliveries.parquet")
    assert crash_exposure(spark, scratch).count() == 0


def test_the_log_is_read_and_shuffled_once(spark):
    found = crash_exposure(spark, data_dir("sf0.01"))
    found.collect()
    final = plan_of(found).split("== Initial Plan ==")[0]
    assert final.count("log_records.parquet") == 1
