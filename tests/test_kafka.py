"""Kafka source options and schema mapping (no broker: options and projection only)."""

import datetime as dt
import json

from logcursor.operators.positions import current_commits
from logcursor.schema import COMMIT_SCHEMA, LOG_SCHEMA
from logcursor.sources import kafka


def test_starting_offsets_from_commits(spark):
    rows = [
        ("g", "orders", 0, 10, 1, dt.datetime(2026, 3, 2), None),
        ("g", "orders", 0, 7, 2, dt.datetime(2026, 3, 3), None),
        ("g", "orders", 1, 5, 1, dt.datetime(2026, 3, 2), None),
    ]
    cur = current_commits(spark.createDataFrame(rows, COMMIT_SCHEMA))
    extra = spark.createDataFrame([("orders", 2, None)], "topic string, partition int, next_offset long")
    positions = cur.select("topic", "partition", "next_offset").unionByName(extra)
    spec = json.loads(kafka.starting_offsets_json(positions))
    assert spec == {"orders": {"0": 7, "1": 5, "2": -2}}


def test_stream_options():
    opts = kafka.stream_options("b1:9092,b2:9092", ["a", "b"], max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "a,b"
    assert opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["failOnDataLoss"] == "true"


def test_as_log_schema(spark):
    src = spark.createDataFrame(
        [(bytearray(b"k"), bytearray(b"v"), "t", 3, 42, dt.datetime(2026, 3, 2, 12), 0, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>",
    )
    out = kafka.as_log(src)
    assert out.schema == LOG_SCHEMA
    row = out.first()
    assert (row.topic, row.partition, row.offset) == ("t", 3, 42)
