"""Reading the log straight from Kafka with Spark's Kafka source.

The source itself ships with Spark's Kafka connector package, which must be
on the classpath. This module builds its options from group progress and maps
its rows onto the log schema, so every operator and runner works on it
unchanged. In Kafka's starting-offsets JSON, -2 means earliest and -1 latest.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcursor.schema import LOG_SCHEMA

EARLIEST = -2
LATEST = -1


def starting_offsets_json(positions: DataFrame, default: int = EARLIEST) -> str:
    """Kafka ``startingOffsets`` JSON from ``topic, partition, next_offset`` rows.

    One row per partition (metadata-sized); a NULL position takes ``default``.
    """
    spec: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "next_offset").collect():
        offset = default if r.next_offset is None else int(r.next_offset)
        spec.setdefault(r.topic, {})[str(int(r.partition))] = offset
    return json.dumps(spec, sort_keys=True)


def stream_options(
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    ``starting_offsets`` is ``"latest"`` (only records that arrive after the
    start), ``"earliest"`` or a JSON from ``starting_offsets_json``. Offsets
    are committed by the runners, not by the source, so
    ``failOnDataLoss`` stays on: a gap raises instead of skipping records.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def as_log(kafka_rows: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source in the log schema.

    The source's ``timestamp`` (a session-zone timestamp) becomes wall time in
    UTC as ``timestamp_ntz``, ``timestampType`` becomes ``timestamp_type``.
    """
    headers = F.col("headers") if "headers" in kafka_rows.columns else F.lit(None)
    return kafka_rows.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.to_utc_timestamp(F.col("timestamp"), F.current_timezone()).cast("timestamp_ntz").alias("timestamp"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
        headers.cast(LOG_SCHEMA["headers"].dataType).alias("headers"),
    )


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The Kafka topics as a log stream (needs the Kafka connector on the classpath)."""
    return as_log(spark.readStream.format("kafka").options(**options).load())
