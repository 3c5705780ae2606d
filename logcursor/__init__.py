"""logcursor: resumable, offset-tracked processing of partitioned logs on Spark.

A log is a DataFrame with the columns ``topic, partition, offset, key, value,
timestamp`` (plus optional ``timestamp_type`` and ``headers``). Consumer groups
keep their progress as rows of a commits table. The package works out where a
group should start, reads each partition from there, reports offset ranges,
runs user logic per partition in offset order, and saves progress with
at-least-once or exactly-once output, for static tables and Structured
Streaming alike.
"""

from logcursor.schema import (
    ACK_SCHEMA,
    COMMIT_SCHEMA,
    DELIVERY_SCHEMA,
    LOG_SCHEMA,
    PARTITION_KEY,
)

__all__ = [
    "ACK_SCHEMA",
    "COMMIT_SCHEMA",
    "DELIVERY_SCHEMA",
    "LOG_SCHEMA",
    "PARTITION_KEY",
]
