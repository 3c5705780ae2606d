"""Schemas of the tables the library reads and writes.

Column names of the log follow the layout streaming log sources use, so a
DataFrame coming from such a source can be passed in unchanged.
"""

from pyspark.sql import types as T

# Key columns of a log partition; never Spark's own partition id.
PARTITION_KEY = ["topic", "partition"]
# Key columns of one record's address.
ADDRESS = ["topic", "partition", "offset"]
# Key columns of a group's progress on one log partition.
GROUP_PARTITION = ["group_id", "topic", "partition"]

HEADER_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("commit_seq", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("metadata", T.StringType()),
    ]
)

ACK_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ack_seq", T.LongType()),
        T.StructField("acked_at", T.TimestampNTZType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("consumer_id", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("delivery_seq", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("cleanup_policy", T.StringType()),
        T.StructField("retention_ms", T.LongType()),
        T.StructField("timestamp_type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("config", T.StringType()),
    ]
)

GROUP_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("auto_offset_reset", T.StringType()),
        T.StructField("max_records_per_batch", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TOPIC_PARTITION_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("leader", T.IntegerType()),
        T.StructField("replicas", T.ArrayType(T.IntegerType())),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "log_records": LOG_SCHEMA,
    "commits": COMMIT_SCHEMA,
    "acks": ACK_SCHEMA,
    "deliveries": DELIVERY_SCHEMA,
    "topics": TOPIC_SCHEMA,
    "consumer_groups": GROUP_SCHEMA,
    "topic_partitions": TOPIC_PARTITION_SCHEMA,
}

# Output shapes.
RANGE_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)
