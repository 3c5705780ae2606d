"""Micro-batch runners: resume from commits, process each batch, save progress.

``runner`` holds the at-least-once and exactly-once table runners;
``transactional`` stores results and offsets in one database transaction per
log partition and batch.
"""

from logcursor.streaming.runner import (
    AtLeastOnceRunner,
    ExactlyOnceTableRunner,
    GroupPositions,
    read_committed,
    run_stream,
)
from logcursor.streaming.transactional import TransactionalPartitionRunner, sqlite_connector

__all__ = [
    "AtLeastOnceRunner",
    "ExactlyOnceTableRunner",
    "GroupPositions",
    "TransactionalPartitionRunner",
    "read_committed",
    "run_stream",
    "sqlite_connector",
]
