"""Sources: the landed log and its metadata, read as batches or streams."""

from logcursor.sources.tables import (
    LogTables,
    read_log,
    read_table,
    stream_log,
    stream_parquet,
    table_path,
)

__all__ = [
    "LogTables",
    "read_log",
    "read_table",
    "stream_log",
    "stream_parquet",
    "table_path",
]
