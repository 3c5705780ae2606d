"""Scalar column functions over records."""

from logcursor.functions.text import (
    NO_TIME_SET,
    STOP_BYTES,
    account_name,
    byte_length,
    decode_utf8,
    format_record,
    hour_of,
    is_stop,
    no_time_set,
    seconds_between,
    text_or_null_word,
)

__all__ = [
    "NO_TIME_SET",
    "STOP_BYTES",
    "account_name",
    "byte_length",
    "decode_utf8",
    "format_record",
    "hour_of",
    "is_stop",
    "no_time_set",
    "seconds_between",
    "text_or_null_word",
]
