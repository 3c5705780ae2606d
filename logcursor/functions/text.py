"""Column functions over record payloads. All stay JVM-side (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact payload that marks a stop record: the four bytes S, T, O, P.
STOP_BYTES = b"STOP"
# Sentinel timestamp meaning "no time set": -1 ms after the epoch.
NO_TIME_SET = "1969-12-31 23:59:59.999"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence with U+FFFD.

    NULL stays NULL and empty bytes give ''. Unlike ``decode(c, 'UTF-8')`` this
    never fails on bad input.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def account_name(key: Column | str) -> Column:
    """The account that a record's key names: its text in lower case, without trailing white space."""
    return F.lower(F.regexp_replace(decode_utf8(key), r"(?U)\s+\z", ""))


def format_record(offset: Column | str, value: Column | str) -> Column:
    """The line 'Offset <offset>, message: <value>'; a NULL value prints as 'null'."""
    text = F.coalesce(decode_utf8(value), F.lit("null"))
    return F.concat(F.lit("Offset "), _col(offset).cast("string"), F.lit(", message: "), text)


def text_or_null_word(value: Column | str) -> Column:
    """Decoded text of a payload, the word 'null' for a missing one."""
    return F.coalesce(decode_utf8(value), F.lit("null"))


def is_stop(value: Column | str) -> Column:
    """True exactly when the payload is the bytes STOP; case and spaces matter."""
    return F.coalesce(_col(value) == F.lit(bytearray(STOP_BYTES)), F.lit(False))


def byte_length(value: Column | str) -> Column:
    """Payload size in bytes, 0 for a missing payload."""
    return F.coalesce(F.octet_length(_col(value)), F.lit(0)).cast("long")


def no_time_set(ts: Column | str) -> Column:
    """True for the 'no time set' mark."""
    return _col(ts) == F.lit(NO_TIME_SET).cast("timestamp_ntz")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with fractions (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(1_000_000.0)


def hour_of(ts: Column | str) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, independent of the session time zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
