"""Time arithmetic in integer microseconds. Timestamps are timezone-naive UTC; the session time zone is ignored."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_EPOCH = "timestamp_ntz'1970-01-01'"
_MICROSECOND = "interval '0.000001' second"


def to_epoch_micros(col_name: str) -> Column:
    """Convert a timestamp column to epoch microseconds."""
    return F.call_function(
        "div", F.col(col_name) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def to_micros(moment: datetime) -> int:
    """Convert a Python datetime to epoch microseconds, treating naive values as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def timestamp_literal(micros: int) -> Column:
    """Return a timestamp literal. Filters that compare a source column with it can be pushed down to the scan."""
    return from_epoch_micros(F.lit(micros))


def in_time_range(col_name: str, start: int | None, end: int | None) -> Column:
    """Check whether the timestamp is in ``[start, end)``. Bounds are epoch microseconds; None means unbounded."""
    start_filter = (
        F.lit(True) if start is None else F.col(col_name) >= timestamp_literal(start)
    )
    return (
        start_filter
        if end is None
        else start_filter & (F.col(col_name) < timestamp_literal(end))
    )


def window_start_micros(col_name: str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp, in epoch microseconds."""
    return to_epoch_micros(col_name) - F.pmod(
        to_epoch_micros(col_name), F.lit(seconds * MICROS_PER_SECOND)
    )


def window_start(col_name: str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp."""
    return from_epoch_micros(window_start_micros(col_name, seconds))


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (to_epoch_micros(end) - to_epoch_micros(start)) / MICROS_PER_SECOND
