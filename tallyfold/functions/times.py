"""Arithmetic on TIMESTAMP_NTZ values interpreted as UTC. Results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.numeric import as_column

MICROS_PER_MINUTE = 60_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.lit(_MICROSECOND)
    )


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert integer microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.lit(_MICROSECOND) * as_column(micros)


def minute_interval(minutes: float) -> Column:
    """Return an interval literal for the given number of minutes."""
    return F.lit(timedelta(minutes=minutes))


def format_iso_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, truncated to the minute, e.g. `2024-03-03T21:05`."""
    return F.translate(
        F.substring_index(as_column(timestamp).cast("string"), ":", 2), " ", "T"
    )
