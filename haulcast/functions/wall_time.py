"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``unix_timestamp`` and similar functions convert through the session time zone,
which shifts times around DST transitions. These functions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a timezone-naive timestamp literal."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Create an interval literal of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, rounding down."""
    return F.floor(interval.cast("decimal(18,6)")).cast("long")


def time_slot(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time slot that contains ``timestamp``."""
    elapsed_seconds = (timestamp - timestamp_ntz_literal(datetime.min)).cast("long")
    return F.floor(elapsed_seconds / slot_seconds)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(day.cast("date"), "week")
