"""Date and time arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_timestamp`` interpret these timestamps in the session
time zone, which shifts them around DST transitions. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    translate,
    trunc,
    unix_micros,
)


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO string like ``2025-06-16`` or ``2025-06-16 08:00``."""
    return lit(text).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return timestamp_literal("1970-01-01") + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3600


def to_day(timestamp: Column) -> Column:
    """Cast ``timestamp`` to a date."""
    return timestamp.cast("date")


def truncate_to_period(timestamp: Column, period: str) -> Column:
    """Return the first day of the ``week`` (Monday) or ``month`` containing ``timestamp``."""
    return trunc(to_day(timestamp), period)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyyMMdd_HHmmss``."""
    whole_seconds = substring_index(timestamp.cast("string"), ".", 1)
    return translate(whole_seconds, " -:", "_")
