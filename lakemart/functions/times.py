"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several built-ins (``date_format``, ``date_trunc``, ``timestampdiff``) first convert these values to the
session time zone, which shifts them around DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.values import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp loads and log entries."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: date | datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def utc_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp`` with second precision. Watermarks require this type."""
    return F.timestamp_seconds(seconds_between(timestamp_ntz_literal(EPOCH), timestamp))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
