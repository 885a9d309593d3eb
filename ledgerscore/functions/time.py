"""Time expressions: epoch conversion and elapsed whole days.

Whole days count elapsed 24-hour periods, floored: 23:00 to 01:00 the next day
is 0 days and two hours before is -1 day. ``datediff`` (calendar midnights) and
``timestampdiff`` (truncation toward zero) give other answers, so neither is used.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a UTC instant; NULL stays NULL."""
    return F.timestamp_seconds(seconds)


def whole_days(start: Column, end: Column) -> Column:
    """Floor of (end - start) in days, as BIGINT; NULL if either is NULL."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def as_of_epoch(as_of: str) -> int:
    """Epoch seconds of a UTC wall time given as 'YYYY-MM-DD[ hh:mm:ss]'."""
    moment = datetime.fromisoformat(as_of)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp())


def as_of_literal(as_of: str) -> Column:
    """A fixed as-of instant, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(as_of_epoch(as_of)))


def month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month of ``ts`` (session time zone UTC)."""
    return F.date_trunc("month", ts)
