"""Calendar and duration expressions over trip timestamps.

All of them follow the session time zone, which the jobs pin to UTC
(see ``tripyard.session.use_utc``), and return NULL on NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Date, year, month, weekday (1 = Sunday .. 7 = Saturday) and hour."""
    return {
        "pickup_date": F.to_date(ts),
        "pickup_year": F.year(ts),
        "pickup_month": F.month(ts),
        "pickup_dayofweek": F.dayofweek(ts),
        "pickup_hour": F.hour(ts),
    }


def duration_minutes(start: Column, end: Column) -> Column:
    """Minutes between two timestamps, rounded half up to 2 decimals.

    Each end is first reduced to whole epoch seconds (its fraction of a
    second is dropped), so 00:00:00.9 to 00:00:01.1 is one second, 0.02
    minutes. Negative durations are kept.
    """
    seconds = F.unix_timestamp(end) - F.unix_timestamp(start)
    return F.round(seconds / F.lit(60.0), 2)


def month_start(year: Column, month: Column) -> Column:
    """First instant of a month, as a zone-less timestamp."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0; consecutive months differ by one."""
    return year * 12 + month - 1
