"""From raw delivery rows to cleaned trips (the Silver shape).

The steps are lazy and fuse into one projection and one filter inside a
single whole-stage-codegen span: cast the ten needed columns, keep valid
trips, derive calendar and duration columns. Nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.calendar import calendar_columns, duration_minutes
from tripyard.functions.casts import conform
from tripyard.functions.predicates import valid_trip
from tripyard.schema import DELIVERY_KEYS, SILVER_COLUMNS, TRIP_FIELDS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def cast_project(raw: DataFrame, carry: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """The ten typed trip columns, one row per raw row, no filtering.

    IDs and passenger counts become int (truncated toward zero, NULL when
    not representable); zone-less timestamps are read in the session zone;
    money and distance stay double with NaN kept. ``carry`` columns (such as
    the delivery period) are passed through unchanged in front.
    """
    return conform(raw, TRIP_FIELDS, strict=strict, carry=carry)


def valid_trips(typed: DataFrame) -> DataFrame:
    """Rows whose passengers, distance and total are all positive (NULL fails, NaN passes)."""
    return typed.where(
        valid_trip(F.col("passenger_count"), F.col("trip_distance"), F.col("total_amount"))
    )


def with_derived(typed: DataFrame) -> DataFrame:
    """Add pickup calendar columns and the trip duration in minutes."""
    cols = calendar_columns(F.col(PICKUP))
    cols["trip_duration_minutes"] = duration_minutes(F.col(PICKUP), F.col(DROPOFF))
    return typed.withColumns(cols)


def clean_trips(raw: DataFrame, carry: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Cast, filter and derive: raw rows to the 16 Silver columns.

    Repeated rows stay repeated and pickups outside the delivery month are
    kept (see :func:`in_period`). ``carry`` columns come first.
    """
    out = with_derived(valid_trips(cast_project(raw, carry=carry, strict=strict)))
    return out.select(*carry, *SILVER_COLUMNS)


def in_period(year_col: str = "src_year", month_col: str = "src_month") -> Column:
    """True when the pickup falls in the delivery month; NULL pickups are false."""
    return F.coalesce(
        (F.col("pickup_year") == F.col(year_col)) & (F.col("pickup_month") == F.col(month_col)),
        F.lit(False),
    )


def is_stray(year_col: str = "src_year", month_col: str = "src_month") -> Column:
    """The complement of :func:`in_period`: another month, or no pickup at all."""
    return ~in_period(year_col, month_col)


def in_period_trips(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cleaned trips whose pickup month equals their delivery month.

    This is the input of every mart: strays (late rows of other months and
    NULL pickups) are left out, so each month is built from its own delivery
    only. The delivery period columns are carried along with ``carry``.
    """
    keep = list(DELIVERY_KEYS) + [c for c in carry if c not in DELIVERY_KEYS]
    return clean_trips(raw, carry=keep).where(in_period())
