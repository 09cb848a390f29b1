"""Demand marts over cleaned trips.

``daily_summary`` groups by pickup year, month and weekday (all Mondays of
a month are one row), ``hourly_demand`` adds the pickup hour. Both are
plain grouped aggregates: a partial aggregate before the shuffle keeps the
exchanged data to one row per group and task, so a hot group costs no
more than a cold one. Averages skip NULLs and nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.schema import DAILY_KEYS, DAILY_SCHEMA, HOURLY_KEYS, HOURLY_SCHEMA

DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]
HOURLY_COLUMNS = [f.name for f in HOURLY_SCHEMA.fields]


def _base_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_min"),
    ]


def daily_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue and average duration, tip and passengers per year, month, weekday."""
    measures = _base_measures() + [
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.avg("passenger_count").alias("avg_passengers"),
    ]
    return trips.groupBy(*DAILY_KEYS).agg(*measures).select(*DAILY_COLUMNS)


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue and average duration per year, month, weekday and hour."""
    return trips.groupBy(*HOURLY_KEYS).agg(*_base_measures()).select(*HOURLY_COLUMNS)


def date_summary(trips: DataFrame) -> DataFrame:
    """Like the daily mart but per calendar date: two Mondays are two rows."""
    return trips.groupBy("pickup_date", "pickup_dayofweek").agg(*_base_measures())


def both_marts(trips: DataFrame) -> DataFrame:
    """Both marts from one scan, as two grouping sets of one aggregation.

    Each set aggregates the trips themselves (so the daily sums are sums of
    trips, not of hourly sums); ``gid`` is 0 for hourly rows and 1 for daily
    rows. The result holds at most 175 rows per month.
    """
    return trips.groupingSets([HOURLY_KEYS, DAILY_KEYS], *HOURLY_KEYS).agg(
        *_base_measures(),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.grouping_id().alias("gid"),
    )


def daily_of(marts: DataFrame) -> DataFrame:
    return marts.where(F.col("gid") == 1).select(*DAILY_COLUMNS)


def hourly_of(marts: DataFrame) -> DataFrame:
    return marts.where(F.col("gid") == 0).select(*HOURLY_COLUMNS)


MARTS = {
    "daily_summary": (daily_summary, DAILY_KEYS, DAILY_SCHEMA),
    "hourly_demand": (hourly_demand, HOURLY_KEYS, HOURLY_SCHEMA),
}
