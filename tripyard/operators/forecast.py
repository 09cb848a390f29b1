"""Hourly demand of the next month, forecast from the months before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.clean import in_period_trips
from tripyard.schema import DELIVERY_KEYS, Period

#: The usual course of a day and of a week counts as much as so many dates of one weekday.
PRIOR_DATES = 8


def before(period: Period) -> Column:
    """True for deliveries of earlier months."""
    return F.col("src_year") * 12 + F.col("src_month") - 1 < period.index


def _hours(months: DataFrame) -> DataFrame:
    """``pickup_date, pickup_hour`` of all dates of ``months`` (``src_year, src_month``)."""
    first = F.make_date("src_year", "src_month", F.lit(1))
    dates = months.select(F.explode(F.sequence(first, F.last_day(first))).alias("pickup_date"))
    return dates.select("pickup_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))


def _hourly_trips(deliveries: DataFrame, months: DataFrame) -> DataFrame:
    """Trips of every hour of ``months``; hours without any count 0."""
    by = ["pickup_date", "pickup_hour"]
    counts = in_period_trips(deliveries).groupBy(*by).agg(F.count("*").alias("trips"))
    return _hours(months).join(counts, by, "left").fillna(0, ["trips"])


def demand_forecast(deliveries: DataFrame, period: Period) -> DataFrame:
    """``expected_trips`` and ``actual_trips`` of every hour of ``period``.

    Learns from earlier deliveries only. An hour's forecast lies between the
    mean of the same weekday and hour, and what the weekday's and the hour's own
    shares of all demand give together. The latter rests on many more dates, and
    the fewer dates of a weekday there are, the more it counts. Without earlier
    deliveries, the forecast is 0.
    """
    earlier = deliveries.where(before(period))
    past = _hourly_trips(earlier, earlier.select(*DELIVERY_KEYS).distinct()).withColumn("weekday", F.dayofweek("pickup_date"))
    cells = past.groupBy("weekday", "pickup_hour").agg(F.sum("trips").alias("trips"), F.count("*").alias("dates"))
    # At most 168 rows from here on.
    rate = lambda *by: F.sum("trips").over(Window.partitionBy(*by)) / F.sum("dates").over(Window.partitionBy(*by))
    usual = F.coalesce(F.try_divide(rate("weekday") * rate("pickup_hour"), rate(F.lit(0))), F.lit(0.0))
    learnt = cells.withColumn("usual", usual).select(
        "weekday",
        "pickup_hour",
        ((F.col("trips") + PRIOR_DATES * F.col("usual")) / (F.col("dates") + PRIOR_DATES)).alias("expected_trips"),
    )
    month = deliveries.sparkSession.createDataFrame([(period.year, period.month)], "src_year int, src_month int")
    own = deliveries.where((F.col("src_year") == period.year) & (F.col("src_month") == period.month))
    ahead = _hourly_trips(own, month).withColumn("weekday", F.dayofweek("pickup_date"))
    return ahead.join(learnt, ["weekday", "pickup_hour"], "left").select(
        "pickup_date", "pickup_hour", F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips"), F.col("trips").alias("actual_trips")
    )
