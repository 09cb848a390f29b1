"""Jobs that aggregate in-period trips into marts and mart checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import marts, trends
from tripyard.operators.clean import in_period_trips
from tripyard.plans.sql import nan_sql, CLEAN_TRIPS_CTE, DAILY_SQL_BODY, HOURLY_SQL_BODY
from tripyard.schema import DAILY_KEYS, HOURLY_KEYS
from tripyard.session import use_utc
from tripyard.sources.tables import dw_daily_summary, trip_records


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup year, month and weekday: trips, revenue, average duration, tip and passengers.

    Built from in-period trips of all deliveries; rows in ascending key order.
    """
    use_utc(spark)
    return marts.daily_summary(in_period_trips(trip_records(spark, root))).orderBy(*DAILY_KEYS)


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup year, month, weekday and hour: trips, revenue and average duration."""
    use_utc(spark)
    return marts.hourly_demand(in_period_trips(trip_records(spark, root))).orderBy(*HOURLY_KEYS)


def date_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar pickup date: trips, revenue and average duration."""
    use_utc(spark)
    return marts.date_summary(in_period_trips(trip_records(spark, root)))


DAILY_SUMMARY_SQL = CLEAN_TRIPS_CTE + DAILY_SQL_BODY
HOURLY_DEMAND_SQL = CLEAN_TRIPS_CTE + HOURLY_SQL_BODY
DATE_SUMMARY_SQL = CLEAN_TRIPS_CTE + """
  SELECT pickup_date, pickup_dayofweek, count(*) AS total_trips,
         sum(total_amount) AS total_revenue,
         avg(trip_duration_minutes) AS avg_trip_duration_min
  FROM in_period GROUP BY pickup_date, pickup_dayofweek
"""


# ---------------------------------------------------------------------------
# Trend and check jobs over the marts and in-period trips.



def _in_period(spark: SparkSession, root: str, carry=()) -> DataFrame:
    use_utc(spark)
    return in_period_trips(trip_records(spark, root), carry=carry)


def mart_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Check that the hourly mart adds up to the daily mart for each month and weekday."""
    return trends.reconcile_trips(_in_period(spark, root))


def warehouse_drift(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse daily rows against the daily mart rebuilt from the lake, for shared months."""
    lake = marts.daily_summary(_in_period(spark, root))
    return trends.warehouse_drift(dw_daily_summary(spark, root), lake)


def busiest_hour_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """For each month and weekday, the pickup hour with most trips and its share."""
    return trends.busiest_hour(marts.hourly_demand(_in_period(spark, root)))


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup date, trips that day and over the seven days ending that day."""
    return trends.rolling_trips(_in_period(spark, root), days=7)


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per month: trips, revenue, average distance, card tip rate and change in trips."""
    return trends.monthly_kpis(_in_period(spark, root, carry=("payment_type",)))


def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """In-period trips per month and distance band."""
    return trends.distance_histogram(_in_period(spark, root))


def duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per pickup hour."""
    return trends.duration_quantiles(_in_period(spark, root))


def distinct_od_pairs_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup and dropoff zone pairs per month."""
    return trends.distinct_od_pairs(_in_period(spark, root))


def tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Card-paid in-period trips per pickup hour: tip share of fare and share tipped."""
    return trends.tip_rate_by_hour(_in_period(spark, root, carry=("payment_type",)))


_DAILY_CTE = CLEAN_TRIPS_CTE + ", daily AS (" + DAILY_SQL_BODY + "), hourly AS (" + HOURLY_SQL_BODY + ")"

MART_RECONCILE_SQL = _DAILY_CTE + """,
h AS (SELECT pickup_year, pickup_month, pickup_dayofweek, sum(total_trips) AS hourly_trips,
             sum(coalesce(total_revenue, 0.0) ORDER BY pickup_hour) AS hourly_revenue FROM hourly GROUP BY ALL),
b AS (SELECT coalesce(d.pickup_year, h.pickup_year) AS pickup_year,
             coalesce(d.pickup_month, h.pickup_month) AS pickup_month,
             coalesce(d.pickup_dayofweek, h.pickup_dayofweek) AS pickup_dayofweek,
             coalesce(d.total_trips, 0) AS daily_trips, CAST(coalesce(h.hourly_trips, 0) AS BIGINT) AS hourly_trips,
             coalesce(d.total_revenue, 0.0) AS daily_revenue, coalesce(h.hourly_revenue, 0.0) AS hourly_revenue
      FROM daily d FULL OUTER JOIN h USING (pickup_year, pickup_month, pickup_dayofweek))
SELECT *, daily_trips = hourly_trips AND (daily_revenue = hourly_revenue OR
          abs(daily_revenue - hourly_revenue) <= 1e-6 * greatest(abs(daily_revenue), abs(hourly_revenue))) AS matches
FROM b
"""
WAREHOUSE_DRIFT_SQL = _DAILY_CTE + """,
w AS (SELECT pickup_year, pickup_month, pickup_dayofweek, sum(total_trips) AS warehouse_trips,
             sum(total_revenue) AS warehouse_revenue
      FROM dw_daily_summary WHERE pickup_year IS NOT NULL AND pickup_month IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT pickup_year, pickup_month FROM w
      INTERSECT SELECT DISTINCT pickup_year, pickup_month FROM daily),
b AS (SELECT coalesce(w.pickup_year, d.pickup_year) AS pickup_year,
             coalesce(w.pickup_month, d.pickup_month) AS pickup_month,
             coalesce(w.pickup_dayofweek, d.pickup_dayofweek) AS pickup_dayofweek,
             CAST(coalesce(w.warehouse_trips, 0) AS BIGINT) AS warehouse_trips,
             coalesce(d.total_trips, 0) AS lake_trips,
             coalesce(w.warehouse_revenue, 0.0) AS warehouse_revenue,
             coalesce(d.total_revenue, 0.0) AS lake_revenue
      FROM w FULL OUTER JOIN daily d USING (pickup_year, pickup_month, pickup_dayofweek))
SELECT pickup_year, pickup_month, pickup_dayofweek, warehouse_trips, lake_trips,
       warehouse_trips - lake_trips AS trip_diff, warehouse_revenue, lake_revenue
FROM b WHERE (pickup_year, pickup_month) IN (SELECT (pickup_year, pickup_month) FROM m)
"""
BUSIEST_HOUR_PER_WEEKDAY_SQL = _DAILY_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_year, pickup_month, pickup_dayofweek
                                   ORDER BY total_trips DESC, pickup_hour) AS rn,
             sum(total_trips) OVER (PARTITION BY pickup_year, pickup_month, pickup_dayofweek) AS all_trips
      FROM hourly)
SELECT pickup_year, pickup_month, pickup_dayofweek, pickup_hour, total_trips, total_trips / all_trips AS share
FROM r WHERE rn = 1
"""
ROLLING_7DAY_TRIPS_SQL = CLEAN_TRIPS_CTE + """,
d AS (SELECT pickup_date, count(*) AS trips FROM in_period GROUP BY pickup_date)
SELECT a.pickup_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.trips
"""
MONTHLY_KPIS_SQL = CLEAN_TRIPS_CTE + f""",
m AS (SELECT pickup_year, pickup_month, count(*) AS trips, sum(total_amount) AS revenue,
             avg(trip_distance) FILTER (WHERE NOT {nan_sql('trip_distance')}) AS avg_distance,
             count(*) FILTER (WHERE payment_type = 1 AND tip_amount > 0) AS card_tipped,
             count(*) FILTER (WHERE payment_type = 1) AS card_rows,
             pickup_year * 12 + pickup_month - 1 AS idx
      FROM in_period GROUP BY pickup_year, pickup_month)
SELECT a.pickup_year, a.pickup_month, a.trips, a.revenue, a.avg_distance,
       CASE WHEN a.card_rows > 0 THEN CAST(a.card_tipped AS DOUBLE) / a.card_rows END AS card_tip_rate,
       a.trips - p.trips AS trips_change
FROM m a LEFT JOIN m p ON p.idx = a.idx - 1
"""
DISTANCE_HISTOGRAM_SQL = CLEAN_TRIPS_CTE + f"""
SELECT pickup_year, pickup_month,
       CASE WHEN {nan_sql('trip_distance')} THEN 'NaN' WHEN trip_distance >= 20 THEN '20+'
            WHEN trip_distance >= 10 THEN '10-20' WHEN trip_distance >= 5 THEN '5-10'
            WHEN trip_distance >= 2 THEN '2-5' WHEN trip_distance >= 1 THEN '1-2' ELSE '0-1' END AS band,
       count(*) AS trips
FROM in_period GROUP BY ALL
"""
TIP_RATE_BY_HOUR_SQL = CLEAN_TRIPS_CTE + f"""
SELECT pickup_hour, count(*) AS trips, avg(tip_amount / fare_amount) AS avg_tip_rate,
       CAST(count(*) FILTER (WHERE tip_amount > 0) AS DOUBLE) / count(*) AS tipped_share
FROM in_period
WHERE payment_type = 1 AND fare_amount > 0 AND NOT {nan_sql('fare_amount')} AND tip_amount IS NOT NULL
GROUP BY pickup_hour
"""
