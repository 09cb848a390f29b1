"""Jobs on what trips bring in and how many to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import fares, fleet, forecast, revenue
from tripyard.plans.sql import CLEAN_TRIPS_CTE
from tripyard.schema import Period
from tripyard.session import new_run_dir, use_utc
from tripyard.sources.tables import trip_records

FORECAST_MONTH = Period(2025, 6)


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue of each pickup month after voids have cancelled the trips they reverse."""
    return revenue.net_revenue(trip_records(spark, root))


def demand_forecast(spark: SparkSession, root: str, period: Period = FORECAST_MONTH) -> DataFrame:
    """Expected and actual trips of every hour of a month, learnt from the months before it."""
    use_utc(spark)
    return forecast.demand_forecast(trip_records(spark, root), period)


def fleet_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Largest and average number of taxis occupied at the same time, for every hour of the delivered months."""
    use_utc(spark)
    return fleet.fleet_in_use(trip_records(spark, root))


def fare_estimate(spark: SparkSession, root: str, period: Period = FORECAST_MONTH) -> DataFrame:
    """Each trip of a month with the fare that trips of earlier months would lead one to expect."""
    use_utc(spark)
    deliveries = trip_records(spark, root)
    model = f"{new_run_dir(spark, 'fares')}/model"
    fares.learn_fares(deliveries.where(forecast.before(period))).write.parquet(model)
    own = deliveries.where((F.col("src_year") == period.year) & (F.col("src_month") == period.month))
    return fares.expected_fares(own, spark.read.parquet(model))


_NUMBERED = "row_number() OVER (PARTITION BY src_year, src_month, VendorID, pickup, dropoff, PULocationID, DOLocationID, amount)"
NET_REVENUE_SQL = CLEAN_TRIPS_CTE + f""",
trips AS (
  SELECT *, {_NUMBERED} AS k FROM (
    SELECT src_year, src_month, VendorID, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           PULocationID, DOLocationID, total_amount AS amount FROM in_period)
),
voids AS (
  SELECT *, {_NUMBERED} AS k FROM (
    SELECT src_year, src_month, VendorID, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           PULocationID, DOLocationID, -total_amount AS amount FROM trip_records WHERE total_amount < 0)
)
SELECT t.src_year, t.src_month, count(*) AS gross_trips, sum(t.amount) AS gross_revenue,
       count(v.k) AS cancelled_trips, coalesce(sum(v.amount), 0.0) AS cancelled_revenue,
       count(*) - count(v.k) AS net_trips, sum(t.amount) - coalesce(sum(v.amount), 0.0) AS net_revenue
FROM trips t LEFT JOIN voids v USING (src_year, src_month, VendorID, pickup, dropoff, PULocationID, DOLocationID, amount, k)
GROUP BY t.src_year, t.src_month
"""
#: The plain forecast: the mean of the same weekday and hour over all dates of the earlier months.
PLAIN_FORECAST_SQL = CLEAN_TRIPS_CTE + """,
months AS (SELECT DISTINCT make_date(src_year, src_month, 1) AS first FROM trip_records),
hours AS (
  SELECT CAST(d AS DATE) AS day, h AS hour
  FROM (SELECT unnest(generate_series(first, first + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM months),
       range(24) r(h)
),
counts AS (SELECT pickup_date AS day, pickup_hour AS hour, count(*) AS n FROM in_period GROUP BY ALL),
grid AS (SELECT day, hour, coalesce(n, 0) AS n FROM hours LEFT JOIN counts USING (day, hour)),
plain AS (SELECT dayofweek(day) AS w, hour, avg(n) AS mean FROM grid WHERE day < DATE '2025-06-01' GROUP BY ALL)
SELECT day, g.hour, mean, n FROM grid g JOIN plain p ON p.w = dayofweek(day) AND p.hour = g.hour WHERE day >= DATE '2025-06-01'
"""
#: Every start of an hour is an instant of its own, so that no stretch between two instants spans two hours.
FLEET_IN_USE_SQL = CLEAN_TRIPS_CTE + """,
hours AS (
  SELECT unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS t
  FROM (SELECT DISTINCT date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS m FROM in_period)
),
under_way AS (SELECT * FROM in_period WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
instants AS (
  SELECT t, sum(change) AS change FROM (
    SELECT tpep_pickup_datetime AS t, 1 AS change FROM under_way UNION ALL
    SELECT tpep_dropoff_datetime, -1 FROM under_way UNION ALL SELECT t, 0 FROM hours UNION ALL
    SELECT max(t) + INTERVAL 1 HOUR, 0 FROM hours)
  GROUP BY t
),
levels AS (
  SELECT t, sum(change) OVER (ORDER BY t) AS level, epoch_us(lead(t) OVER (ORDER BY t)) - epoch_us(t) AS micros FROM instants
)
SELECT CAST(h.t AS DATE) AS date, CAST(hour(h.t) AS INTEGER) AS hour, CAST(max(level) AS BIGINT) AS peak_trips,
       CAST(sum(level * micros) AS DOUBLE) / 3600000000 AS avg_trips
FROM levels l JOIN hours h ON date_trunc('hour', l.t) = h.t
GROUP BY h.t
"""
