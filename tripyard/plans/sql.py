"""SQL statements of the cleaning rules, shared by the statements of the jobs.

They restate the Spark semantics in DuckDB: casts truncate toward zero and
turn unrepresentable values into NULL, weekdays run from 1 = Sunday, and a
duration counts whole-second boundaries between the two ends.
"""

# Cleaned trips (CTE ``clean``) and in-period trips (CTE ``in_period``),
# both carrying the delivery period and the raw payment type.
CLEAN_TRIPS_CTE = """
WITH typed AS (
  SELECT src_year, src_month, payment_type,
         TRY_CAST(VendorID AS INTEGER) AS VendorID,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         trip_distance,
         TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
         TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
         fare_amount, tip_amount, total_amount
  FROM trip_records
),
clean AS (
  SELECT *,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2)
           AS trip_duration_minutes
  FROM typed
  WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0
),
in_period AS (
  SELECT * FROM clean WHERE pickup_year = src_year AND pickup_month = src_month
)
"""

SILVER_SELECT = """
  VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  PULocationID, DOLocationID, fare_amount, tip_amount, total_amount, pickup_date,
  pickup_year, pickup_month, pickup_dayofweek, pickup_hour, trip_duration_minutes
"""

DAILY_SQL_BODY = """
  SELECT pickup_year, pickup_month, pickup_dayofweek,
         count(*) AS total_trips,
         sum(total_amount) AS total_revenue,
         avg(trip_duration_minutes) AS avg_trip_duration_min,
         avg(tip_amount) AS avg_tip_amount,
         avg(passenger_count) AS avg_passengers
  FROM in_period
  GROUP BY pickup_year, pickup_month, pickup_dayofweek
"""

HOURLY_SQL_BODY = """
  SELECT pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
         count(*) AS total_trips,
         sum(total_amount) AS total_revenue,
         avg(trip_duration_minutes) AS avg_trip_duration_min
  FROM in_period
  GROUP BY pickup_year, pickup_month, pickup_dayofweek, pickup_hour
"""


def nan_sql(c: str) -> str:
    """A NaN test DuckDB cannot fold away.

    DuckDB 2.0 may decide from Parquet min/max statistics (which never record
    NaN) that ``isnan(c)`` is false for a whole column; comparing the value's
    text form keeps the test per row. NULL gives false.
    """
    return f"coalesce(CAST({c} AS VARCHAR) IN ('nan', '-nan'), false)"
