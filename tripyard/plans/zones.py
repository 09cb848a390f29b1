"""Jobs that look trips up in the zone table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import zones as Z
from tripyard.operators.clean import in_period_trips
from tripyard.plans.sql import nan_sql, CLEAN_TRIPS_CTE
from tripyard.session import use_utc
from tripyard.sources.tables import taxi_zones, trip_records


def _in_period(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return in_period_trips(trip_records(spark, root))


def top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest pickup zones of each month, with borough and zone names."""
    return Z.top_pickup_zones(_in_period(spark, root), taxi_zones(spark, root))


def borough_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per month, pickup borough and hour of day."""
    return Z.borough_hourly_demand(_in_period(spark, root), taxi_zones(spark, root))


def od_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and average duration between boroughs per month."""
    return Z.od_flows(_in_period(spark, root), taxi_zones(spark, root))


def airport_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Per month: airport pickups, their share and their average total and distance."""
    return Z.airport_pickups(_in_period(spark, root), taxi_zones(spark, root))


def unknown_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids used by raw trips that the zone table does not list."""
    return Z.unknown_zone_trips(trip_records(spark, root), taxi_zones(spark, root))


def zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The zone table with tidy names plus placeholders for unlisted ids in use."""
    return Z.zone_dimension(taxi_zones(spark, root), trip_records(spark, root))


def hot_zone_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup date: the busiest pickup zone and its share of the day's trips."""
    return Z.hot_zone_daily_share(_in_period(spark, root))


def zone_pair_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup and dropoff zone pair: trips, average and longest duration."""
    return Z.zone_pair_durations(_in_period(spark, root))


TOP_PICKUP_ZONES_SQL = CLEAN_TRIPS_CTE + """,
c AS (SELECT pickup_year, pickup_month, PULocationID, count(*) AS trips
      FROM in_period GROUP BY pickup_year, pickup_month, PULocationID),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_year, pickup_month
                                   ORDER BY trips DESC, PULocationID ASC NULLS LAST) AS rank FROM c)
SELECT r.pickup_year, r.pickup_month, CAST(r.rank AS INTEGER) AS rank, r.PULocationID,
       z.Borough, z.Zone, r.trips
FROM r LEFT JOIN taxi_zones z ON z.LocationID = r.PULocationID
WHERE r.rank <= 10
"""
BOROUGH_HOURLY_DEMAND_SQL = CLEAN_TRIPS_CTE + """
SELECT t.pickup_year, t.pickup_month, coalesce(z.Borough, 'Unmatched') AS borough, t.pickup_hour,
       count(*) AS trips, sum(t.total_amount) AS revenue
FROM in_period t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY ALL
"""
OD_FLOWS_SQL = CLEAN_TRIPS_CTE + """
SELECT t.pickup_year, t.pickup_month,
       coalesce(a.Borough, 'Unmatched') AS from_borough, coalesce(b.Borough, 'Unmatched') AS to_borough,
       count(*) AS trips, sum(t.total_amount) AS revenue, avg(t.trip_duration_minutes) AS avg_duration
FROM in_period t
LEFT JOIN taxi_zones a ON a.LocationID = t.PULocationID
LEFT JOIN taxi_zones b ON b.LocationID = t.DOLocationID
GROUP BY ALL
"""
AIRPORT_PICKUPS_SQL = CLEAN_TRIPS_CTE + f""",
j AS (SELECT t.*, coalesce(z.service_zone = 'Airports', false) AS air
      FROM in_period t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID)
SELECT pickup_year, pickup_month,
       count(*) FILTER (WHERE air) AS airport_trips, count(*) AS all_trips,
       CAST(count(*) FILTER (WHERE air) AS DOUBLE) / count(*) AS share,
       avg(total_amount) FILTER (WHERE air) AS avg_total,
       avg(trip_distance) FILTER (WHERE air AND NOT {nan_sql('trip_distance')}) AS avg_distance
FROM j GROUP BY pickup_year, pickup_month
"""
UNKNOWN_ZONE_TRIPS_SQL = """
WITH u AS (
  SELECT PULocationID AS location_id, 1 AS p, 0 AS d FROM trip_records
  UNION ALL SELECT DOLocationID, 0, 1 FROM trip_records
)
SELECT location_id, CAST(sum(p) AS BIGINT) AS as_pickup, CAST(sum(d) AS BIGINT) AS as_dropoff
FROM u WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY location_id
"""
HOT_ZONE_DAILY_SHARE_SQL = CLEAN_TRIPS_CTE + """,
c AS (SELECT pickup_date, PULocationID, count(*) AS trips FROM in_period GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, PULocationID ASC NULLS LAST) AS rn,
             sum(trips) OVER (PARTITION BY pickup_date) AS day_trips FROM c)
SELECT pickup_date, PULocationID AS top_zone, trips AS top_trips, CAST(day_trips AS BIGINT) AS day_trips,
       trips / day_trips AS share
FROM r WHERE rn = 1
"""
ZONE_PAIR_DURATIONS_SQL = CLEAN_TRIPS_CTE + """
SELECT PULocationID, DOLocationID, count(*) AS trips,
       avg(trip_duration_minutes) AS avg_duration, max(trip_duration_minutes) AS max_duration
FROM in_period GROUP BY PULocationID, DOLocationID
"""

# RE2 class of Unicode white space: ASCII blanks, vertical tab, NEL and separators.
_WS = r"[\s\x0B\x{85}\pZ]"


def _tidy_sql(c: str) -> str:
    stripped = f"regexp_replace(nfc_normalize({c}), '^{_WS}+|{_WS}+$', '', 'g')"
    return f"regexp_replace({stripped}, '{_WS}+', ' ', 'g')"


ZONE_DIMENSION_SQL = f"""
WITH listed AS (
  SELECT LocationID AS location_id, {_tidy_sql('Borough')} AS borough, {_tidy_sql('Zone')} AS zone_name,
         service_zone, true AS is_listed
  FROM taxi_zones
),
used AS (
  SELECT DISTINCT id FROM (SELECT PULocationID AS id FROM trip_records UNION ALL SELECT DOLocationID FROM trip_records)
  WHERE id IS NOT NULL AND id NOT IN (SELECT LocationID FROM taxi_zones)
),
dim AS (
  SELECT * FROM listed
  UNION ALL
  SELECT id, 'Unmatched', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), false FROM used
)
SELECT *, zone_name IS NOT NULL AND count(*) OVER (PARTITION BY lower(zone_name)) > 1 AS name_clash FROM dim
"""
