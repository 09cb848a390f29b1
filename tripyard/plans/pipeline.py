"""Jobs that run the monthly pipeline on the given tables and return what they stored.

Each job lands, cleans, aggregates or loads into a fresh lake (and, where
needed, warehouse and catalog database) below the session's shared work
folder, then reads back what it stored. ``trip_records`` plays the part
of the monthly deliveries; ``lake_objects`` describes what an existing lake
already holds; ``dw_*`` are the warehouse tables as they stand before a load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.catalog import create_layer_tables, registration_report
from tripyard.operators.catalog_views import DEFAULT_BUCKET, sync_partitions
from tripyard.operators.landing import land_deliveries, period_filter
from tripyard.operators.warehouse import Warehouse, layout_report
from tripyard.plans import stages
from tripyard.plans.lake import BRONZE_LANDING_STATE_SQL, SYNC_PARTITIONS_CTE
from tripyard.plans.sql import CLEAN_TRIPS_CTE, DAILY_SQL_BODY, HOURLY_SQL_BODY, SILVER_SELECT, nan_sql
from tripyard.schema import DAILY_KEYS, Period
from tripyard.session import new_run_dir, use_utc
from tripyard.sources.lake import Lake
from tripyard.sources.tables import dw_daily_summary, dw_hourly_demand, lake_objects, trip_records

MONTH = Period(2025, 1)
WAREHOUSE_MONTH = Period(2024, 8)
CATALOG_DATABASE = "trip_lake"


def _fresh(spark: SparkSession, label: str) -> tuple[str, Lake]:
    use_utc(spark)
    run = new_run_dir(spark, label)
    return run, Lake(spark, f"{run}/lake")


def _delivery(spark: SparkSession, root: str, period: Period) -> DataFrame:
    return trip_records(spark, root).where(period_filter([period]))


def bronze_land(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivery into Bronze, skipping months the lake already holds completely."""
    _, lake = _fresh(spark, "bronze-land")
    return land_deliveries(spark, trip_records(spark, root), lake, listing=lake_objects(spark, root))


def bronze_scan_month(spark: SparkSession, root: str, period: Period = MONTH) -> DataFrame:
    """Land one delivery and read it back by path, with its own columns only."""
    _, lake = _fresh(spark, "bronze-scan")
    land_deliveries(spark, trip_records(spark, root), lake, [period])
    return lake.read_delivery(period)


def _silver(spark: SparkSession, root: str, label: str, period: Period) -> Lake:
    _, lake = _fresh(spark, label)
    stages.run_silver_stage(spark, _delivery(spark, root, period), period, lake)
    return lake


def silver_stage(spark: SparkSession, root: str, period: Period = MONTH) -> DataFrame:
    """Clean one delivery and store its in-period rows as its Silver month; returns the month."""
    return _silver(spark, root, "silver-stage", period).read_silver_month(period)


def check_stored_month(spark: SparkSession, root: str, period: Period = MONTH) -> DataFrame:
    """Quality report of a Silver month as stored, strays left out."""
    lake = _silver(spark, root, "check-stored", period)
    return stages.check_stored(lake, period)


def gold_stage(spark: SparkSession, root: str, period: Period = MONTH) -> DataFrame:
    """Build and store both marts of one month from its Silver month; returns the daily rows."""
    lake = _silver(spark, root, "gold-stage", period)
    stages.run_gold_stage(spark, lake, period)
    return lake.read_gold_month("daily_summary", period).orderBy(*DAILY_KEYS)


def _seeded_warehouse(spark: SparkSession, root: str, run: str, marts=("daily_summary", "hourly_demand")) -> Warehouse:
    wh = Warehouse(spark, f"{run}/warehouse", f"trip_warehouse_{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    sources = {"daily_summary": dw_daily_summary, "hourly_demand": dw_hourly_demand}
    for m in marts:
        wh.import_rows(m, sources[m](spark, root))
    return wh


def run_month(spark: SparkSession, root: str, period: Period = MONTH) -> DataFrame:
    """Run one month end to end and report what happened, as one summary row."""
    run, lake = _fresh(spark, "run-month")
    wh = _seeded_warehouse(spark, root, run)
    summary = stages.run_one_month(
        spark,
        trip_records(spark, root),
        period,
        lake,
        warehouse=wh,
        catalog_database=f"trip_lake_{uuid.uuid4().hex[:8]}",
        listing=lake_objects(spark, root),
    )
    schema = (
        "src_year int, src_month int, landing string, bronze_rows bigint, clean_rows bigint, "
        "stray_rows bigint, silver_rows bigint, daily_rows bigint, hourly_rows bigint, "
        "bronze_status string, silver_status string, stored_status string"
    )
    return spark.createDataFrame([tuple(summary[c] for c in stages.SUMMARY_COLUMNS)], schema)


def backfill_months(spark: SparkSession, root: str) -> DataFrame:
    """Run every delivered month into an empty lake and warehouse; report the Silver partitions and mart rows."""
    run, lake = _fresh(spark, "backfill")
    name = uuid.uuid4().hex[:8]
    warehouse = Warehouse(spark, f"{run}/warehouse", f"trip_warehouse_{name}")
    stages.backfill(spark, trip_records(spark, root), lake, catalog_database=f"trip_lake_{name}", warehouse=warehouse)
    return stages.partition_summary(lake)


def catch_up_months(
    spark: SparkSession, root: str, first: Period = Period(2024, 5), last: Period = Period(2025, 7)
) -> DataFrame:
    """Run all months of a range, delivered or not; report each outcome and what lake and warehouse hold then."""
    run, lake = _fresh(spark, "catch-up")
    wh = _seeded_warehouse(spark, root, run)
    outcomes = stages.catch_up(spark, trip_records(spark, root), first, last, lake, wh)
    keys = {"pickup_year": "src_year", "pickup_month": "src_month"}
    for mart, name in (("daily_summary", "daily_rows"), ("hourly_demand", "hourly_rows")):
        held = wh.read(mart).groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).withColumnsRenamed(keys)
        outcomes = outcomes.join(held, list(keys.values()), "left")
    return outcomes.fillna(0, ["daily_rows", "hourly_rows"])


def _warehouse_for_month(spark: SparkSession, root: str, label: str, marts, period: Period):
    run, lake = _fresh(spark, label)
    stages.run_silver_stage(spark, _delivery(spark, root, period), period, lake)
    stages.run_gold_stage(spark, lake, period)
    return lake, _seeded_warehouse(spark, root, run, marts)


def warehouse_replace_daily(spark: SparkSession, root: str, period: Period = WAREHOUSE_MONTH) -> DataFrame:
    """Replace one month of the warehouse daily table with fresh mart rows; returns the table."""
    lake, wh = _warehouse_for_month(spark, root, "wh-daily", ("daily_summary",), period)
    wh.replace_month("daily_summary", period, lake)
    return wh.read("daily_summary")


def warehouse_replace_hourly(spark: SparkSession, root: str, period: Period = WAREHOUSE_MONTH) -> DataFrame:
    """Replace one month of the warehouse hourly table with fresh mart rows; returns the table."""
    lake, wh = _warehouse_for_month(spark, root, "wh-hourly", ("hourly_demand",), period)
    wh.replace_month("hourly_demand", period, lake)
    return wh.read("hourly_demand")


def warehouse_load_all(spark: SparkSession, root: str, period: Period = WAREHOUSE_MONTH) -> DataFrame:
    """Load one month into both warehouse tables, daily first; report the row movements."""
    lake, wh = _warehouse_for_month(spark, root, "wh-all", ("daily_summary", "hourly_demand"), period)
    return wh.load_all(period, lake)


def warehouse_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse tables by month, sorted by the mart keys; report how each month is stored."""
    run, _ = _fresh(spark, "wh-layout")
    wh = _seeded_warehouse(spark, root, run)
    return layout_report(spark, wh)


def catalog_register_layers(
    spark: SparkSession, root: str, database: str = CATALOG_DATABASE, bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Register the four layer tables of the listed lake in one catalog database.

    The tables are created over the bucket's layer folders; the partition
    counts are those the storage listing holds. Partitions themselves are
    added from storage by :func:`tripyard.operators.catalog.register_layers`
    once the bucket is reachable from the session.
    """
    tables = create_layer_tables(spark, database, bucket)
    found = sync_partitions(lake_objects(spark, root), bucket)
    counts = {r.table_name: r["n"] for r in found.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return registration_report(spark, database, tables, counts)


# ---------------------------------------------------------------------------
# SQL statements (DuckDB).

_PERIOD = "src_year = 2025 AND src_month = 1"
_WH_PERIOD = "src_year = 2024 AND src_month = 8"

BRONZE_LAND_SQL = f"""
WITH ls AS ({BRONZE_LANDING_STATE_SQL}),
n AS (SELECT src_year, src_month, count(*) AS n FROM trip_records GROUP BY ALL)
SELECT ls.src_year, ls.src_month,
       CASE WHEN ls.state = 'complete' THEN 'skipped' ELSE 'landed' END AS action,
       CASE WHEN ls.state = 'complete' THEN 0 ELSE n.n END AS rows_landed
FROM ls JOIN n USING (src_year, src_month)
"""
BRONZE_SCAN_MONTH_SQL = f"SELECT * EXCLUDE (src_year, src_month) FROM trip_records WHERE {_PERIOD}"
SILVER_STAGE_SQL = CLEAN_TRIPS_CTE + f"SELECT {SILVER_SELECT} FROM in_period WHERE {_PERIOD}"
CHECK_STORED_MONTH_SQL = CLEAN_TRIPS_CTE + f"""
SELECT 'Silver' AS layer, count(*) AS total_rows,
       MAP {{'pickup_date': count(*) FILTER (WHERE pickup_date IS NULL),
            'pickup_year': count(*) FILTER (WHERE pickup_year IS NULL),
            'pickup_month': count(*) FILTER (WHERE pickup_month IS NULL),
            'passenger_count': count(*) FILTER (WHERE passenger_count IS NULL),
            'trip_distance': count(*) FILTER (WHERE trip_distance IS NULL OR {nan_sql('trip_distance')}),
            'total_amount': count(*) FILTER (WHERE total_amount IS NULL OR {nan_sql('total_amount')}),
            'trip_duration_minutes': count(*) FILTER (WHERE trip_duration_minutes IS NULL)}} AS null_counts,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE trip_duration_minutes < 0) AS negative_duration,
       count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
       CASE WHEN count(*) FILTER (WHERE pickup_date IS NULL OR pickup_year IS NULL OR pickup_month IS NULL
                 OR passenger_count IS NULL OR trip_distance IS NULL OR {nan_sql('trip_distance')}
                 OR total_amount IS NULL OR {nan_sql('total_amount')} OR trip_duration_minutes IS NULL) = 0
            THEN 'PASSED' ELSE 'WARNINGS' END AS status
FROM in_period WHERE {_PERIOD}
"""
GOLD_STAGE_SQL = CLEAN_TRIPS_CTE + f", month_rows AS (SELECT * FROM in_period WHERE {_PERIOD})" + DAILY_SQL_BODY.replace(
    "FROM in_period", "FROM month_rows"
)
_WH_DAILY = CLEAN_TRIPS_CTE + f", month_rows AS (SELECT * FROM in_period WHERE {_WH_PERIOD}), mart AS (" + DAILY_SQL_BODY.replace(
    "FROM in_period", "FROM month_rows"
) + ")"
_WH_HOURLY = CLEAN_TRIPS_CTE + f", month_rows AS (SELECT * FROM in_period WHERE {_WH_PERIOD}), mart AS (" + HOURLY_SQL_BODY.replace(
    "FROM in_period", "FROM month_rows"
) + ")"


def _replace_sql(prefix: str, table: str, values: str) -> str:
    return prefix + f"""
SELECT * FROM {table}
WHERE NOT coalesce(pickup_year = 2024 AND pickup_month = 8, false)
  AND NOT (pickup_year IS NULL AND pickup_month IS NULL)
UNION ALL
SELECT 2024, 8, {values} FROM {table} WHERE pickup_year IS NULL AND pickup_month IS NULL
UNION ALL
SELECT * FROM mart
"""


WAREHOUSE_REPLACE_DAILY_SQL = _replace_sql(
    _WH_DAILY, "dw_daily_summary",
    "pickup_dayofweek, total_trips, total_revenue, avg_trip_duration_min, avg_tip_amount, avg_passengers",
)
WAREHOUSE_REPLACE_HOURLY_SQL = _replace_sql(
    _WH_HOURLY, "dw_hourly_demand",
    "pickup_dayofweek, pickup_hour, total_trips, total_revenue, avg_trip_duration_min",
)


def _load_stats_sql(mart: str, table: str, mart_sql: str) -> str:
    return f"""
SELECT '{mart}' AS mart, count(*) AS rows_before,
       count(*) FILTER (WHERE pickup_year = 2024 AND pickup_month = 8) AS rows_removed,
       (SELECT count(*) FROM ({mart_sql})) AS rows_loaded,
       count(*) FILTER (WHERE pickup_year IS NULL AND pickup_month IS NULL) AS rows_stamped,
       count(*) - count(*) FILTER (WHERE pickup_year = 2024 AND pickup_month = 8)
         + (SELECT count(*) FROM ({mart_sql})) AS rows_after
FROM {table}
"""


WAREHOUSE_LOAD_ALL_SQL = (
    _load_stats_sql("daily_summary", "dw_daily_summary", _WH_DAILY + " SELECT * FROM mart")
    + " UNION ALL "
    + _load_stats_sql("hourly_demand", "dw_hourly_demand", _WH_HOURLY + " SELECT * FROM mart")
)
RUN_MONTH_SQL = f"""
WITH ls AS ({BRONZE_LANDING_STATE_SQL}),
rep AS ({CLEAN_TRIPS_CTE}
  SELECT
    (SELECT count(*) FROM trip_records WHERE {_PERIOD}) AS bronze_rows,
    (SELECT count(*) FROM clean WHERE {_PERIOD}) AS clean_rows,
    (SELECT count(*) FROM in_period WHERE {_PERIOD}) AS silver_rows,
    (SELECT count(DISTINCT pickup_dayofweek) FROM in_period WHERE {_PERIOD}) AS daily_rows,
    (SELECT count(DISTINCT (pickup_dayofweek, pickup_hour)) FROM in_period WHERE {_PERIOD}) AS hourly_rows,
    (SELECT CASE WHEN count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                 OR passenger_count IS NULL OR {nan_sql('passenger_count')} OR trip_distance IS NULL
                 OR {nan_sql('trip_distance')} OR fare_amount IS NULL OR {nan_sql('fare_amount')}
                 OR total_amount IS NULL OR {nan_sql('total_amount')}) = 0
            THEN 'PASSED' ELSE 'WARNINGS' END FROM trip_records WHERE {_PERIOD}) AS bronze_status,
    (SELECT CASE WHEN count(*) FILTER (WHERE pickup_date IS NULL OR pickup_year IS NULL OR pickup_month IS NULL
                 OR passenger_count IS NULL OR {nan_sql('trip_distance')} OR {nan_sql('total_amount')}
                 OR trip_duration_minutes IS NULL) = 0
            THEN 'PASSED' ELSE 'WARNINGS' END FROM clean WHERE {_PERIOD}) AS silver_status,
    (SELECT CASE WHEN count(*) FILTER (WHERE pickup_date IS NULL OR pickup_year IS NULL OR pickup_month IS NULL
                 OR passenger_count IS NULL OR {nan_sql('trip_distance')} OR {nan_sql('total_amount')}
                 OR trip_duration_minutes IS NULL) = 0
            THEN 'PASSED' ELSE 'WARNINGS' END FROM in_period WHERE {_PERIOD}) AS stored_status
)
SELECT 2025 AS src_year, 1 AS src_month,
       (SELECT CASE WHEN state = 'complete' THEN 'skipped' ELSE 'landed' END FROM ls
        WHERE src_year = 2025 AND src_month = 1) AS landing,
       bronze_rows, clean_rows, clean_rows - silver_rows AS stray_rows, silver_rows,
       daily_rows, hourly_rows, bronze_status, silver_status, stored_status
FROM rep
"""
BACKFILL_MONTHS_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_year, pickup_month, count(*) AS silver_rows,
       count(DISTINCT pickup_dayofweek) AS daily_rows,
       count(DISTINCT (pickup_dayofweek, pickup_hour)) AS hourly_rows
FROM in_period GROUP BY pickup_year, pickup_month
"""
CATCH_UP_MONTHS_SQL = CLEAN_TRIPS_CTE + """,
months AS (
  SELECT CAST(year(d) AS INTEGER) AS y, CAST(month(d) AS INTEGER) AS m
  FROM (SELECT unnest(generate_series(DATE '2024-05-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS d)
),
n AS (SELECT y, m, (SELECT count(*) FROM trip_records WHERE src_year = y AND src_month = m) AS delivered,
             (SELECT count(*) FROM in_period WHERE src_year = y AND src_month = m) AS ours FROM months),
first AS (SELECT min(y * 100 + m) AS p FROM n WHERE ours > 0)
SELECT y, m, CASE WHEN delivered = 0 THEN 'not_delivered' WHEN ours = 0 THEN 'no_trips' ELSE 'loaded' END AS outcome, ours,
       CASE WHEN ours = 0 THEN (SELECT count(*) FROM dw_daily_summary WHERE pickup_year = y AND pickup_month = m)
            ELSE (SELECT count(DISTINCT pickup_dayofweek) FROM in_period WHERE src_year = y AND src_month = m)
               + CASE WHEN y * 100 + m = p THEN (SELECT count(*) FROM dw_daily_summary WHERE pickup_year IS NULL AND pickup_month IS NULL)
                      ELSE 0 END END AS daily_rows,
       CASE WHEN ours = 0 THEN (SELECT count(*) FROM dw_hourly_demand WHERE pickup_year = y AND pickup_month = m)
            ELSE (SELECT count(DISTINCT (pickup_dayofweek, pickup_hour)) FROM in_period WHERE src_year = y AND src_month = m)
               + CASE WHEN y * 100 + m = p THEN (SELECT count(*) FROM dw_hourly_demand WHERE pickup_year IS NULL AND pickup_month IS NULL)
                      ELSE 0 END END AS hourly_rows
FROM n, first
"""
CATALOG_REGISTER_LAYERS_SQL = SYNC_PARTITIONS_CTE + """,
layers AS (SELECT * FROM (VALUES
  ('bronze_trips', 'bronze/trips/', ['year', 'month']),
  ('silver_trips', 'silver/trips/', ['pickup_year', 'pickup_month']),
  ('gold_daily_summary', 'gold/trips/daily_summary/', ['pickup_year', 'pickup_month']),
  ('gold_hourly_demand', 'gold/trips/hourly_demand/', ['pickup_year', 'pickup_month'])
) v(table_name, prefix, partition_columns))
SELECT 'trip_lake' AS database_name, l.table_name, 's3://lake-bucket-a1/' || l.prefix AS location,
       l.partition_columns, (SELECT count(*) FROM sync s WHERE s.table_name = l.table_name) AS partitions
FROM layers l
"""
WAREHOUSE_LAYOUT_SQL = """
SELECT 'daily_summary' AS mart, pickup_year, pickup_month, 1 AS files, count(*) AS rows, true AS sorted
FROM dw_daily_summary GROUP BY pickup_year, pickup_month
UNION ALL
SELECT 'hourly_demand', pickup_year, pickup_month, 1, count(*), true
FROM dw_hourly_demand GROUP BY pickup_year, pickup_month
"""
