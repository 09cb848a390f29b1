"""Jobs that run the streaming ingest over landed deliveries and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.landing import land_deliveries
from tripyard.plans.sql import CLEAN_TRIPS_CTE, SILVER_SELECT
from tripyard.schema import SILVER_COLUMNS
from tripyard.session import new_run_dir, use_utc
from tripyard.sources.lake import Lake
from tripyard.sources.tables import trip_records
from tripyard.streaming.ingest import read_hourly_counts, start_hourly_counts, start_silver_ingest

# Deliveries per micro-batch: bounds each batch on a large backlog.
MONTHS_PER_TRIGGER = 12


def _landed(spark: SparkSession, root: str, label: str) -> tuple[str, Lake]:
    use_utc(spark)
    run = new_run_dir(spark, label)
    lake = Lake(spark, f"{run}/lake")
    land_deliveries(spark, trip_records(spark, root), lake)
    return run, lake


def streaming_silver_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed delivery into Silver; returns Silver once all has arrived."""
    run, lake = _landed(spark, root, "stream-silver")
    q = start_silver_ingest(lake, f"{run}/checkpoints/silver", MONTHS_PER_TRIGGER)
    q.awaitTermination()
    return lake.read_silver().select(*SILVER_COLUMNS)


def streaming_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed delivery into live hourly counts; returns them once all has arrived."""
    run, lake = _landed(spark, root, "stream-hourly")
    out = f"{run}/hourly_counts"
    q = start_hourly_counts(lake, out, f"{run}/checkpoints/hourly", MONTHS_PER_TRIGGER)
    q.awaitTermination()
    return read_hourly_counts(spark, out)


STREAMING_SILVER_INGEST_SQL = CLEAN_TRIPS_CTE + f"SELECT {SILVER_SELECT} FROM in_period"
STREAMING_HOURLY_COUNTS_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_date, pickup_hour, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM clean WHERE tpep_pickup_datetime IS NOT NULL GROUP BY pickup_date, pickup_hour
"""
