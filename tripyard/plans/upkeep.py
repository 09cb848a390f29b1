"""Jobs that keep Silver in order: packed files, and rejected rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.clean import in_period_trips
from tripyard.operators.compaction import TARGET_BYTES, compact_silver
from tripyard.operators.landing import periods_of
from tripyard.operators.quarantine import quarantine, quarantined, read_quarantine
from tripyard.plans.sql import CLEAN_TRIPS_CTE
from tripyard.schema import SILVER_COLUMNS
from tripyard.session import new_run_dir, use_utc
from tripyard.sources.lake import Lake
from tripyard.sources.tables import trip_records

#: Files in which each Silver month is stored at first, for each task that reads the deliveries.
FILES_PER_MONTH = 4


def silver_compact(spark: SparkSession, root: str) -> DataFrame:
    """Store all Silver months in several small files each, then pack them into files of 128 MiB."""
    use_utc(spark)
    lake = Lake(spark, f"{new_run_dir(spark, 'compact')}/lake")
    deliveries = trip_records(spark, root)
    files = FILES_PER_MONTH * max(1, deliveries.rdd.getNumPartitions())
    lake.write_silver(in_period_trips(deliveries).select(*SILVER_COLUMNS).repartition(files))
    return compact_silver(lake, periods_of(deliveries), TARGET_BYTES)


def quarantine_trips(spark: SparkSession, root: str) -> DataFrame:
    """Set aside all delivered rows that Silver does not take; returns them with the tests they failed."""
    use_utc(spark)
    lake = Lake(spark, f"{new_run_dir(spark, 'quarantine')}/lake")
    deliveries = trip_records(spark, root)
    quarantine(deliveries, lake)
    return read_quarantine(lake, quarantined(deliveries).schema)


QUARANTINE_TRIPS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN coalesce(TRY_CAST(trunc(passenger_count) AS INTEGER) > 0, false) THEN NULL ELSE 'passenger_count' END,
    CASE WHEN coalesce(trip_distance > 0, false) THEN NULL ELSE 'trip_distance' END,
    CASE WHEN coalesce(total_amount > 0, false) THEN NULL ELSE 'total_amount' END,
    CASE WHEN coalesce(year(tpep_pickup_datetime) = src_year AND month(tpep_pickup_datetime) = src_month, false)
         THEN NULL ELSE 'pickup_month' END], lambda r: r IS NOT NULL) AS reasons
  FROM trip_records
) WHERE len(reasons) > 0
"""
#: File counts and sizes are those of the job; months of under 128 MiB end in one file.
SILVER_COMPACT_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_year, pickup_month, count(*) AS silver_rows, sum(total_amount) AS revenue
FROM in_period GROUP BY pickup_year, pickup_month
"""
