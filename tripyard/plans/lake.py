"""Jobs over the lake's storage listing, catalog entries and file schemas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import catalog_views as C
from tripyard.operators import storage as S
from tripyard.operators.crawl import KEPT, PartitionCatalog
from tripyard.session import new_run_dir
from tripyard.sources.tables import (
    catalog_partitions,
    dw_daily_summary,
    dw_hourly_demand,
    file_columns,
    lake_objects,
    trip_records,
    warehouse_objects,
)

logger = logging.getLogger(__name__)


def _periods(spark: SparkSession, root: str) -> DataFrame:
    return trip_records(spark, root).select("src_year", "src_month").distinct()


def bronze_landing_state(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery period: whether its Bronze folder is complete, half landed or absent."""
    return S.bronze_landing_state(lake_objects(spark, root), _periods(spark, root))


def small_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Per Silver partition: files, bytes and small files, to find compaction candidates."""
    return S.small_files_report(lake_objects(spark, root))


def orphan_temporary_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects left behind by failed or interrupted writes."""
    return S.orphan_temporary_objects(lake_objects(spark, root))


def lake_layer_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Objects, data objects and bytes per layer and table."""
    return S.lake_layer_sizes(lake_objects(spark, root))


def gold_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per month with Silver data: whether each Gold mart still holds it."""
    return S.gold_history_gaps(lake_objects(spark, root))


def stray_partition_report(spark: SparkSession, root: str) -> DataFrame:
    """Silver partitions outside the delivery periods, with their files and bytes."""
    return S.stray_partition_report(lake_objects(spark, root), _periods(spark, root))


def catalog_sync_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of the four lake tables that holds data, from the listing."""
    return C.sync_partitions(lake_objects(spark, root))


def catalog_deprecate(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries whose data vanished from storage, to be marked deprecated."""
    return C.stale_entries(catalog_partitions(spark, root), lake_objects(spark, root))


def catalog_unregistered(spark: SparkSession, root: str) -> DataFrame:
    """Partitions with data that the catalog does not list yet."""
    found = C.sync_partitions(lake_objects(spark, root))
    return C.unregistered_partitions(found, catalog_partitions(spark, root))


def catalog_merge_columns(spark: SparkSession, root: str) -> DataFrame:
    """The merged schema of all delivered Bronze files, with type conflicts flagged."""
    return C.merge_columns(file_columns(spark, root))


def catalog_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Start from the given catalog, bring it in line with storage and return its entries."""
    run = new_run_dir(spark, "catalog-crawl")
    catalog = PartitionCatalog(spark, f"trip_lake_{run[-12:]}", run)
    catalog.store(catalog_partitions(spark, root).withColumn("status", F.lit(KEPT)))
    catalog.crawl(lake_objects(spark, root), file_columns(spark, root))
    return catalog.entries()


def warehouse_storage_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows and stored files of each warehouse month, and whether they go together; misplaced files are logged."""
    objects = warehouse_objects(spark, root)
    for r in S.outside_layout(objects).groupBy("mart").agg(F.count("*").alias("n"), F.min("object_key").alias("first")).collect():
        logger.warning("%s: %d files outside the folders of months, such as %s", r["mart"], r["n"], r["first"])
    tables = {"daily_summary": dw_daily_summary(spark, root), "hourly_demand": dw_hourly_demand(spark, root)}
    return S.warehouse_storage(objects, tables)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered columns whose spelling or type changed since their first delivery, or that are new."""
    return C.schema_drift(file_columns(spark, root))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB).

DATA_OBJECTS_CTE = r"""
WITH data_objects AS (
  SELECT * FROM lake_objects
  WHERE NOT ends_with(object_key, '/') AND NOT ends_with(object_key, '_$folder$')
    AND NOT regexp_matches(object_key, '(^|/)_temporary[^/]*(/|$)')
    AND NOT regexp_matches(object_key, '(^|/)[_.][^/]*$')
)
"""

_SILVER_PART = r"'^silver/trips/pickup_year=([^/]*)/pickup_month=([^/]*)/'"


def _months_sql(root: str) -> str:
    pat = f"'^{root}pickup_year=([^/]*)/pickup_month=([^/]*)/'"
    return (
        f"SELECT DISTINCT TRY_CAST(regexp_extract(object_key, {pat}, 1) AS INTEGER) AS pickup_year, "
        f"TRY_CAST(regexp_extract(object_key, {pat}, 2) AS INTEGER) AS pickup_month "
        f"FROM data_objects WHERE regexp_matches(object_key, {pat})"
    )


SMALL_FILES_REPORT_SQL = DATA_OBJECTS_CTE + f"""
SELECT TRY_CAST(regexp_extract(object_key, {_SILVER_PART}, 1) AS INTEGER) AS pickup_year,
       TRY_CAST(regexp_extract(object_key, {_SILVER_PART}, 2) AS INTEGER) AS pickup_month,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size_bytes < 1048576) AS small_files,
       CAST(sum(size_bytes) AS DOUBLE) / count(*) AS avg_file_bytes,
       max(last_modified) AS last_write
FROM data_objects WHERE regexp_matches(object_key, {_SILVER_PART})
GROUP BY ALL
"""
ORPHAN_TEMPORARY_OBJECTS_SQL = r"""
SELECT object_key, regexp_extract(object_key, '^([^/]*)', 1) AS layer, size_bytes, last_modified
FROM lake_objects
WHERE regexp_matches(object_key, '(^|/)_temporary[^/]*(/|$)') OR ends_with(object_key, '_$folder$')
"""
LAKE_LAYER_SIZES_SQL = r"""
WITH o AS (
  SELECT *, regexp_extract(object_key, '^([^/]*)', 1) AS layer,
         NOT ends_with(object_key, '/') AND NOT ends_with(object_key, '_$folder$')
           AND NOT regexp_matches(object_key, '(^|/)_temporary[^/]*(/|$)')
           AND NOT regexp_matches(object_key, '(^|/)[_.][^/]*$') AS is_data
  FROM lake_objects
)
SELECT layer,
       CASE WHEN layer = 'gold' THEN regexp_extract(object_key, '^[^/]*/[^/]*/([^/]*)', 1) ELSE 'trips' END
         AS table_name,
       count(*) AS objects, count(*) FILTER (WHERE is_data) AS data_objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM o GROUP BY ALL
"""
GOLD_HISTORY_GAPS_SQL = DATA_OBJECTS_CTE + f""",
s AS ({_months_sql('silver/trips/')}),
d AS ({_months_sql('gold/trips/daily_summary/')}),
h AS ({_months_sql('gold/trips/hourly_demand/')})
SELECT s.pickup_year, s.pickup_month,
       EXISTS (SELECT 1 FROM d WHERE d.pickup_year = s.pickup_year AND d.pickup_month = s.pickup_month) AS in_daily,
       EXISTS (SELECT 1 FROM h WHERE h.pickup_year = s.pickup_year AND h.pickup_month = s.pickup_month) AS in_hourly
FROM s WHERE s.pickup_year IS NOT NULL AND s.pickup_month IS NOT NULL
"""
STRAY_PARTITION_REPORT_SQL = DATA_OBJECTS_CTE + f""",
p AS (
  SELECT TRY_CAST(regexp_extract(object_key, {_SILVER_PART}, 1) AS INTEGER) AS pickup_year,
         TRY_CAST(regexp_extract(object_key, {_SILVER_PART}, 2) AS INTEGER) AS pickup_month,
         count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
  FROM data_objects WHERE regexp_matches(object_key, {_SILVER_PART}) GROUP BY ALL
)
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM trip_records t
                  WHERE t.src_year = p.pickup_year AND t.src_month = p.pickup_month)
"""
BRONZE_LANDING_STATE_SQL = r"""
WITH p AS (
  SELECT DISTINCT src_year, src_month,
         printf('bronze/trips/year=%04d/month=%02d/', src_year, src_month) AS folder
  FROM trip_records
),
o AS (
  SELECT regexp_extract(object_key, '^(bronze/trips/year=([^/]*)/month=([^/]*)/)(.*)$', 1) AS folder,
         regexp_extract(object_key, '^(bronze/trips/year=([^/]*)/month=([^/]*)/)(.*)$', 2) AS y,
         regexp_extract(object_key, '^(bronze/trips/year=([^/]*)/month=([^/]*)/)(.*)$', 3) AS m,
         regexp_extract(object_key, '^(bronze/trips/year=([^/]*)/month=([^/]*)/)(.*)$', 4) AS rest,
         size_bytes,
         NOT ends_with(object_key, '/') AND NOT ends_with(object_key, '_$folder$')
           AND NOT regexp_matches(object_key, '(^|/)[_.][^/]*$') AS is_data
  FROM lake_objects WHERE regexp_matches(object_key, '^bronze/trips/year=[^/]*/month=[^/]*/')
),
f AS (
  SELECT folder, bool_or(rest = '_SUCCESS' OR rest = 'trips_' || y || '-' || m || '.parquet') AS complete,
         count(*) FILTER (WHERE is_data) AS data_objects,
         sum(size_bytes) FILTER (WHERE is_data) AS data_bytes
  FROM o GROUP BY folder
)
SELECT p.src_year, p.src_month,
       CASE WHEN coalesce(f.complete, false) THEN 'complete'
            WHEN coalesce(f.data_objects, 0) > 0 THEN 'half_landed' ELSE 'absent' END AS state,
       CAST(coalesce(f.data_objects, 0) AS BIGINT) AS data_objects,
       CAST(coalesce(f.data_bytes, 0) AS BIGINT) AS data_bytes
FROM p LEFT JOIN f USING (folder)
"""
SYNC_PARTITIONS_CTE = DATA_OBJECTS_CTE + r""",
t AS (
  SELECT CASE WHEN starts_with(object_key, 'bronze/trips/') THEN 'bronze_trips'
              WHEN starts_with(object_key, 'silver/trips/') THEN 'silver_trips'
              WHEN starts_with(object_key, 'gold/trips/daily_summary/') THEN 'gold_daily_summary'
              WHEN starts_with(object_key, 'gold/trips/hourly_demand/') THEN 'gold_hourly_demand' END AS table_name,
         CASE WHEN starts_with(object_key, 'bronze/trips/') THEN 13
              WHEN starts_with(object_key, 'silver/trips/') THEN 13
              WHEN starts_with(object_key, 'gold/trips/daily_summary/') THEN 25
              WHEN starts_with(object_key, 'gold/trips/hourly_demand/') THEN 25 END AS root_len,
         regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder
  FROM data_objects
),
r AS (
  SELECT table_name, folder, substr(folder, root_len + 1) AS rel FROM t
  WHERE table_name IS NOT NULL AND length(folder) > root_len
),
sync AS (
  SELECT table_name,
         regexp_extract(split_part(rel, '/', 1), '^[^=]*=(.*)$', 1) AS partition_year,
         CASE WHEN len(string_split(rel, '/')) > 1
              THEN regexp_extract(split_part(rel, '/', 2), '^[^=]*=(.*)$', 1) END AS partition_month,
         's3://lake-bucket-a1/' || folder || '/' AS location,
         count(*) AS data_objects
  FROM r WHERE regexp_full_match(rel, '[^=/]+=[^/]*(/[^=/]+=[^/]*)*')
  GROUP BY ALL
)
"""
CATALOG_SYNC_PARTITIONS_SQL = SYNC_PARTITIONS_CTE + "SELECT * FROM sync"
CATALOG_UNREGISTERED_SQL = SYNC_PARTITIONS_CTE + """
SELECT s.* FROM sync s
WHERE NOT EXISTS (SELECT 1 FROM catalog_partitions c
                  WHERE c.table_name = s.table_name AND c.location = s.location)
"""
CATALOG_DEPRECATE_SQL = DATA_OBJECTS_CTE + """
SELECT c.table_name, c.partition_year, c.partition_month, c.location, c.registered_at
FROM catalog_partitions c
WHERE NOT EXISTS (
  SELECT 1 FROM data_objects d
  WHERE starts_with(c.location, 's3://lake-bucket-a1/')
    AND starts_with(d.object_key, substr(c.location, length('s3://lake-bucket-a1/') + 1))
)
"""
CATALOG_CRAWL_SQL = SYNC_PARTITIONS_CTE + """
SELECT c.table_name, c.partition_year, c.partition_month, c.location,
       CASE WHEN EXISTS (SELECT 1 FROM data_objects d WHERE starts_with('s3://lake-bucket-a1/' || d.object_key, c.location))
            THEN 'kept' ELSE 'deprecated' END AS status
FROM catalog_partitions c
UNION ALL
SELECT s.table_name, s.partition_year, s.partition_month, s.location, 'added' FROM sync s
WHERE NOT EXISTS (SELECT 1 FROM catalog_partitions c WHERE c.table_name = s.table_name AND c.location = s.location)
"""
_FILE_PERIODS = r"""
WITH f AS (
  SELECT *, lower(column_name) AS k,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)year=(\d+)(?:/|$)', 1) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)month=(\d+)(?:/|$)', 1) AS INTEGER) AS m
  FROM file_columns
)
"""
CATALOG_MERGE_COLUMNS_SQL = _FILE_PERIODS + """
SELECT k AS column_name,
       list_sort(list_distinct(list(column_name))) AS spellings,
       list_sort(list_distinct(list(physical_type))) AS physical_types,
       count(DISTINCT physical_type) > 1 AS type_conflict,
       CAST(min(y * 100 + m) // 100 AS INTEGER) AS first_year,
       CAST(min(y * 100 + m) % 100 AS INTEGER) AS first_month,
       count(DISTINCT object_key) AS n_files
FROM f GROUP BY k
"""
SCHEMA_DRIFT_REPORT_SQL = _FILE_PERIODS + """,
d AS (SELECT DISTINCT y, m, k, column_name, physical_type FROM f),
b AS (
  SELECT k, y AS b_y, m AS b_m, column_name AS base_name, physical_type AS base_type
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY y, m, column_name, physical_type) AS rn FROM d)
  WHERE rn = 1
),
e AS (SELECT min(y * 100 + m) AS first_p FROM d),
j AS (SELECT d.*, b.b_y, b.b_m, b.base_name, b.base_type, e.first_p FROM d JOIN b USING (k), e)
SELECT DISTINCT * FROM (
  SELECT y AS src_year, m AS src_month, k AS column_name, 'added' AS change, physical_type FROM j
  WHERE b_y * 100 + b_m <> first_p AND y = b_y AND m = b_m
  UNION ALL
  SELECT y, m, k, 'spelling', physical_type FROM j WHERE column_name <> base_name
  UNION ALL
  SELECT y, m, k, 'type', physical_type FROM j WHERE physical_type <> base_type
)
"""


def silver_compaction_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per Silver partition: files a 128 MiB target size needs, and whether compacting pays."""
    return S.compaction_plan(lake_objects(spark, root))


SILVER_COMPACTION_PLAN_SQL = DATA_OBJECTS_CTE + f""",
p AS (
  SELECT TRY_CAST(regexp_extract(object_key, {_SILVER_PART}, 1) AS INTEGER) AS pickup_year,
         TRY_CAST(regexp_extract(object_key, {_SILVER_PART}, 2) AS INTEGER) AS pickup_month,
         count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
  FROM data_objects WHERE regexp_matches(object_key, {_SILVER_PART}) GROUP BY ALL
),
t AS (SELECT *, CAST(greatest(1, ceil(total_bytes / 134217728.0)) AS BIGINT) AS target_files FROM p)
SELECT pickup_year, pickup_month, files, total_bytes, target_files, files > target_files AS compact,
       CAST(CASE WHEN files > target_files THEN total_bytes ELSE 0 END AS BIGINT) AS rewrite_bytes
FROM t
"""


WAREHOUSE_STORAGE_CHECK_SQL = r"""
WITH rows_of AS (
  SELECT 'daily_summary' AS mart, pickup_year, pickup_month, count(*) AS table_rows,
         count(*) - count(DISTINCT CAST(d AS VARCHAR)) AS repeated_rows
  FROM dw_daily_summary d GROUP BY ALL
  UNION ALL
  SELECT 'hourly_demand', pickup_year, pickup_month, count(*), count(*) - count(DISTINCT CAST(h AS VARCHAR))
  FROM dw_hourly_demand h GROUP BY ALL
),
files_of AS (
  SELECT split_part(object_key, '/', 2) AS mart,
         TRY_CAST(regexp_extract(object_key, 'pickup_year=([^/]*)', 1) AS INTEGER) AS pickup_year,
         TRY_CAST(regexp_extract(object_key, 'pickup_month=([^/]*)', 1) AS INTEGER) AS pickup_month,
         count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(last_modified) AS last_write
  FROM warehouse_objects
  WHERE regexp_matches(object_key, '^warehouse/(daily_summary|hourly_demand)/pickup_year=[^/]*/pickup_month=[^/]*/[^/_.][^/]*$')
    AND NOT ends_with(object_key, '_$folder$')
  GROUP BY ALL
)
SELECT coalesce(r.mart, f.mart) AS mart, coalesce(r.pickup_year, f.pickup_year) AS pickup_year,
       coalesce(r.pickup_month, f.pickup_month) AS pickup_month, coalesce(table_rows, 0) AS table_rows,
       coalesce(repeated_rows, 0) AS repeated_rows, coalesce(files, 0) AS files, coalesce(total_bytes, 0) AS total_bytes, last_write,
       CASE WHEN files IS NULL THEN 'lost' WHEN table_rows IS NULL THEN 'left_over' WHEN repeated_rows > 0 THEN 'repeated' ELSE 'ok' END AS state
FROM rows_of r FULL JOIN files_of f
  ON r.mart = f.mart AND r.pickup_year IS NOT DISTINCT FROM f.pickup_year AND r.pickup_month IS NOT DISTINCT FROM f.pickup_month
"""
