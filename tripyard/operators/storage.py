"""Reports on the lake's storage, computed from its object listing."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.sources import listing as L
from tripyard.schema import DELIVERY_KEYS

SMALL_FILE_BYTES = 1_048_576


def _partitions_of(objects: DataFrame, root: str) -> DataFrame:
    """Data objects below ``root`` with the text values of their year and month partition."""
    pattern = "^" + re.escape(root) + r"pickup_year=([^/]*)/pickup_month=([^/]*)/"
    k = L.key()
    return objects.where(L.is_data_object() & k.rlike(pattern)).select(
        "*",
        F.regexp_extract(k, pattern, 1).alias("year_text"),
        F.regexp_extract(k, pattern, 2).alias("month_text"),
    )


def small_files_report(objects: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per Silver partition: data files, bytes, files under ``small_bytes``, last write."""
    parts = _partitions_of(objects, L.SILVER_ROOT)
    agg = parts.groupBy(
        L.int_value(F.col("year_text")).alias("pickup_year"),
        L.int_value(F.col("month_text")).alias("pickup_month"),
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("size_bytes") < small_bytes).alias("small_files"),
        F.max("last_modified").alias("last_write"),
    )
    return agg.select(
        "pickup_year", "pickup_month", "files", "total_bytes", "small_files",
        (F.col("total_bytes") / F.col("files")).alias("avg_file_bytes"), "last_write",
    )


def orphan_temporary_objects(objects: DataFrame) -> DataFrame:
    """Objects left by failed or interrupted writes: under ``_temporary*`` or ``*_$folder$``."""
    k = L.key()
    orphan = L.under_temporary(k) | k.endswith("_$folder$")
    return objects.where(orphan).select(
        "object_key", L.first_segment(k).alias("layer"), "size_bytes", "last_modified"
    )


def lake_layer_sizes(objects: DataFrame) -> DataFrame:
    """Per layer and table: objects, data objects and bytes of all objects."""
    k = L.key()
    layer = L.first_segment(k)
    table = F.when(layer == "gold", F.regexp_extract(k, r"^[^/]*/[^/]*/([^/]*)", 1)).otherwise(F.lit("trips"))
    return objects.groupBy(layer.alias("layer"), table.alias("table_name")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(L.is_data_object(k)).alias("data_objects"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def gold_history_gaps(objects: DataFrame) -> DataFrame:
    """Per month with Silver data: whether each Gold mart still holds it.

    One pass over the listing: every data object is tagged with the table
    whose month folder holds it, then flags are aggregated per month.
    """
    tables = {"silver": L.SILVER_ROOT, "daily": L.GOLD_DAILY_ROOT, "hourly": L.GOLD_HOURLY_ROOT}
    k = L.key()
    tagged = None
    for name, root in tables.items():
        pattern = "^" + re.escape(root) + r"pickup_year=([^/]*)/pickup_month=([^/]*)/"
        hit = k.rlike(pattern)
        y = F.regexp_extract(k, pattern, 1)
        m = F.regexp_extract(k, pattern, 2)
        tagged = (
            (F.when(hit, F.struct(F.lit(name).alias("t"), y.alias("y"), m.alias("m"))))
            if tagged is None
            else tagged.when(hit, F.struct(F.lit(name).alias("t"), y.alias("y"), m.alias("m")))
        )
    rows = objects.where(L.is_data_object()).select(tagged.alias("p")).where(F.col("p").isNotNull())
    months = rows.groupBy(
        L.int_value(F.col("p.y")).alias("pickup_year"), L.int_value(F.col("p.m")).alias("pickup_month")
    ).agg(
        F.max(F.col("p.t") == "silver").alias("in_silver"),
        F.max(F.col("p.t") == "daily").alias("in_daily"),
        F.max(F.col("p.t") == "hourly").alias("in_hourly"),
    )
    return months.where(
        F.col("in_silver") & F.col("pickup_year").isNotNull() & F.col("pickup_month").isNotNull()
    ).select("pickup_year", "pickup_month", "in_daily", "in_hourly")


def stray_partition_report(objects: DataFrame, periods: DataFrame) -> DataFrame:
    """Silver partitions whose values are not a delivery period (the default partition included).

    ``periods`` holds the delivery periods as ``src_year, src_month``.
    """
    parts = _partitions_of(objects, L.SILVER_ROOT).groupBy(
        L.int_value(F.col("year_text")).alias("pickup_year"),
        L.int_value(F.col("month_text")).alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes"))
    known = periods.select(
        F.col("src_year").alias("pickup_year"), F.col("src_month").alias("pickup_month")
    ).distinct()
    return parts.join(known, ["pickup_year", "pickup_month"], "left_anti")


def bronze_folder(year, month):
    """Bronze month folder of a period, month zero-padded."""
    return F.format_string("bronze/trips/year=%04d/month=%02d/", year, month)


def bronze_landing_state(objects: DataFrame, periods: DataFrame) -> DataFrame:
    """Per delivery period: its Bronze folder is complete, half landed or absent.

    Complete means the folder holds its ``_SUCCESS`` marker or its single
    delivered file ``trips_YYYY-MM.parquet``; half landed means it holds
    other data only. Folders with an unpadded month belong to no period.
    """
    k = L.key()
    pattern = r"^(bronze/trips/year=([^/]*)/month=([^/]*)/)(.*)$"
    in_bronze = objects.where(k.rlike(pattern)).select(
        F.regexp_extract(k, pattern, 1).alias("folder"),
        F.regexp_extract(k, pattern, 2).alias("y"),
        F.regexp_extract(k, pattern, 3).alias("m"),
        F.regexp_extract(k, pattern, 4).alias("rest"),
        L.is_data_object(k, skip_temporary=False).alias("is_data"),
        "size_bytes",
    )
    single = F.concat(F.lit("trips_"), F.col("y"), F.lit("-"), F.col("m"), F.lit(".parquet"))
    folders = in_bronze.groupBy("folder").agg(
        F.max((F.col("rest") == "_SUCCESS") | (F.col("rest") == single)).alias("complete"),
        F.count_if("is_data").alias("data_objects"),
        F.sum(F.when(F.col("is_data"), F.col("size_bytes")).otherwise(0)).alias("data_bytes"),
    )
    p = periods.select(*DELIVERY_KEYS).distinct().withColumn(
        "folder", bronze_folder(F.col("src_year"), F.col("src_month"))
    )
    j = p.join(folders, "folder", "left")
    state = (
        F.when(F.coalesce(F.col("complete"), F.lit(False)), F.lit("complete"))
        .when(F.coalesce(F.col("data_objects"), F.lit(0)) > 0, F.lit("half_landed"))
        .otherwise(F.lit("absent"))
    )
    return j.select(
        *DELIVERY_KEYS,
        state.alias("state"),
        F.coalesce("data_objects", F.lit(0)).cast("bigint").alias("data_objects"),
        F.coalesce("data_bytes", F.lit(0)).cast("bigint").alias("data_bytes"),
    )


TARGET_FILE_BYTES = 128 * 1024 * 1024


def compaction_plan(objects: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per Silver partition: files needed at ``target_bytes`` per file, and whether to compact.

    A partition is worth compacting when it holds more data files than its
    bytes need at the target size; compacting rewrites all its bytes.
    """
    parts = _partitions_of(objects, L.SILVER_ROOT).groupBy(
        L.int_value(F.col("year_text")).alias("pickup_year"),
        L.int_value(F.col("month_text")).alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes"))
    target = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(float(target_bytes)))).cast("bigint")
    compact = F.col("files") > F.col("target_files")
    return parts.withColumn("target_files", target).select(
        "pickup_year", "pickup_month", "files", "total_bytes", "target_files",
        compact.alias("compact"),
        F.when(compact, F.col("total_bytes")).otherwise(F.lit(0)).cast("bigint").alias("rewrite_bytes"),
    )


def _mart_objects(objects: DataFrame) -> DataFrame:
    """Data objects of the warehouse marts; ``month`` is NULL for those that lie in no month's folder."""
    value = rf"([0-9]{{1,9}}|{L.DEFAULT_PARTITION})"
    pattern = f"^warehouse/([^/]+)/pickup_year={value}/pickup_month={value}/[^/]+$"
    part = lambda k: F.regexp_extract(L.key(), pattern, k)
    month = F.struct(L.int_value(part(2)).alias("pickup_year"), L.int_value(part(3)).alias("pickup_month"))
    mart = F.regexp_extract(L.key(), "^warehouse/([^/]+)/", 1)
    found = objects.where(L.is_data_object()).withColumn("mart", mart).where("mart <> ''")
    return found.withColumn("month", F.when(L.key().rlike(pattern), month))


def outside_layout(objects: DataFrame) -> DataFrame:
    """Data objects of a mart that lie in no month's folder, where no reader looks for them."""
    return _mart_objects(objects).where("month IS NULL").select("mart", "object_key", "size_bytes", "last_modified")


def warehouse_storage(objects: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Compare the rows of each mart's table with its stored files, month by month.

    ``lost`` months have rows and no files, ``left_over`` ones files and no rows;
    ``repeated`` ones hold rows that are equal in all columns, as after loading a
    month twice. NULL is a year or month of its own.
    """
    by = ["mart", "pickup_year", "pickup_month"]
    months = _mart_objects(objects).where("month IS NOT NULL").select(
        "mart", "month.*", F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("repeats"),
        F.lit(1).cast("long").alias("file"), "size_bytes", "last_modified",
    ).where(F.col("mart").isin(*tables))
    for mart, table in tables.items():
        copies = table.groupBy(*table.columns).agg(F.count("*").alias("rows"))
        rows = copies.select(F.lit(mart).alias("mart"), *by[1:], "rows", (F.col("rows") - 1).alias("repeats"))
        months = months.unionByName(rows, allowMissingColumns=True)
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    found = months.groupBy(*by).agg(
        zero("rows").alias("table_rows"),
        zero("repeats").alias("repeated_rows"),
        zero("file").alias("files"),
        zero("size_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_write"),
    )
    state = F.when(F.col("files") == 0, "lost").when(F.col("table_rows") == 0, "left_over")
    return found.withColumn("state", state.when(F.col("repeated_rows") > 0, "repeated").otherwise("ok"))
