"""Readers for the Parquet tables a job starts from.

A *root* is a folder (any Hadoop file system URI) holding one Parquet
dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TAXI_ZONES = "taxi_zones"
LAKE_OBJECTS = "lake_objects"
CATALOG_PARTITIONS = "catalog_partitions"
FILE_COLUMNS = "file_columns"
WAREHOUSE_OBJECTS = "warehouse_objects"
DW_DAILY_SUMMARY = "dw_daily_summary"
DW_HOURLY_DEMAND = "dw_hourly_demand"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows of every delivery, with the delivery period ``src_year, src_month``."""
    return read_table(spark, root, TRIP_RECORDS)


def taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TAXI_ZONES)


def lake_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LAKE_OBJECTS)


def warehouse_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WAREHOUSE_OBJECTS)


def catalog_partitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG_PARTITIONS)


def file_columns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILE_COLUMNS)


def dw_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DW_DAILY_SUMMARY)


def dw_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DW_HOURLY_DEMAND)
