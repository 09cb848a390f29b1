"""The stored catalog through several states of a small, made-up storage listing."""

import uuid

from pyspark.sql import types as T

from tests.conftest import check_against_sql, duck_for
from tripyard.operators.crawl import PartitionCatalog, delivered_columns
from tripyard.plans.lake import CATALOG_CRAWL_SQL, catalog_crawl
from tripyard.session import new_run_dir

BUCKET = "s3://lake-bucket-a1/"
MAY, JUNE, JULY = (f"silver/trips/pickup_year=2024/pickup_month={m}/" for m in (5, 6, 7))


def listing(spark, *folders):
    keys = [f"{f}part-0.parquet" for f in folders] + ["silver/trips/_SUCCESS"]
    return spark.createDataFrame([(k,) for k in keys], "object_key string")


def statuses(catalog):
    return {r["location"][len(BUCKET) :]: r["status"] for r in catalog.entries().collect()}


def test_life_cycle_of_entries(spark):
    catalog = PartitionCatalog(spark, f"crawl_{uuid.uuid4().hex[:8]}", new_run_dir(spark, "crawl-test"))
    before = [("silver_trips", "2024", "5", BUCKET + MAY, "kept")]
    catalog.store(spark.createDataFrame(before, "table_name string, partition_year string, partition_month string, location string, status string"))
    catalog.crawl(listing(spark, JUNE))
    assert statuses(catalog) == {MAY: "deprecated", JUNE: "added"}
    catalog.crawl(listing(spark, JUNE))
    assert statuses(catalog) == {MAY: "deprecated", JUNE: "kept"}
    catalog.crawl(listing(spark, MAY, JULY))
    assert statuses(catalog) == {MAY: "kept", JUNE: "deprecated", JULY: "added"}
    assert catalog.entries().count() == 3


def test_bronze_table_gains_and_widens_columns(spark):
    rows = [
        ("f1", 0, "VendorID", "int32"), ("f1", 1, "note", "large_string"), ("f1", 2, "weight", "int32"),
        ("f2", 0, "vendorid", "int64"), ("f2", 1, "weight", "double"), ("f2", 2, "mixed", "double"), ("f3", 0, "mixed", "string"),
    ]
    files = spark.createDataFrame(rows, "object_key string, column_index int, column_name string, physical_type string")
    assert [(f.name, f.dataType) for f in delivered_columns(files)] == [
        ("VendorID", T.LongType()), ("note", T.StringType()), ("weight", T.DoubleType()), ("mixed", T.StringType())
    ]
    db = f"crawl_{uuid.uuid4().hex[:8]}"
    catalog = PartitionCatalog(spark, db, new_run_dir(spark, "crawl-test"))
    catalog.store(spark.createDataFrame([], "table_name string, partition_year string, partition_month string, location string, status string"))
    catalog.crawl(listing(spark), files.where("object_key = 'f1'"))
    columns = {f.name: f.dataType for f in spark.table(f"{db}.bronze_trips").schema}
    assert columns["weight"] == T.IntegerType() and "Airport_fee" in columns
    catalog.crawl(listing(spark), files)
    later = {f.name: f.dataType for f in spark.table(f"{db}.bronze_trips").schema}
    assert later == columns | {"weight": T.DoubleType(), "mixed": T.StringType()}


def test_whole_tables(spark, sf0001):
    check_against_sql(catalog_crawl(spark, sf0001), duck_for(sf0001), CATALOG_CRAWL_SQL)
