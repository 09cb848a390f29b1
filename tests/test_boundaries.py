"""Month boundaries of late arrivals and the equality rules of duplicates."""

from pyspark.sql import functions as F

from tests.rows import RAW_WITH_PERIOD, raw_row
from tripyard.operators.profiles import dedup, duplicate_report, late_arrivals


def _trip(pickup, **kw):
    return raw_row(pickup, None, 1.0, 1.0, 5.0, 0.0, 5.0, **kw)


def test_late_arrival_boundaries(spark):
    rows = [
        _trip("2024-02-01 00:00:00"),  # first instant: in period
        _trip("2024-01-31 23:59:59.999999"),  # just before: early by 0 whole days
        _trip("2024-01-29 12:00:00"),  # 2.5 days early: 2 whole days
        _trip("2024-03-01 00:00:00"),  # first instant of the next month: after
        _trip("2024-02-29 23:59:59.999999"),  # leap day, last instant: in period
        _trip(None),
        _trip("2024-12-31 23:00:00", src=(2025, 1)),  # December delivery boundary across years
        _trip("2025-02-01 00:00:00", src=(2025, 1)),
    ]
    got = {(r.src_year, r.src_month): r for r in late_arrivals(spark.createDataFrame(rows, RAW_WITH_PERIOD)).collect()}
    feb = got[(2024, 2)]
    assert (feb.rows_total, feb.rows_before, feb.rows_in_period, feb.rows_after, feb.rows_null_pickup) == (6, 2, 2, 1, 1)
    assert feb.max_days_early == 2
    jan = got[(2025, 1)]
    assert (jan.rows_before, jan.rows_in_period, jan.rows_after, jan.max_days_early) == (1, 0, 1, 0)


def test_duplicate_equality_rules(spark):
    nan = float("nan")
    base = dict(flag="Y")
    rows = [
        raw_row("2024-02-04 08:00:00", None, 1.0, nan, 5.0, None, 5.0, **base),
        raw_row("2024-02-04 08:00:00", None, 1.0, nan, 5.0, None, 5.0, **base),  # NaN and NULL match: a repeat
        raw_row("2024-02-04 08:00:00", None, 1.0, nan, 5.0, None, 5.0, flag="y"),  # case differs: distinct
        raw_row("2024-02-04 08:00:00", None, 1.0, nan, -5.0, None, -5.0, **base),  # a void: distinct
        raw_row("2024-02-04 08:00:00", None, 1.0, nan, 5.0, None, 5.0, src=(2024, 3), **base),  # other delivery
    ]
    df = spark.createDataFrame(rows, RAW_WITH_PERIOD)
    rep = {(r.src_year, r.src_month): r for r in duplicate_report(df).collect()}
    feb = rep[(2024, 2)]
    assert (feb.rows, feb.distinct_rows, feb.repeated_groups, feb.extra_rows) == (4, 3, 1, 1)
    assert (rep[(2024, 3)].rows, rep[(2024, 3)].distinct_rows) == (1, 1)
    assert dedup(df).count() == 4


def test_rows_are_compared_in_more_tasks_as_the_input_grows(spark):
    # Rows are made up: zeros of either sign and NaN, spread over all tasks.
    value = F.when(F.col("id") % 3 == 0, 0.0).when(F.col("id") % 3 == 1, -0.0).otherwise(float("nan"))
    period = [(F.col("id") % 1 + n).cast("int").alias(c) for c, n in (("src_year", 2024), ("src_month", 2))]
    large = spark.range(0, 1200, 1, 5).select(*period, value.alias("v"), (F.col("id") % 50).alias("k"))
    small = large.coalesce(1)
    assert dedup(large).rdd.getNumPartitions() == 5 * dedup(small).rdd.getNumPartitions() > 5
    assert "partial_count" not in compared_before_shuffle(duplicate_report(large))
    for rows in (large, small):
        assert dedup(rows).count() == 100
        assert duplicate_report(rows).collect() == [(2024, 2, 1200, 100, 100, 1100)]


def compared_before_shuffle(report):
    """What the plan does below its lowest shuffle."""
    plan = report._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex("Exchange hashpartitioning"):]


def test_stale_entries_match_whole_folders(spark):
    from datetime import datetime

    from tripyard.operators.catalog_views import stale_entries, sync_partitions

    t = datetime(2025, 1, 1)
    # A made-up listing: one data file in month 10, a placeholder and a marker in month 1.
    objects = spark.createDataFrame(
        [
            ("silver/trips/pickup_year=2024/pickup_month=10/part-0.parquet", 10, t, "e" * 32, "STANDARD"),
            ("silver/trips/pickup_year=2024/pickup_month=1/", 0, t, "f" * 32, "STANDARD"),
            ("silver/trips/pickup_year=2024/pickup_month=1/_SUCCESS", 0, t, "a" * 32, "STANDARD"),
            ("silver/trips/_temporary/0/pickup_year=2024/pickup_month=2/part-1.parquet", 5, t, "b" * 32, "STANDARD"),
        ],
        "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, storage_class string",
    )
    b = "s3://lake-bucket-a1/"
    entries = spark.createDataFrame(
        [
            ("silver_trips", "2024", "10", b + "silver/trips/pickup_year=2024/pickup_month=10/", t),
            ("silver_trips", "2024", "1", b + "silver/trips/pickup_year=2024/pickup_month=1/", t),
            ("silver_trips", "2024", "2", b + "silver/trips/pickup_year=2024/pickup_month=2/", t),
            ("silver_trips", "2024", "10", "s3://other-bucket/silver/trips/pickup_year=2024/pickup_month=10/", t),
        ],
        "table_name string, partition_year string, partition_month string, location string, registered_at timestamp_ntz",
    )
    stale = sorted(r.location for r in stale_entries(entries, objects).collect())
    assert stale == sorted([
        b + "silver/trips/pickup_year=2024/pickup_month=1/",
        b + "silver/trips/pickup_year=2024/pickup_month=2/",
        "s3://other-bucket/silver/trips/pickup_year=2024/pickup_month=10/",
    ])
    found = [(r.table_name, r.partition_year, r.partition_month, r.data_objects) for r in sync_partitions(objects).collect()]
    assert found == [("silver_trips", "2024", "10", 1)]


def test_landing_state_rules(spark):
    from datetime import datetime

    from tripyard.operators.storage import bronze_landing_state

    t = datetime(2025, 1, 1)
    keys = [
        ("bronze/trips/year=2025/month=01/trips_2025-01.parquet", 100),  # single delivered file
        ("bronze/trips/year=2025/month=02/_SUCCESS", 0),  # marker
        ("bronze/trips/year=2025/month=02/part-0.parquet", 50),
        ("bronze/trips/year=2025/month=03/part-0.parquet", 30),  # data without marker
        ("bronze/trips/year=2025/month=03/part-1.parquet", 20),
        ("bronze/trips/year=2025/month=4/part-0.parquet", 10),  # unpadded: no period
        ("bronze/trips/year=2025/month=05/", 0),  # empty folder object
    ]
    # A made-up listing for the test.
    objects = spark.createDataFrame(
        [(k, n, t, "c" * 32, "STANDARD") for k, n in keys],
        "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, storage_class string",
    )
    periods = spark.createDataFrame([(2025, m) for m in range(1, 6)], "src_year int, src_month int")
    got = {r.src_month: (r.state, r.data_objects, r.data_bytes) for r in bronze_landing_state(objects, periods).collect()}
    assert got == {
        1: ("complete", 1, 100),
        2: ("complete", 1, 50),
        3: ("half_landed", 2, 50),
        4: ("absent", 0, 0),
        5: ("absent", 0, 0),
    }


def test_schema_drift_and_merge_rules(spark):
    from tripyard.operators.catalog_views import merge_columns, schema_drift

    f = "bronze/trips/year={y}/month={m:02d}/trips.parquet"
    # Made-up file schemas of three deliveries.
    rows = [
        (f.format(y=2024, m=7), 0, "VendorID", "int32"),
        (f.format(y=2024, m=7), 1, "Airport_fee", "double"),
        (f.format(y=2024, m=8), 0, "VendorID", "int64"),
        (f.format(y=2024, m=8), 1, "airport_fee", "double"),
        (f.format(y=2025, m=1), 0, "vendorid", "int64"),
        (f.format(y=2025, m=1), 1, "airport_fee", "double"),
        (f.format(y=2025, m=1), 2, "cbd_congestion_fee", "double"),
    ]
    fc = spark.createDataFrame(rows, "object_key string, column_index int, column_name string, physical_type string")
    drift = sorted(tuple(r) for r in schema_drift(fc).collect())
    assert drift == [
        (2024, 8, "airport_fee", "spelling", "double"),
        (2024, 8, "vendorid", "type", "int64"),
        (2025, 1, "airport_fee", "spelling", "double"),
        (2025, 1, "cbd_congestion_fee", "added", "double"),
        (2025, 1, "vendorid", "spelling", "int64"),
        (2025, 1, "vendorid", "type", "int64"),
    ]
    merged = {r.column_name: r for r in merge_columns(fc).collect()}
    v = merged["vendorid"]
    assert v.spellings == ["VendorID", "vendorid"] and v.physical_types == ["int32", "int64"] and v.type_conflict
    assert (v.first_year, v.first_month, v.n_files) == (2024, 7, 3)
    c = merged["cbd_congestion_fee"]
    assert (c.first_year, c.first_month, c.n_files, c.type_conflict) == (2025, 1, 1, False)


def test_storage_reports_on_a_small_listing(spark):
    from datetime import datetime

    from tripyard.operators.storage import compaction_plan, lake_layer_sizes, orphan_temporary_objects, small_files_report

    t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    mb = 1024 * 1024
    keys = [
        ("silver/trips/pickup_year=2024/pickup_month=7/part-0.parquet", 200 * mb, t1),
        ("silver/trips/pickup_year=2024/pickup_month=7/part-1.parquet", 10, t2),
        ("silver/trips/pickup_year=2024/pickup_month=7/part-2.parquet", 20, t1),
        ("silver/trips/pickup_year=__HIVE_DEFAULT_PARTITION__/pickup_month=__HIVE_DEFAULT_PARTITION__/p.parquet", 5, t1),
        ("silver/trips/_temporary/0/pickup_year=2024/pickup_month=7/part-9.parquet", 7, t1),
        ("silver/trips/_SUCCESS", 0, t1),
        ("gold/trips/daily_summary/pickup_year=2024/pickup_month=7/part-0.parquet", 3, t1),
        ("bronze/trips/year=2024/month=06_$folder$", 0, t1),
    ]
    # A made-up listing for the test.
    objects = spark.createDataFrame(
        [(k, n, t, "d" * 32, "STANDARD") for k, n, t in keys],
        "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, storage_class string",
    )
    small = {(r.pickup_year, r.pickup_month): r for r in small_files_report(objects).collect()}
    july = small[(2024, 7)]
    assert (july.files, july.total_bytes, july.small_files, july.last_write) == (3, 200 * mb + 30, 2, t2)
    assert small[(None, None)].files == 1
    plan = {(r.pickup_year, r.pickup_month): r for r in compaction_plan(objects).collect()}
    assert (plan[(2024, 7)].target_files, plan[(2024, 7)].compact, plan[(2024, 7)].rewrite_bytes) == (2, True, 200 * mb + 30)
    assert plan[(None, None)].compact is False
    orphans = sorted((r.object_key, r.layer) for r in orphan_temporary_objects(objects).collect())
    assert orphans == [
        ("bronze/trips/year=2024/month=06_$folder$", "bronze"),
        ("silver/trips/_temporary/0/pickup_year=2024/pickup_month=7/part-9.parquet", "silver"),
    ]
    sizes = {(r.layer, r.table_name): (r.objects, r.data_objects) for r in lake_layer_sizes(objects).collect()}
    assert sizes == {("silver", "trips"): (6, 4), ("gold", "daily_summary"): (1, 1), ("bronze", "trips"): (1, 0)}


def test_gold_gaps_and_stray_partitions(spark):
    from datetime import datetime

    from tripyard.operators.storage import gold_history_gaps, stray_partition_report

    t = datetime(2025, 1, 1)
    keys = [
        "silver/trips/pickup_year=2024/pickup_month=7/a.parquet",
        "silver/trips/pickup_year=2024/pickup_month=8/a.parquet",
        "silver/trips/pickup_year=2002/pickup_month=12/a.parquet",
        "silver/trips/pickup_year=__HIVE_DEFAULT_PARTITION__/pickup_month=__HIVE_DEFAULT_PARTITION__/a.parquet",
        "gold/trips/daily_summary/pickup_year=2024/pickup_month=7/a.parquet",
        "gold/trips/hourly_demand/pickup_year=2024/pickup_month=7/_SUCCESS",
        "gold/trips/hourly_demand/pickup_year=2024/pickup_month=8/a.parquet",
    ]
    # A made-up listing for the test.
    objects = spark.createDataFrame(
        [(k, 1, t, "d" * 32, "STANDARD") for k in keys],
        "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, storage_class string",
    )
    gaps = {(r.pickup_year, r.pickup_month): (r.in_daily, r.in_hourly) for r in gold_history_gaps(objects).collect()}
    assert gaps == {(2024, 7): (True, False), (2024, 8): (False, True), (2002, 12): (False, False)}
    periods = spark.createDataFrame([(2024, 7), (2024, 8)], "src_year int, src_month int")
    strays = sorted(((r.pickup_year or 0), (r.pickup_month or 0), r.files) for r in stray_partition_report(objects, periods).collect())
    assert strays == [(0, 0, 1), (2002, 12, 1)]
