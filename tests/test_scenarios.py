"""Re-runs, failures and history across the lake, warehouse and catalog."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_same_rows, rows_of_spark
from tests.rows import RAW_WITH_PERIOD, edge_frame, raw_row
from tripyard.operators import warehouse
from tripyard.operators.catalog import (
    DEPRECATED_PROPERTY,
    CONFLICTS_PROPERTY,
    add_new_columns,
    deprecate_partitions,
    register_layers,
    register_month,
    stale_partition_specs,
)
from tripyard.operators.landing import land_deliveries, period_filter, periods_of
from tripyard.operators.warehouse import Warehouse
from tripyard.plans import stages
from tripyard.schema import DAILY_SCHEMA, SILVER_SCHEMA, Period
from tripyard.sources import fs
from tripyard.sources.lake import Lake
from tripyard.sources.tables import trip_records

FEB = Period(2024, 2)


def new_lake(spark) -> Lake:
    return Lake(spark, tempfile.mkdtemp(prefix="lake-"))


def files_of(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(dirpath, n)
            out[p] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def test_land_twice_keeps_first_content(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark)
    first = land_deliveries(spark, edge, lake).first()
    assert (first.action, first.rows_landed) == ("landed", 14)
    before = files_of(lake.bronze_dir(FEB))
    other = spark.createDataFrame([raw_row("2024-02-07 10:00:00", "2024-02-07 10:20:00", 1.0, 3.0, 9.0, 1.0, 11.0)], RAW_WITH_PERIOD)
    second = land_deliveries(spark, other, lake).first()
    assert (second.action, second.rows_landed) == ("skipped", 0)
    assert files_of(lake.bronze_dir(FEB)) == before
    assert lake.read_delivery(FEB).count() == 14


def test_half_landed_month_is_landed_again(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark)
    # A partial folder: some rows and no marker (the test drops the marker its own write left).
    edge.limit(3).drop("src_year", "src_month").write.parquet(lake.bronze_dir(FEB))
    os.remove(os.path.join(lake.bronze_dir(FEB), "_SUCCESS"))
    assert not fs.has_marker(spark, lake.bronze_dir(FEB))
    r = land_deliveries(spark, edge, lake).first()
    assert r.action == "landed" and r.rows_landed == 14
    assert lake.read_delivery(FEB).count() == 14 and fs.has_marker(spark, lake.bronze_dir(FEB))


def test_listing_marks_months_complete(spark, sf0001):
    from tripyard.sources.tables import lake_objects

    lake = new_lake(spark)
    trips = trip_records(spark, sf0001)
    report = {(r.src_year, r.src_month): r.action for r in land_deliveries(spark, trips, lake, listing=lake_objects(spark, sf0001)).collect()}
    assert report[(2025, 6)] == "landed" and report[(2024, 7)] == "skipped"
    again = land_deliveries(spark, trips, lake, listing=lake_objects(spark, sf0001)).collect()
    assert all(r.action == "skipped" for r in again)


def _silver_rows(lake, p):
    return rows_of_spark(lake.read_silver_month(p))


def test_silver_rerun_strays_and_emptied_month(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark)
    r1 = stages.run_silver_stage(spark, edge, FEB, lake)
    assert (r1.in_period_rows, r1.stray_rows, r1.clean_rows) == (7, 2, 9)
    first = _silver_rows(lake, FEB)
    r2 = stages.run_silver_stage(spark, edge, FEB, lake)
    assert_same_rows(_silver_rows(lake, FEB), first)
    assert r2.in_period_rows == 7
    # Strays never create or overwrite another month.
    assert not fs.exists(spark, lake.silver_dir(Period(2024, 1)))
    # An emptied delivery clears the month.
    invalid = edge.where(F.col("passenger_count").isNull())
    r3 = stages.run_silver_stage(spark, invalid, FEB, lake)
    assert r3.in_period_rows == 0 and lake.read_silver_month(FEB).count() == 0


def test_failed_write_keeps_old_month(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark)
    stages.run_silver_stage(spark, edge, FEB, lake)
    before = _silver_rows(lake, FEB)
    failing = edge.withColumn("trip_distance", F.when(F.lit(True), F.raise_error(F.lit("injected failure"))).cast("double"))
    with pytest.raises(Exception):
        stages.run_silver_stage(spark, failing, FEB, lake)
    assert_same_rows(_silver_rows(lake, FEB), before)


def test_gold_history_and_order(spark, sf0001):
    lake = new_lake(spark)
    trips = trip_records(spark, sf0001)
    months = periods_of(trips)[:2]
    for p in months:
        stages.run_silver_stage(spark, trips.where(period_filter([p])), p, lake)
        stages.run_gold_stage(spark, lake, p)
    for mart in ("daily_summary", "hourly_demand"):
        stored = {(r.pickup_year, r.pickup_month) for r in lake.read_gold(mart).select("pickup_year", "pickup_month").distinct().collect()}
        assert stored == {(p.year, p.month) for p in months}
    # Stored files are in ascending key order.
    folder = lake.gold_dir("hourly_demand", months[0])
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) == 1
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(folder, files[0])).to_pandas()
    keys = list(zip(t.pickup_dayofweek, t.pickup_hour))
    assert keys == sorted(keys)


def _warehouse(spark, lake):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), f"wh_{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    return wh


def test_warehouse_replace_reload_and_failures(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark)
    stages.run_silver_stage(spark, edge, FEB, lake)
    stages.run_gold_stage(spark, lake, FEB)
    wh = _warehouse(spark, lake)
    old = spark.createDataFrame(
        [(2024, 1, 1, 5, 50.0, 10.0, 1.0, 1.0), (2024, 2, 3, 9, 90.0, 10.0, 1.0, 1.0), (2024, 2, 3, 9, 90.0, 10.0, 1.0, 1.0),
         (None, None, 4, 1, 5.0, 3.0, 0.0, 1.0)],
        "pickup_year int, pickup_month int, pickup_dayofweek int, total_trips bigint, total_revenue double, "
        "avg_trip_duration_min double, avg_tip_amount double, avg_passengers double",
    )
    wh.import_rows("daily_summary", old)
    stats = wh.replace_month("daily_summary", FEB, lake)
    assert stats == {"mart": "daily_summary", "rows_before": 4, "rows_removed": 2, "rows_loaded": 4, "rows_stamped": 1, "rows_after": 6}
    after = wh.read("daily_summary")
    assert after.where("pickup_year IS NULL").count() == 0
    assert after.where("pickup_year = 2024 AND pickup_month = 2").count() == 5
    assert after.where("pickup_month = 1").count() == 1
    # Reloading leaves the new month rows and the other months as they are.
    wh.replace_month("daily_summary", FEB, lake)
    assert wh.read("daily_summary").where("pickup_month = 2").count() == 4
    assert wh.read("daily_summary").where("pickup_month = 1").count() == 1
    # The catalog table reads the same rows.
    assert spark.table(wh.table("daily_summary")).count() == wh.read("daily_summary").count()
    snapshot = sorted(rows_of_spark(wh.read("daily_summary")), key=repr)
    # A missing Gold month fails before the table is touched.
    with pytest.raises(FileNotFoundError):
        wh.replace_month("daily_summary", Period(2024, 3), lake)
    with pytest.raises(ValueError):
        wh.load_all(FEB, lake, marts=("daily_summary", "weekly"))
    assert sorted(rows_of_spark(wh.read("daily_summary")), key=repr) == snapshot


def test_backfill_any_order_and_resume(spark, sf0001):
    trips = trip_records(spark, sf0001)
    periods = periods_of(trips)
    a, b = new_lake(spark), new_lake(spark)
    stages.backfill(spark, trips, a)
    # A stopped run: only some months, in reverse order, then a restart that resumes.
    first = stages.backfill(spark, trips, b, periods=list(reversed(periods[5:8])))
    done_files = files_of(b.silver_dir(periods[5]))
    resumed = stages.backfill(spark, trips, b)
    assert sorted(first) == periods[5:8] and sorted(resumed) == [p for p in periods if p not in periods[5:8]]
    assert files_of(b.silver_dir(periods[5])) == done_files
    assert stages.backfill(spark, trips, b) == []
    sa = sorted(rows_of_spark(stages.partition_summary(a)))
    sb = sorted(rows_of_spark(stages.partition_summary(b)))
    assert sa == sb and [(r[0], r[1]) for r in sa] == [(p.year, p.month) for p in periods]


def test_run_month_twice_same_summary(spark, sf0001):
    trips = trip_records(spark, sf0001)
    lake = new_lake(spark)
    wh = _warehouse(spark, lake)
    db = f"lake_{uuid.uuid4().hex[:8]}"
    p = Period(2025, 1)
    one = stages.run_one_month(spark, trips, p, lake, wh, db)
    two = stages.run_one_month(spark, trips, p, lake, wh, db)
    assert one["landing"] == "landed" and two["landing"] == "skipped"
    one.pop("landing"), two.pop("landing")
    assert one == two
    assert spark.table(f"`{db}`.`silver_trips`").count() == one["silver_rows"]
    assert spark.table(f"`{db}`.`gold_hourly_demand`").count() == one["hourly_rows"]
    with pytest.raises(TypeError):
        stages.run_one_month(spark, trips, "2025-01", lake, wh, db)


def test_catalog_registration_new_columns_and_vanished_data(spark, sf0001):
    trips = trip_records(spark, sf0001)
    lake = new_lake(spark)
    periods = periods_of(trips)[:3]
    stages.backfill(spark, trips, lake, periods=periods)
    db = f"lake_{uuid.uuid4().hex[:8]}"
    rep = {r.table_name: r.partitions for r in register_layers(spark, db, lake.root).collect()}
    assert rep == {"bronze_trips": 3, "silver_trips": 3, "gold_daily_summary": 3, "gold_hourly_demand": 3}
    again = {r.table_name: r.partitions for r in register_layers(spark, db, lake.root).collect()}
    assert again == rep
    assert spark.table(f"`{db}`.`silver_trips`").count() == lake.read_silver().count()
    # A later delivery adds a column: the table gains it, older rows read NULL.
    table = f"`{db}`.`bronze_trips`"
    files = trips.drop("src_year", "src_month").schema
    added = add_new_columns(spark, table, T.StructType(files.fields + [T.StructField("trip_type", T.LongType())]))
    assert added == ["trip_type"]
    assert spark.table(table).where(F.col("trip_type").isNotNull()).count() == 0
    with pytest.raises(TypeError):
        drifted = [T.StructField(f.name, T.LongType()) if f.name == "passenger_count" else f for f in files.fields]
        add_new_columns(spark, table, T.StructType(drifted))
    # Data of one Silver month vanishes: the entry is reported and marked, not dropped.
    gone = lake.silver_dir(periods[0])
    for f in os.listdir(gone):
        os.remove(os.path.join(gone, f))
    stale = stale_partition_specs(spark, f"`{db}`.`silver_trips`")
    assert stale == [f"pickup_year={periods[0].year}/pickup_month={periods[0].month}"]
    deprecate_partitions(spark, f"`{db}`.`silver_trips`", stale)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{db}`.`silver_trips`").collect()}
    assert props[DEPRECATED_PROPERTY] == stale[0]
    assert spark.sql(f"SHOW PARTITIONS `{db}`.`silver_trips`").count() == 3


def test_catalog_reads_months_of_other_types_and_gains_their_columns(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark).drop("src_year", "src_month")
    edge.write.parquet(lake.bronze_dir(Period(2023, 1)))
    drifted = edge.withColumns({"passenger_count": F.lit(3).cast("bigint"), "trip_type": F.lit(7).cast("bigint")})
    drifted.write.parquet(lake.bronze_dir(Period(2023, 2)))
    db = f"lake_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        register_layers(spark, db, lake.root)
        bronze = spark.table(f"`{db}`.`bronze_trips`")
        assert bronze.count() == 2 * edge.count()
        assert bronze.schema["passenger_count"].dataType == T.DoubleType()
        found = bronze.where("month = '02'").select("passenger_count", "trip_type").distinct().collect()
        assert [tuple(r) for r in found] == [(3.0, 7)]
        assert bronze.where("month = '01' AND trip_type IS NOT NULL").isEmpty()
    # The delivered month keeps its own types, and once it comes in the table's types it is read directly.
    assert lake.read_delivery(Period(2023, 2)).schema["passenger_count"].dataType == T.LongType()
    edge.write.mode("overwrite").parquet(lake.bronze_dir(Period(2023, 2)))
    register_layers(spark, db, lake.root)
    again = spark.table(f"`{db}`.`bronze_trips`").where("month = '02'")
    assert again.where("trip_type IS NOT NULL").isEmpty() and again.count() == edge.count()


def test_catalog_column_widens_when_later_months_need_it(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark).drop("src_year", "src_month").limit(1)
    deliver = lambda month, value, **other: edge.withColumns({"weight": value, **other}).write.parquet(lake.bronze_dir(Period(2023, month)))
    db = f"lake_{uuid.uuid4().hex[:8]}"
    deliver(1, F.lit(2))
    register_layers(spark, db, lake.root)
    deliver(2, F.lit(2.75))
    deliver(3, F.lit("light"), total_amount=F.lit(5))
    for _ in range(2):
        register_layers(spark, db, lake.root)
        table = f"`{db}`.`bronze_trips`"
        assert sorted(r["month"] + str(r["weight"]) for r in spark.table(table).collect()) == ["012.0", "022.75", "03None"]
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        assert properties[CONFLICTS_PROPERTY] == "weight string"


def test_registering_one_month_keeps_the_others_readable(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark).drop("src_year", "src_month").limit(1)
    db = f"lake_{uuid.uuid4().hex[:8]}"
    for month, value in ((1, F.lit(2).cast("bigint")), (2, F.lit(2.75)), (3, F.lit(3).cast("bigint"))):
        edge.withColumn("weight", value).write.parquet(lake.bronze_dir(Period(2023, month)))
        register_month(spark, db, lake.root, Period(2023, month))
        assert spark.sql(f"SHOW PARTITIONS `{db}`.`bronze_trips`").count() == month
    assert sorted(r["weight"] for r in spark.table(f"`{db}`.`bronze_trips`").collect()) == [2.0, 2.75, 3.0]


def test_type_drift_gives_same_silver_schema(spark):
    edge = edge_frame(spark)
    as_bigint = edge.withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
    a, b = new_lake(spark), new_lake(spark)
    stages.run_silver_stage(spark, edge, FEB, a)
    stages.run_silver_stage(spark, as_bigint, FEB, b)
    assert a.read_silver_month(FEB).schema == b.read_silver_month(FEB).schema == SILVER_SCHEMA


def test_layout_report_matches_stored_rows(spark, sf001):
    from tripyard.operators.warehouse import layout_report
    from tripyard.sources.tables import dw_daily_summary, dw_hourly_demand

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), f"wh_{uuid.uuid4().hex[:8]}")
    wh.import_rows("daily_summary", dw_daily_summary(spark, sf001))
    wh.import_rows("hourly_demand", dw_hourly_demand(spark, sf001))
    rep = layout_report(spark, wh).collect()
    assert all(r.sorted and r.files == 1 for r in rep)
    for mart, src in (("daily_summary", dw_daily_summary), ("hourly_demand", dw_hourly_demand)):
        want = {(r[0], r[1]): r[2] for r in src(spark, sf001).groupBy("pickup_year", "pickup_month").count().collect()}
        got = {(r.pickup_year, r.pickup_month): r.rows for r in rep if r.mart == mart}
        assert got == want


def test_emptied_month_is_empty_in_every_layer(spark):
    lake = new_lake(spark)
    wh = _warehouse(spark, lake)
    edge = edge_frame(spark)
    jan_rows = edge.where(F.col("tpep_pickup_datetime") < F.lit("2024-02-01").cast("timestamp_ntz")).withColumn("src_month", F.lit(1))
    deliveries = edge.unionByName(jan_rows)
    stages.run_one_month(spark, deliveries, Period(2024, 1), lake, wh)
    stages.run_one_month(spark, deliveries, FEB, lake, wh)
    assert lake.read_silver_month(FEB).count() == 7
    # February is delivered again with only invalid rows.
    invalid = deliveries.where((F.col("src_month") == 1) | F.col("passenger_count").isNull())
    lake2 = Lake(spark, lake.root)
    land_root = os.path.join(lake.root, "bronze", "trips", "year=2024", "month=02", "_SUCCESS")
    os.remove(land_root)  # the test withdraws February's landing so that the new delivery lands
    stages.run_one_month(spark, invalid, FEB, lake2, wh)
    assert lake.read_silver_month(FEB).count() == 0
    assert lake.read_gold_month("daily_summary", FEB).count() == 0
    assert lake.read_gold_month("hourly_demand", FEB).count() == 0
    assert wh.read("daily_summary").where("pickup_month = 2").count() == 0
    assert lake.read_silver_month(Period(2024, 1)).count() == 1
    assert wh.read("daily_summary").where("pickup_month = 1").count() == 1


def test_failed_warehouse_load_keeps_old_month(spark):
    lake = new_lake(spark)
    stages.run_silver_stage(spark, edge_frame(spark), FEB, lake)
    stages.run_gold_stage(spark, lake, FEB)
    wh = _warehouse(spark, lake)
    wh.replace_month("daily_summary", FEB, lake)
    before = sorted(rows_of_spark(wh.read("daily_summary")))
    # Made-up corrupt file in the Gold month: the load fails while its job runs.
    with open(os.path.join(lake.gold_dir("daily_summary", FEB), "part-99999-corrupt.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    with pytest.raises(Exception):
        wh.replace_month("daily_summary", FEB, lake)
    assert sorted(rows_of_spark(wh.read("daily_summary"))) == before


@pytest.mark.parametrize("step", ["write_marker", "find"])
def test_old_warehouse_month_stays_when_the_switch_fails(spark, monkeypatch, step):
    lake = new_lake(spark)
    stages.run_silver_stage(spark, edge_frame(spark), FEB, lake)
    stages.run_gold_stage(spark, lake, FEB)
    wh = _warehouse(spark, lake)
    old = [(2024, 2, 3, 9, 90.0, 10.0, 1.0, 1.0), (None, None, 4, 1, 5.0, 3.0, 0.0, 1.0)]
    wh.import_rows("daily_summary", spark.createDataFrame(old, DAILY_SCHEMA))
    find = warehouse.fs.find

    def fail(session, path):
        if step == "find" and not path.endswith("load=*"):
            return find(session, path)
        raise OSError("storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(warehouse.fs, step, fail)
        # Spark's own marker would complete the load before ours fails.
        spark.sparkContext._jsc.hadoopConfiguration().set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        try:
            with pytest.raises(OSError):
                wh.replace_month("daily_summary", FEB, lake)
        finally:
            spark.sparkContext._jsc.hadoopConfiguration().unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    for table in (wh.read("daily_summary"), spark.table(wh.table("daily_summary"))):
        assert sorted(rows_of_spark(table.select(*DAILY_SCHEMA.names)), key=repr) == sorted(old, key=repr)
    wh.replace_month("daily_summary", FEB, lake)
    for table in (wh.read("daily_summary"), spark.table(wh.table("daily_summary"))):
        assert table.count() == table.where("pickup_month = 2").count() == 5


def test_empty_delivery_gives_zero_reports_and_clears_the_month(spark):
    lake = new_lake(spark)
    stages.run_silver_stage(spark, edge_frame(spark), FEB, lake)
    empty = spark.createDataFrame([], RAW_WITH_PERIOD)
    r = stages.run_silver_stage(spark, empty, FEB, lake)
    assert r.bronze_report["total_rows"] == 0 and r.bronze_report["status"] == "PASSED"
    assert r.in_period_rows == 0 and lake.read_silver_month(FEB).count() == 0
    g = stages.run_gold_stage(spark, lake, FEB)
    assert g.rows == {"daily_summary": 0, "hourly_demand": 0}


def test_backfill_reads_drifted_deliveries(spark):
    """One month delivers passenger_count as bigint and spells a fee column differently."""
    lake = new_lake(spark)
    edge = edge_frame(spark)
    jan = (
        edge.withColumn("src_month", F.lit(1))
        .withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime") - F.expr("INTERVAL 31 DAYS"))
        .withColumn("tpep_dropoff_datetime", F.col("tpep_dropoff_datetime") - F.expr("INTERVAL 31 DAYS"))
    )
    land_deliveries(spark, edge, lake)
    drifted = (
        jan.withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
        .withColumnRenamed("Airport_fee", "airport_fee")
        .drop("cbd_congestion_fee")
    )
    land_deliveries(spark, drifted, lake)
    assert dict(lake.read_delivery(Period(2024, 1)).dtypes)["passenger_count"] == "bigint"
    done = stages.backfill(spark, edge.unionByName(jan), lake)
    assert sorted(done) == [Period(2024, 1), FEB]
    assert lake.read_silver_month(FEB).count() == 7
    # 1.9 passengers became bigint 1 in the drifted month, 0.9 became 0 and is dropped.
    assert lake.read_silver_month(Period(2024, 1)).count() > 0


def test_backfill_rerun_clears_emptied_month(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark)
    stages.backfill(spark, edge, lake)
    assert lake.read_silver_month(FEB).count() == 7
    # February is delivered again with only invalid rows; the test withdraws the
    # landing and run markers it created so that the month is processed again.
    os.remove(os.path.join(lake.bronze_dir(FEB), "_SUCCESS"))
    os.remove(os.path.join(lake.root, "_runs", "backfill", str(FEB), "_SUCCESS"))
    stages.backfill(spark, edge.where(F.col("passenger_count").isNull()), lake)
    assert lake.read_silver_month(FEB).count() == 0
    assert lake.read_gold_month("daily_summary", FEB).count() == 0
    assert lake.read_gold_month("hourly_demand", FEB).count() == 0


def test_undelivered_month_changes_nothing(spark):
    lake = new_lake(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), f"wh_{uuid.uuid4().hex[:8]}")
    edge = edge_frame(spark)
    stages.run_one_month(spark, edge, FEB, lake, wh)
    before = files_of(lake.root) | files_of(wh.root)
    with pytest.raises(FileNotFoundError):
        stages.run_one_month(spark, edge, Period(2023, 5), lake, wh)
    with pytest.raises(FileNotFoundError):
        stages.backfill(spark, edge, lake, [Period(2023, 5)])
    assert files_of(lake.root) | files_of(wh.root) == before


def test_delivered_file_without_marker_is_left_alone(spark):
    lake = new_lake(spark)
    edge = edge_frame(spark)
    folder = lake.bronze_dir(FEB)
    parts = tempfile.mkdtemp(prefix="delivery-")
    edge.limit(3).drop("src_year", "src_month").coalesce(1).write.mode("overwrite").parquet(parts)
    os.makedirs(folder)
    name = next(n for n in os.listdir(parts) if n.startswith("part-"))
    with open(f"{parts}/{name}", "rb") as src, open(f"{folder}/trips_2024-02.parquet", "wb") as dst:
        dst.write(src.read())
    before = files_of(folder)
    assert land_deliveries(spark, edge, lake).first().action == "skipped"
    stages.backfill(spark, edge, lake)
    assert files_of(folder) == before


def test_failing_daily_load_still_loads_hourly(spark, monkeypatch):
    lake = new_lake(spark)
    stages.run_one_month(spark, edge_frame(spark), FEB, lake)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), f"wh_{uuid.uuid4().hex[:8]}")
    plain = wh.replace_month

    def failing(mart, *rest):
        if mart == "daily_summary":
            raise RuntimeError("daily fails")
        return plain(mart, *rest)

    monkeypatch.setattr(wh, "replace_month", failing)
    with pytest.raises(RuntimeError, match="daily fails"):
        wh.load_all(FEB, lake)
    assert wh.read("hourly_demand").count() > 0
