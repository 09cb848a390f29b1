"""Corrected deliveries, refreshed months, zone versions and warehouse files. All rows are made up but for whole-table runs."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.conftest import check_against_sql, duck_for
from tests.rows import NAN, RAW_WITH_PERIOD, raw_row
from tripyard.operators.storage import outside_layout, warehouse_storage
from tripyard.operators.warehouse import Warehouse
from tripyard.operators.zone_history import read_changes, take_edition, trips_by_version, zone_versions
from tripyard.plans import corrections, lake as lake_jobs
from tripyard.plans.late import REFRESH_LATE_MONTHS_SQL, refresh_late_months, take_in_deliveries
from tripyard.plans.stages import backfill
from tripyard.schema import Period
from tripyard.session import new_run_dir
from tripyard.sources.lake import Lake

JAN, FEB = Period(2024, 1), Period(2024, 2)


def trip(pickup, src, total=10.0):
    return raw_row(pickup, pickup, 1.0, 2.0, 8.0, 1.0, total, src=(src.year, src.month))


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_WITH_PERIOD)


@pytest.fixture
def places(spark):
    run = new_run_dir(spark, "corrections-test")
    return Lake(spark, f"{run}/lake"), Warehouse(spark, f"{run}/warehouse")


def warehouse_trips(warehouse, mart="daily_summary"):
    return {r["pickup_month"]: r["n"] for r in warehouse.read(mart).groupBy("pickup_month").agg({"total_trips": "sum"}).toDF("pickup_month", "n").collect()}


JANUARY = [trip("2024-01-05 10:00:00", JAN), trip("2024-01-06 10:00:00", JAN, NAN)]
OLD = [trip("2024-02-05 10:00:00", FEB), trip("2024-02-05 10:00:00", FEB), trip("2024-02-07 10:00:00", FEB, None)]
NEW = [trip("2024-02-05 10:00:00", FEB), trip("2024-02-07 10:00:00", FEB, None), trip("2024-02-08 10:00:00", FEB), trip(None, FEB)]


def test_only_corrected_months_are_replaced(spark, places, monkeypatch):
    lake, warehouse = places
    backfill(spark, frame(spark, JANUARY + OLD), lake, warehouse=warehouse)
    untouched = {f for f in lake.read_own_silver([JAN]).inputFiles() + lake.read_delivery(JAN).inputFiles()}
    corrected = frame(spark, NEW[::-1] + JANUARY[::-1])

    def stop(*args):
        raise OSError("storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(corrections, "store_deliveries", stop)
        with pytest.raises(OSError):
            corrections.redeliver(corrected, lake, warehouse)
    assert lake.read_delivery(FEB).count() == 3
    # The stopped run is taken up again.
    report = [tuple(r) for r in corrections.redeliver(corrected, lake, warehouse).collect()]
    assert report == [(2024, 1, "kept", 0, 0, 2), (2024, 2, "replaced", 2, 1, 2)]
    assert lake.read_delivery(FEB).count() == 4
    assert warehouse_trips(warehouse) == warehouse_trips(warehouse, "hourly_demand") == {1: 2, 2: 2}
    assert untouched == {f for f in lake.read_own_silver([JAN]).inputFiles() + lake.read_delivery(JAN).inputFiles()}
    assert {r["action"] for r in corrections.redeliver(corrected, lake, warehouse).collect()} == {"kept"}


def test_months_that_gain_late_trips_are_refreshed(spark, places):
    lake, warehouse = places
    deliveries = frame(spark, [*JANUARY, *OLD, trip("2024-01-31 23:00:00", FEB, 5.0), trip("2023-12-31 23:00:00", JAN)])
    report = [tuple(r)[:6] for r in take_in_deliveries(deliveries, lake, warehouse).collect()]
    assert report == [(2024, 1, 2024, 1, 2, 2), (2024, 2, 2024, 1, 1, 3), (2024, 2, 2024, 2, 2, 2)]
    assert warehouse_trips(warehouse) == warehouse_trips(warehouse, "hourly_demand") == {1: 3, 2: 2}
    files = warehouse.read("daily_summary").inputFiles()
    assert take_in_deliveries(deliveries, lake, warehouse).count() == 0
    assert sorted(files) == sorted(warehouse.read("daily_summary").inputFiles())
    # Trips stored by a run that stopped before it refreshed the marts.
    lake.write_late(lake.read_own_silver([JAN]), FEB)
    take_in_deliveries(frame(spark, JANUARY), lake, warehouse)
    assert warehouse_trips(warehouse) == {1: 4, 2: 2}


def test_refreshed_months_of_all_deliveries(spark, sf0001):
    check_against_sql(refresh_late_months(spark, sf0001), duck_for(sf0001), REFRESH_LATE_MONTHS_SQL)


def zones(spark, *rows):
    return spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")


def test_zones_keep_their_versions(spark):
    path = f"{new_run_dir(spark, 'zones-test')}/history"
    one, two, three = (date(2024, m, 1) for m in (1, 2, 3))
    take_edition(zones(spark, (1, "A", "x", None), (2, "A", "y", "s"), (3, "B", "z", "s")), one, path)
    second = zones(spark, (1, "A", "x", None), (2, "A", "Y", "s"))
    take_edition(second, two, path)
    take_edition(second, two, path)
    take_edition(zones(spark, (1, "A", "x", None), (2, "A", "Y", "s"), (3, "B", "z", "s"), (3, "B", "zz", "s")), three, path)
    versions = zone_versions(read_changes(spark, path))
    pickups = [trip("2024-01-31 10:00:00", JAN), trip("2024-02-01 10:00:00", FEB)]
    assert sorted(map(tuple, trips_by_version(versions, frame(spark, pickups)).collect()), key=str) == [
        (1, "A", "x", None, one, None, 2),
        (2, "A", "Y", "s", two, None, 0),
        (2, "A", "y", "s", one, two, 0),
        (3, "B", "z", "s", one, two, 0),
        (3, "B", "z", "s", three, None, 0),
    ]
    with pytest.raises(ValueError):
        take_edition(second, two, path)


def test_a_corrected_edition_takes_its_changes_back(spark):
    path = f"{new_run_dir(spark, 'zones-test')}/history"
    take_edition(zones(spark, (1, "A", "x", None)), date(2024, 1, 1), path)
    take_edition(zones(spark, (1, "A", "wrong", None)), date(2024, 2, 1), path)
    take_edition(zones(spark, (1, "A", "x", None)), date(2024, 2, 1), path)
    assert [tuple(r) for r in zone_versions(read_changes(spark, path)).collect()] == [(1, "A", "x", None, date(2024, 1, 1), None)]


def test_warehouse_files_and_rows(spark):
    at = datetime(2024, 5, 1)
    folder = "warehouse/m/pickup_year={}/pickup_month={}"
    keys = [f"{folder.format(2024, 1)}/a", f"{folder.format(2024, '01')}/b", f"{folder.format(2024, 2)}/a", f"{folder.format(2024, 2)}/_SUCCESS",
            f"{folder.format(*['__HIVE_DEFAULT_PARTITION__'] * 2)}/a", "warehouse/m/stray", f"{folder.format(2024, 1)}/deeper/a", "silver/x/a"]
    objects = spark.createDataFrame([(k, 10, at) for k in keys], "object_key string, size_bytes long, last_modified timestamp_ntz")
    rows = [(2024, 1, NAN), (2024, 1, NAN), (2024, 3, 1.0), (None, None, None)]
    table = spark.createDataFrame(rows, "pickup_year int, pickup_month int, revenue double")
    found = Counter(tuple(r)[1:7] + (r["state"],) for r in warehouse_storage(objects, {"m": table}).collect())
    assert found == Counter([
        (2024, 1, 2, 1, 2, 20, "repeated"), (2024, 2, 0, 0, 1, 10, "left_over"), (2024, 3, 1, 0, 0, 0, "lost"), (None, None, 1, 0, 1, 10, "ok"),
    ])
    assert sorted(r["object_key"] for r in outside_layout(objects).collect()) == [f"{folder.format(2024, 1)}/deeper/a", "warehouse/m/stray"]


def test_warehouse_files_of_the_whole_listing(spark, sf0001):
    check_against_sql(lake_jobs.warehouse_storage_check(spark, sf0001), duck_for(sf0001), lake_jobs.WAREHOUSE_STORAGE_CHECK_SQL)
