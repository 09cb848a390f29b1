"""Packed Silver months, rejected rows, net revenue and forecasts. All trips are made up but for whole-table runs."""

import random
from collections import Counter

import pytest

from tests.conftest import check_against_sql, duck_for
from tests.rows import EDGE_ROWS, NAN, RAW_WITH_PERIOD, edge_frame, raw_row
from tripyard.operators import compaction
from tripyard.operators.clean import in_period_trips
from tripyard.operators.forecast import demand_forecast
from tripyard.operators.quarantine import quarantine, quarantined, read_quarantine
from tripyard.operators.revenue import net_revenue
from tripyard.plans import demand, upkeep
from tripyard.schema import SILVER_COLUMNS, Period
from tripyard.session import new_run_dir
from tripyard.sources import fs
from tripyard.sources.lake import Lake

FEB = Period(2024, 2)


def silver(spark, files):
    lake = Lake(spark, new_run_dir(spark, "upkeep-test"))
    lake.write_silver(in_period_trips(edge_frame(spark)).select(*SILVER_COLUMNS).repartition(files))
    return lake


def rows(lake):
    return Counter(map(str, lake.read_silver().collect()))


def test_packing_changes_no_row(spark):
    lake = silver(spark, 5)
    before = rows(lake)
    (first,) = compaction.compact_silver(lake, [FEB]).collect()
    assert rows(lake) == before and first["silver_rows"] == sum(before.values())
    assert first["files_before"] > 1 == first["files_after"] and first["bytes_after"] > 0
    (second,) = compaction.compact_silver(lake, [FEB]).collect()
    assert (second["files_before"], second["files_after"]) == (1, 1) and rows(lake) == before


def test_each_packed_file_has_a_task_of_its_own(spark, monkeypatch):
    lake = Lake(spark, new_run_dir(spark, "upkeep-test"))
    trips = [
        raw_row(f"2024-{m:02d}-{d:02d} 10:00:00", None, 1.0, 1.0, 1.0, 0.0, 1.0, src=(2024, m), pu=z)
        for m in (2, 3) for d in range(1, 29) for z in (1, 2, 3)
    ]
    lake.write_silver(in_period_trips(spark.createDataFrame(trips, RAW_WITH_PERIOD)).select(*SILVER_COLUMNS).repartition(6))
    months, packed, replace = [FEB, Period(2024, 3)], [], compaction.replace_partitions
    before = rows(lake)

    def seen(copy, *args):
        packed.extend(copy.inputFiles())
        replace(copy, *args)

    monkeypatch.setattr(compaction, "replace_partitions", seen)
    size = min(sum(fs.data_files(spark, lake.silver_dir(p))) for p in months)
    compaction.compact_silver(lake, months, size // 3)
    assert len(packed) == 6 and len({f.split("/part-")[1][:5] for f in packed}) == 6
    assert rows(lake) == before


def test_first_files_come_from_more_tasks_as_the_input_grows(spark, sf0001, tmp_path):
    deliveries = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    deliveries.repartition(3).write.parquet(f"{tmp_path}/trip_records.parquet")
    readers = spark.read.parquet(f"{tmp_path}/trip_records.parquet").rdd.getNumPartitions()
    found = upkeep.silver_compact(spark, str(tmp_path)).collect()
    assert readers > 1 and max(r["files_before"] for r in found) == upkeep.FILES_PER_MONTH * readers


@pytest.mark.parametrize("step", ["replace_partitions", "_contents"])
def test_old_rows_stay_when_packing_fails(spark, monkeypatch, step):
    lake = silver(spark, 5)
    before, contents = rows(lake), compaction._contents

    def fail(trips, *args):
        found = contents(trips) if step == "_contents" else None
        if found and "packed-silver" not in str(trips.inputFiles()[0]):
            return found
        if found:
            return {p: (n - 1, *rest) for p, (n, *rest) in found.items()}
        raise OSError("storage is gone")

    monkeypatch.setattr(compaction, step, fail)
    with pytest.raises((OSError, RuntimeError)):
        compaction.compact_silver(lake, [FEB])
    assert rows(lake) == before


def test_rejected_and_stored_rows_add_up(spark):
    raw = edge_frame(spark)
    assert quarantined(raw).count() + in_period_trips(raw).count() == len(EDGE_ROWS)
    lake = Lake(spark, new_run_dir(spark, "quarantine-test"))
    march = spark.createDataFrame([raw_row(None, None, None, NAN, 1.0, 0.0, -1.0, src=(2024, 3))], RAW_WITH_PERIOD)
    schema = quarantined(raw).schema
    for _ in range(2):
        quarantine(raw.unionByName(march), lake)
        found = read_quarantine(lake, schema).collect()
        assert len(found) == quarantined(raw).count() + 1
    assert [r["reasons"] for r in found if r["src_month"] == 3] == [["passenger_count", "total_amount", "pickup_month"]]
    valid = spark.createDataFrame([raw_row("2024-03-01 00:00:00", None, 1.0, 1.0, 1.0, 0.0, 1.0, src=(2024, 3))], RAW_WITH_PERIOD)
    quarantine(valid, lake)
    assert {r["src_month"] for r in read_quarantine(lake, schema).collect()} == {2}


def test_each_void_cancels_one_trip(spark):
    rnd, raw = random.Random(4), []
    for _ in range(400):
        total = rnd.choice([5.0, 6.0, NAN, -5.0, -6.0])
        pickup = rnd.choice(["2024-02-01 10:00:00", "2024-02-01 11:00:00", "2024-01-31 10:00:00"])
        raw.append(raw_row(pickup, rnd.choice([pickup, None]), 1.0, 1.0, 1.0, 0.0, total, vendor=rnd.choice([1, 2]), pu=rnd.choice([3, None])))
    left = Counter((r[2:5], r[9:11], -r[18]) for r in raw if r[18] < 0 and None not in (r[3], r[4], r[9]))
    trips = [r for r in raw if not r[18] <= 0 and r[3].month == 2]
    cancelled = 0
    for r in trips:
        key = (r[2:5], r[9:11], r[18])
        if left[key] > 0:
            left[key] -= 1
            cancelled += 1
    (found,) = net_revenue(spark.createDataFrame(raw, RAW_WITH_PERIOD)).collect()
    assert (found["gross_trips"], found["cancelled_trips"], found["net_trips"]) == (len(trips), cancelled, len(trips) - cancelled)
    assert cancelled and found["net_revenue"] != found["net_revenue"]


def test_forecast_learns_from_earlier_months_only(spark, sf0001):
    deliveries = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    month = Period(2025, 5)
    found = demand_forecast(deliveries, month).collect()
    again = demand_forecast(deliveries.where("src_year * 12 + src_month <= 2025 * 12 + 4"), month).collect()
    key = lambda r: (r["pickup_date"], r["pickup_hour"])
    assert {key(r): round(r["expected_trips"], 9) for r in found} == {key(r): round(r["expected_trips"], 9) for r in again}
    assert len(found) == 31 * 24 and all(r["actual_trips"] == 0 for r in again)
    assert {r["expected_trips"] for r in demand_forecast(deliveries.limit(0), month).collect()} == {0.0}


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_forecast_is_as_good_as_the_plain_one(spark, request, scale):
    root = request.getfixturevalue(scale)
    plain = duck_for(root).execute(demand.PLAIN_FORECAST_SQL).fetchall()
    found = {(r[0], r[1]): r for r in demand.demand_forecast(spark, root).collect()}
    assert len(plain) == len(found) == 720
    assert all(found[d, h]["actual_trips"] == n and found[d, h]["expected_trips"] >= 0 for d, h, _, n in plain)
    error = sum((r["expected_trips"] - r["actual_trips"]) ** 2 for r in found.values())
    usual = sum((mean - n) ** 2 for *_, mean, n in plain)
    assert error < 1.05 * usual


def test_whole_tables(spark, sf0001):
    con = duck_for(sf0001)
    check_against_sql(upkeep.quarantine_trips(spark, sf0001), con, upkeep.QUARANTINE_TRIPS_SQL)
    check_against_sql(demand.net_revenue(spark, sf0001), con, demand.NET_REVENUE_SQL)
    packed = upkeep.silver_compact(spark, sf0001)
    assert all(r["files_after"] == 1 < r["files_before"] for r in packed.collect())
    check_against_sql(packed.select("pickup_year", "pickup_month", "silver_rows", "revenue"), con, upkeep.SILVER_COMPACT_SQL)
