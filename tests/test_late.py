"""Late trips join their month, whatever the order of deliveries. All trips are made up."""

import itertools

import pytest

from tests.conftest import check_against_sql
from tests.rows import RAW_WITH_PERIOD, raw_row
from tripyard.operators.landing import period_filter
from tripyard.plans.late import SILVER_MERGE_LATE_SQL, merge_delivery, silver_merge_late
from tripyard.plans.stages import run_gold_stage, run_silver_stage
from tripyard.schema import Period
from tripyard.session import new_run_dir
from tripyard.sources.lake import Lake

JAN, FEB, MAR = (Period(2024, m) for m in (1, 2, 3))


def trip(pickup, src, total=10.0):
    return raw_row(pickup, pickup, 1.0, 2.0, 8.0, 1.0, total, src=(src.year, src.month))


ROWS = [
    trip("2024-01-05 10:00:00", JAN),
    trip("2024-01-31 23:59:00", FEB, 11.0),
    trip("2024-01-31 23:59:00", FEB, 11.0),
    trip("2024-02-10 08:00:00", FEB),
    trip("2024-02-10 08:00:00", JAN),  # early, and equal to a trip that February has
    trip("2024-03-01 00:00:00", FEB),
    trip("2024-03-02 00:00:00", MAR, float("nan")),
    trip("2002-12-31 00:00:00", MAR),  # no delivery covers this month
    trip(None, MAR),
    trip("2024-03-02 00:00:00", MAR, -1.0),  # not a valid trip
]


@pytest.fixture
def deliveries(spark):
    return spark.createDataFrame(ROWS, RAW_WITH_PERIOD)


def merged(spark, deliveries, order):
    lake = Lake(spark, new_run_dir(spark, "late-test"))
    results = [merge_delivery(deliveries.where(period_filter([p])), p, lake, [JAN, FEB, MAR]) for p in order]
    return lake, results


def stored(lake):
    return sorted((str(r["tpep_pickup_datetime"]), str(r["total_amount"])) for r in lake.read_silver().collect())


def test_any_order_and_repeats_give_the_same_trips(spark, deliveries):
    orders = [*itertools.permutations([JAN, FEB, MAR])][::2] + [(FEB, JAN, FEB, MAR, JAN)]
    found = [stored(merged(spark, deliveries, order)[0]) for order in orders]
    assert all(f == found[0] for f in found) and len(found[0]) == 7
    assert sum(t == "2024-01-31 23:59:00" for t, _ in found[0]) == 2


def test_months_that_gained_trips_are_reported(spark, deliveries):
    _, (jan, feb, again, mar) = merged(spark, deliveries, [JAN, FEB, FEB, MAR])
    assert jan.gained == {JAN: 1, FEB: 1} and jan.not_stored == 0
    assert feb.gained == {JAN: 2, FEB: 1, MAR: 1}
    assert again.gained == {}
    assert mar.gained == {MAR: 1} and mar.not_stored == 2


def test_silver_stage_keeps_late_trips_and_gold_counts_them(spark, deliveries):
    lake, _ = merged(spark, deliveries, [JAN, FEB, MAR])
    before = stored(lake)
    run_silver_stage(spark, deliveries.where(period_filter([JAN])), JAN, lake)
    assert stored(lake) == before
    run_gold_stage(spark, lake, JAN)
    assert sum(r["total_trips"] for r in lake.read_gold_month("daily_summary", JAN).collect()) == 3


def test_a_corrected_delivery_takes_its_late_trips_back(spark, deliveries):
    lake, _ = merged(spark, deliveries, [JAN, FEB, MAR])
    corrected = deliveries.where(period_filter([FEB])).where("month(tpep_pickup_datetime) = 2")
    result = merge_delivery(corrected, FEB, lake, [JAN, FEB, MAR])
    assert result.gained == {JAN: -2, MAR: -1}
    assert lake.read_silver_month(JAN).count() == 1 and lake.read_silver_month(FEB).count() == 2


def test_whole_table(spark, sf0001):
    from tests.conftest import duck_for

    check_against_sql(silver_merge_late(spark, sf0001), duck_for(sf0001), SILVER_MERGE_LATE_SQL)
