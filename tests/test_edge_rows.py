"""Operators on hand-built edge rows: casts, filters, calendar, duration, reports, marts."""

import math

import pytest
from pyspark.sql import functions as F

from tests.rows import edge_frame
from tripyard.operators.clean import cast_project, clean_trips, in_period_trips
from tripyard.operators.marts import both_marts, daily_of, daily_summary, hourly_demand, hourly_of
from tripyard.operators.quality import quality_report


@pytest.fixture(scope="module")
def edge(spark):
    return edge_frame(spark)


def test_cast_truncates_and_keeps_rows(edge):
    typed = cast_project(edge).collect()
    assert len(typed) == 14
    assert [r.passenger_count for r in typed][2:5] == [1, 0, None]
    assert typed[9].trip_distance != typed[9].trip_distance  # NaN survives the cast


def test_clean_rows(edge):
    rows = clean_trips(edge).collect()
    assert len(rows) == 9
    by_pickup = {(r.tpep_pickup_datetime, r.trip_duration_minutes) for r in rows}
    durations = sorted((r.trip_duration_minutes for r in rows if r.trip_duration_minutes is not None))
    assert durations == [-5.0, 0.02, 10.0, 10.0, 15.0, 15.0, 20.33]
    assert sum(1 for r in rows if r.trip_duration_minutes is None) == 2
    sat = [r for r in rows if r.pickup_dayofweek == 7]
    assert len(sat) == 1 and sat[0].pickup_hour == 23 and sat[0].passenger_count == 1
    null_pickup = [r for r in rows if r.tpep_pickup_datetime is None][0]
    assert null_pickup.pickup_date is None and null_pickup.pickup_year is None and null_pickup.pickup_hour is None
    assert len(by_pickup) == 8  # the repeated row stays


def _report(df, layer):
    return quality_report(df, layer).first()


def test_bronze_report(edge):
    r = _report(edge.drop("src_year", "src_month"), "Bronze")
    assert r.total_rows == 14
    assert r.null_counts == {
        "tpep_pickup_datetime": 1, "tpep_dropoff_datetime": 1, "passenger_count": 1,
        "trip_distance": 1, "fare_amount": 1, "total_amount": 0,
    }
    assert (r.negative_total, r.negative_duration, r.nonpositive_distance) == (1, None, 1)
    assert r.status == "WARNINGS"


def test_silver_reports(edge):
    clean = clean_trips(edge)
    r = _report(clean, "Silver")
    assert r.total_rows == 9
    assert r.null_counts == {
        "pickup_date": 1, "pickup_year": 1, "pickup_month": 1, "passenger_count": 0,
        "trip_distance": 1, "total_amount": 0, "trip_duration_minutes": 2,
    }
    assert (r.negative_total, r.negative_duration, r.nonpositive_distance) == (0, 1, 0)
    stored = _report(in_period_trips(edge), "Silver")
    assert stored.total_rows == 7
    assert {k: v for k, v in stored.null_counts.items() if v} == {"trip_distance": 1, "trip_duration_minutes": 1}
    assert stored.negative_duration == 1 and stored.status == "WARNINGS"


EXPECTED_DAILY = {
    1: (3, 44.0, 13.4433, 2.0, 1.3333),
    2: (2, 16.0, -5.0, 0.5, 2.0),
    5: (1, 3.0, 0.02, 0.0, 1.0),
    7: (1, 18.0, 15.0, 3.0, 1.0),
}


def _check_daily(rows):
    got = {r.pickup_dayofweek: r for r in rows}
    assert set(got) == set(EXPECTED_DAILY)
    for dow, (n, rev, dur, tip, pax) in EXPECTED_DAILY.items():
        r = got[dow]
        assert (r.pickup_year, r.pickup_month, r.total_trips) == (2024, 2, n)
        for v, e in ((r.total_revenue, rev), (r.avg_trip_duration_min, dur), (r.avg_tip_amount, tip), (r.avg_passengers, pax)):
            assert math.isclose(v, e, abs_tol=5e-5)


def test_daily_mart(edge):
    _check_daily(daily_summary(in_period_trips(edge)).collect())


def test_hourly_mart(edge):
    rows = hourly_demand(in_period_trips(edge)).collect()
    assert sorted((r.pickup_dayofweek, r.pickup_hour, r.total_trips) for r in rows) == [
        (1, 8, 3), (2, 10, 2), (5, 12, 1), (7, 23, 1)
    ]


def test_one_pass_marts_equal_direct_marts(edge):
    trips = in_period_trips(edge)
    sets = both_marts(trips)
    _check_daily(daily_of(sets).collect())
    assert sorted(map(tuple, hourly_of(sets).collect())) == sorted(map(tuple, hourly_demand(trips).collect()))


def test_nan_total_makes_group_revenue_nan(spark):
    from tests.rows import RAW_WITH_PERIOD, raw_row

    rows = [
        raw_row("2024-02-04 08:00:00", "2024-02-04 08:10:00", 1.0, 2.0, 10.0, 2.0, float("nan")),
        raw_row("2024-02-04 09:00:00", "2024-02-04 09:10:00", 1.0, 2.0, 10.0, 2.0, 5.0),
    ]
    df = spark.createDataFrame(rows, RAW_WITH_PERIOD)
    out = daily_summary(in_period_trips(df)).first()
    assert out.total_trips == 2 and math.isnan(out.total_revenue)


def test_range_only_report_passes(spark):
    from tests.rows import RAW_WITH_PERIOD, raw_row

    df = spark.createDataFrame(
        [raw_row("2024-02-05 10:00:00", "2024-02-05 09:55:00", 1.0, 1.0, 6.0, 1.0, 7.0)], RAW_WITH_PERIOD
    )
    r = _report(clean_trips(df), "Silver")
    assert r.status == "PASSED" and r.negative_duration == 1


def test_missing_column_and_empty_input_pass(spark, edge):
    empty = edge.limit(0).drop("total_amount")
    r = quality_report(empty, "Silver", critical_columns=["total_amount", "trip_distance"]).first()
    assert r.total_rows == 0 and r.status == "PASSED"
    assert r.missing_columns == ["total_amount"] and r.null_counts == {"trip_distance": 0}
    none = quality_report(edge, "Bronze", critical_columns=[]).first()
    assert none.status == "PASSED" and none.null_counts == {}


def test_column_names_match_case_sensitively(edge):
    r = quality_report(edge, "Bronze", critical_columns=["airport_fee", "Airport_fee"]).first()
    assert r.missing_columns == ["airport_fee"] and list(r.null_counts) == ["Airport_fee"]


def test_clock_change_follows_session_zone(spark):
    from tests.rows import RAW_WITH_PERIOD, raw_row

    df = spark.createDataFrame(
        [raw_row("2024-03-10 01:50:00", "2024-03-10 03:10:00", 1.0, 1.0, 6.0, 1.0, 7.0, src=(2024, 3))],
        RAW_WITH_PERIOD,
    )
    assert clean_trips(df).first().trip_duration_minutes == 80.0
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert clean_trips(df).first().trip_duration_minutes == 20.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_python_evaluation_in_cleaning(edge):
    plan = clean_trips(edge)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
