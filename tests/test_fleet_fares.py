"""Taxis in use and usual fares, against plain loops. All trips are made up but for whole-table runs."""

import math
import random
from datetime import datetime, timedelta

from tests.conftest import check_against_sql, duck_for
from tests.rows import NAN, RAW_WITH_PERIOD, raw_row
from tripyard.operators.fares import expected_fares, learn_fares
from tripyard.operators.fleet import fleet_in_use
from tripyard.plans import demand


def trip(start, end, src=(2024, 2), **more):
    text = lambda t: t and t.isoformat(" ")
    return raw_row(text(start), text(end), 1.0, 2.0, 8.0, 1.0, 10.0, src=src, **more)


def test_fleet_equals_a_loop_over_all_instants(spark):
    rng = random.Random(3)
    first = datetime(2024, 2, 1)
    spans = []
    for _ in range(150):
        start = first + timedelta(minutes=rng.randrange(0, 29 * 24 * 60, 30))
        spans.append((start, start + timedelta(minutes=rng.choice([-10, 0, 30, 60, 90, 3000, 50000]))))
    spans += [(first, first + timedelta(microseconds=1)), (first, None), (datetime(2024, 5, 3, 10), datetime(2024, 5, 3, 10, 0, 0, 5))]
    spans += spans[:3]
    rows = [trip(a, b, (a.year, a.month)) for a, b in spans]
    found = {(r["date"], r["hour"]): (r["peak_trips"], r["avg_trips"]) for r in fleet_in_use(spark.createDataFrame(rows, RAW_WITH_PERIOD)).collect()}

    spans = [(a, b) for a, b in spans if b and b > a]
    assert len(found) == (29 + 31) * 24
    for (date, hour), (peak, average) in found.items():
        h = datetime(date.year, date.month, date.day, hour)
        end = h + timedelta(hours=1)
        here = [(max(a, h), min(b, end)) for a, b in spans if a < end and b > h]
        assert peak == max((sum(a <= t < b for a, b in here) for t, _ in here), default=0)
        assert math.isclose(average, sum((b - a).total_seconds() for a, b in here) / 3600, abs_tol=1e-9) and peak >= average


def test_fleet_of_no_trips(spark):
    assert fleet_in_use(spark.createDataFrame([], RAW_WITH_PERIOD)).count() == 0


def test_fleet_of_the_whole_table(spark, sf0001):
    check_against_sql(demand.fleet_in_use(spark, sf0001), duck_for(sf0001), demand.FLEET_IN_USE_SQL)


def priced(miles, minutes, fare, rate=1.0):
    start = datetime(2024, 2, 5, 9)
    end = None if minutes is None else start + timedelta(minutes=minutes)
    more = {"trip_distance": miles, "fare_amount": fare, "RatecodeID": rate}
    return trip(start, end, extra=more)


def test_fares_follow_distance_duration_and_rate(spark):
    rng = random.Random(5)
    known = []
    for _ in range(400):
        miles, minutes = rng.uniform(0.5, 9), rng.randrange(3, 50)
        known += [priced(miles, minutes, 4 + 2 * miles + 0.5 * minutes), priced(miles, minutes, 52.0, 2.0), priced(miles, minutes, 9.0, None)]
    known += [priced(3.0, 10, NAN), priced(NAN, 10, 8.0), priced(90000.0, 10, 8.0), priced(3.0, 10, math.inf)]
    model = learn_fares(spark.createDataFrame(known, RAW_WITH_PERIOD))
    new = [priced(4.0, 20, f) for f in (22.0, 900.0, NAN, None)] + [
        priced(4.0, 20, 1.0, 2.0), priced(4.0, 20, 1.0, None), priced(4.0, 20, 1.0, 77.0),
        priced(NAN, None, 1.0), priced(math.inf, -5, 1.0), priced(90000.0, 6000, 1.0)]
    found = [r["expected_fare"] for r in expected_fares(spark.createDataFrame(new, RAW_WITH_PERIOD).coalesce(1), model).collect()]
    assert all(math.isclose(f, 22.0, abs_tol=1e-6) for f in found if abs(f - 22) < 1) and len(found) == len(new)
    assert sum(math.isclose(f, 22.0, abs_tol=1e-6) for f in found) >= 4
    assert sum(math.isclose(f, 52.0) for f in found) == 1 and sum(math.isclose(f, 9.0) for f in found) == 1
    assert all(0 <= f < 100 for f in found)


def test_fares_without_earlier_trips_are_zero(spark):
    none = learn_fares(spark.createDataFrame([], RAW_WITH_PERIOD))
    assert [r["expected_fare"] for r in expected_fares(spark.createDataFrame([priced(2.0, 9, 5.0)], RAW_WITH_PERIOD), none).collect()] == [0.0]


def test_fares_beat_the_median_of_their_rate(spark, sf001):
    rows = [r for r in demand.fare_estimate(spark, sf001).collect() if r["fare_amount"] is not None and math.isfinite(r["fare_amount"])]
    medians = {}
    for r in rows:
        medians.setdefault(r["RatecodeID"], []).append(r["fare_amount"])
    medians = {k: sorted(v)[len(v) // 2] for k, v in medians.items()}
    plain = sum(abs(r["fare_amount"] - medians[r["RatecodeID"]]) for r in rows)
    assert rows and sum(abs(r["fare_amount"] - r["expected_fare"]) for r in rows) <= plain / 2
