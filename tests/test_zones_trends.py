import pytest
from pyspark.sql import functions as F

from tests.conftest import check_against_sql
from tripyard.plans import marts as M
from tripyard.plans import zones as Z

CASES = [
    (Z.top_pickup_zones, Z.TOP_PICKUP_ZONES_SQL),
    (Z.borough_hourly_demand, Z.BOROUGH_HOURLY_DEMAND_SQL),
    (Z.od_flows, Z.OD_FLOWS_SQL),
    (Z.airport_pickups, Z.AIRPORT_PICKUPS_SQL),
    (Z.unknown_zone_trips, Z.UNKNOWN_ZONE_TRIPS_SQL),
    (Z.hot_zone_daily_share, Z.HOT_ZONE_DAILY_SHARE_SQL),
    (Z.zone_pair_durations, Z.ZONE_PAIR_DURATIONS_SQL),
    (Z.zone_dimension, Z.ZONE_DIMENSION_SQL),
    (M.mart_reconcile, M.MART_RECONCILE_SQL),
    (M.warehouse_drift, M.WAREHOUSE_DRIFT_SQL),
    (M.busiest_hour_per_weekday, M.BUSIEST_HOUR_PER_WEEKDAY_SQL),
    (M.rolling_7day_trips, M.ROLLING_7DAY_TRIPS_SQL),
    (M.monthly_kpis, M.MONTHLY_KPIS_SQL),
    (M.distance_histogram, M.DISTANCE_HISTOGRAM_SQL),
    (M.tip_rate_by_hour, M.TIP_RATE_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    check_against_sql(job(spark, sf001), duck001, sql)


def test_duration_quantiles_within_rank_error(spark, sf001, duck001):
    """Each approximate quantile is a real value whose rank is within 1% of the exact rank."""
    got = {r.pickup_hour: r for r in M.duration_quantiles_approx(spark, sf001).collect()}
    from tripyard.plans.sql import CLEAN_TRIPS_CTE

    rows = duck001.execute(
        CLEAN_TRIPS_CTE + "SELECT pickup_hour, list(trip_duration_minutes ORDER BY trip_duration_minutes) "
        "FROM in_period WHERE trip_duration_minutes IS NOT NULL GROUP BY pickup_hour"
    ).fetchall()
    assert len(rows) == len(got)
    for hour, values in rows:
        n = len(values)
        r = got[hour]
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_od_pairs_within_five_percent(spark, sf001, duck001):
    from tripyard.plans.sql import CLEAN_TRIPS_CTE

    exact = dict(
        ((y, m), (t, p))
        for y, m, t, p in duck001.execute(
            CLEAN_TRIPS_CTE + "SELECT pickup_year, pickup_month, count(*), "
            "count(DISTINCT (coalesce(PULocationID, -1), coalesce(DOLocationID, -1))) "
            "FROM in_period GROUP BY ALL"
        ).fetchall()
    )
    got = M.distinct_od_pairs_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, pairs = exact[(r.pickup_year, r.pickup_month)]
        assert r.trips == trips
        assert abs(r.od_pairs - pairs) <= 0.05 * pairs


def test_zone_dimension_rows(spark, sf001, duck001):
    dim = Z.zone_dimension(spark, sf001)
    rows = dim.collect()
    ids = [r.location_id for r in rows]
    assert len(ids) == len(set(ids))
    listed = [r for r in rows if r.is_listed]
    assert len(listed) == duck001.execute("SELECT count(*) FROM taxi_zones").fetchall()[0][0]
    unlisted = {r.location_id for r in rows if not r.is_listed}
    expected = {
        x
        for (x,) in duck001.execute(
            "SELECT DISTINCT id FROM (SELECT PULocationID id FROM trip_records UNION ALL "
            "SELECT DOLocationID FROM trip_records) WHERE id IS NOT NULL "
            "AND id NOT IN (SELECT LocationID FROM taxi_zones)"
        ).fetchall()
    }
    assert unlisted == expected
    for r in rows:
        if r.zone_name is not None:
            assert r.zone_name == " ".join(r.zone_name.split())
        if not r.is_listed:
            assert r.borough == "Unmatched" and r.zone_name is None and not r.name_clash
    names = [r.zone_name.lower() for r in rows if r.zone_name is not None]
    for r in rows:
        if r.zone_name is not None:
            assert r.name_clash == (names.count(r.zone_name.lower()) > 1)


ZONES = [(1, "East", "Port", "Airports"), (2, "West", "Park", None)]
TRIPS = "pickup_year int, pickup_month int, pickup_hour int, PULocationID long, DOLocationID long, total_amount double, trip_distance double, trip_duration_minutes double"


def small_trips(spark):
    nan = float("nan")
    rows = [
        (2025, 1, 8, 1, 2, 10.0, 2.0, 4.0),
        (2025, 1, 8, 1, 2, 30.0, nan, 8.0),
        (2025, 1, 9, 2, 1, 5.0, 1.0, None),
        (2025, 1, 9, None, 99, 7.0, 1.0, 6.0),
    ]
    zones = spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string, service_zone string")
    return spark.createDataFrame(rows, TRIPS), zones


def test_zone_reports_on_known_rows(spark):
    from tripyard.operators import zones as z

    trips, zones = small_trips(spark)
    assert {tuple(r)[2:] for r in z.borough_hourly_demand(trips, zones).collect()} == {
        ("East", 8, 2, 40.0), ("West", 9, 1, 5.0), ("Unmatched", 9, 1, 7.0)
    }
    assert {tuple(r)[2:] for r in z.od_flows(trips, zones).collect()} == {
        ("East", "West", 2, 40.0, 6.0), ("West", "East", 1, 5.0, None), ("Unmatched", "Unmatched", 1, 7.0, 6.0)
    }
    assert [tuple(r)[2:] for r in z.airport_pickups(trips, zones).collect()] == [(2, 4, 0.5, 20.0, 2.0)]
    assert {tuple(r)[2:] for r in z.top_pickup_zones(trips, zones, 2).collect()} == {
        (1, 1, "East", "Port", 2), (2, 2, "West", "Park", 1)
    }
    assert {tuple(r) for r in z.unknown_zone_trips(trips, zones).collect()} == {(None, 1, 0), (99, 0, 1)}
    assert {(r.location_id, r.is_listed, r.name_clash) for r in z.zone_dimension(zones, trips).collect()} == {
        (1, True, False), (2, True, False), (99, False, False)
    }


def test_distinct_pairs_tell_nulls_apart(spark):
    from tripyard.operators.trends import distinct_od_pairs

    rows = [(2025, 1, k, None) for k in range(199)] + [(2025, 1, None, k) for k in range(199)]
    trips = spark.createDataFrame(rows, "pickup_year int, pickup_month int, PULocationID long, DOLocationID long")
    assert abs(distinct_od_pairs(trips).first().od_pairs - 398) <= 20
