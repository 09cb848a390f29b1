"""Profiles checked against plain statements of their rules on random rows."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import RAW_WITH_PERIOD, raw_row
from tripyard.functions.text import WHITE_SPACE
from tripyard.operators.profiles import store_and_forward_share, voided_trip_pairs

PROPS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

padding = st.text(alphabet=WHITE_SPACE, max_size=3)
flags = st.one_of(
    st.none(),
    st.tuples(padding, st.sampled_from(["Y", "y", "N", "n", "x", "", "Y N"]), padding).map(lambda t: t[0] + t[1] + t[2]),
)


@PROPS
@given(rows=st.lists(st.tuples(st.sampled_from([1, 2, None]), flags), min_size=1, max_size=30))
def test_flags_ignore_case_and_surrounding_space(spark, rows):
    raw = [raw_row("2024-02-04 08:00:00", "2024-02-04 08:10:00", 1.0, 1.0, 5.0, 0.0, 5.0, vendor=v, flag=f) for v, f in rows]
    got = {r.VendorID: (r.flagged, r.unflagged, r.missing, r.other) for r in
           store_and_forward_share(spark.createDataFrame(raw, RAW_WITH_PERIOD)).collect()}
    want = {}
    for v, f in rows:
        c = list(want.get(v, (0, 0, 0, 0)))
        norm = None if f is None else f.strip(WHITE_SPACE).upper()
        c[0 if norm == "Y" else 1 if norm == "N" else 2 if norm is None else 3] += 1
        want[v] = tuple(c)
    assert got == want


stamp = st.sampled_from([None, datetime(2024, 2, 4, 8, 0), datetime(2024, 2, 4, 9, 30)])
money = st.sampled_from([None, 5.0, -5.0, 7.5, -7.5, 0.0, float("nan")])
trip = st.tuples(st.sampled_from([1, 2, None]), stamp, money, st.sampled_from([(2024, 2), (2024, 3)]))


@PROPS
@given(rows=st.lists(trip, min_size=1, max_size=30))
def test_void_matching_matches_nested_loop(spark, rows):
    raw = []
    for vendor, pickup, total, src in rows:
        drop = None if pickup is None else (pickup + timedelta(minutes=10)).strftime("%Y-%m-%d %H:%M:%S")
        pick = None if pickup is None else pickup.strftime("%Y-%m-%d %H:%M:%S")
        raw.append(raw_row(pick, drop, 1.0, 1.0, total, 0.0, total, src=src, vendor=vendor))
    got = {(r.src_year, r.src_month): (r.void_rows, r.matched_voids, r.unmatched_voids, r.voided_amount)
           for r in voided_trip_pairs(spark.createDataFrame(raw, RAW_WITH_PERIOD)).collect()}

    def ident(r):
        return (r[0], r[1], r[2], r[3], r[4], r[9], r[10])  # period, vendor, times, zones

    want = {}
    for r in raw:
        period = (r[0], r[1])
        voids, matched, amount = want.get(period, (0, 0, 0.0))[0], want.get(period, (0, 0, 0.0))[1], want.get(period, (0, 0, 0.0))[2]
        total = r[18]
        if total is not None and total < 0:
            voids += 1
            amount += total
            if all(x is not None for x in ident(r)) and any(
                ident(o) == ident(r) and o[18] is not None and o[18] == -total for o in raw
            ):
                matched += 1
        want[period] = (voids, matched, amount)
    assert set(got) == set(want)
    for k, (voids, matched, amount) in want.items():
        assert got[k][:3] == (voids, matched, voids - matched)
        assert abs(got[k][3] - amount) < 1e-9
