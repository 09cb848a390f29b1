"""Cleaning checked against a plain-Python statement of its rules on random rows."""

import calendar
import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows, rows_of_spark
from tests.rows import RAW_WITH_PERIOD, raw_row
from tripyard.operators.clean import clean_trips

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

doubles = st.one_of(
    st.none(),
    st.sampled_from([0.0, -0.0, 0.9, 1.9, -1.5, 3e9, float("nan"), float("inf"), float("-inf")]),
    st.floats(min_value=-1e4, max_value=1e4, allow_nan=False),
)
ids = st.one_of(st.none(), st.integers(min_value=-(2**40), max_value=2**40), st.integers(min_value=0, max_value=300))
base = datetime(2024, 1, 1)
stamps = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=400 * 86400 * 10**6).map(lambda us: base + timedelta(microseconds=us)),
)


def to_int(v):
    if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))):
        return None
    t = math.trunc(v)
    return int(t) if INT_MIN <= t <= INT_MAX else None


def positive(v):
    return v is not None and (math.isnan(v) or v > 0)


def expected(r):
    vendor, pu_ts, do_ts, pax, dist, fare, tip, total, pu, do = r
    p = to_int(pax)
    if not (p is not None and p > 0 and positive(dist) and positive(total)):
        return None
    if pu_ts is None:
        cal = (None,) * 5
    else:
        cal = (pu_ts.date(), pu_ts.year, pu_ts.month, (pu_ts.weekday() + 1) % 7 + 1, pu_ts.hour)
    if pu_ts is None or do_ts is None:
        dur = None
    else:
        secs = calendar.timegm(do_ts.timetuple()) - calendar.timegm(pu_ts.timetuple())
        dur = float(Decimal(repr(secs / 60.0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return (to_int(vendor), pu_ts, do_ts, p, dist, to_int(pu), to_int(do), fare, tip, total) + cal + (dur,)


row = st.tuples(ids, stamps, stamps, doubles, doubles, doubles, doubles, doubles, ids, ids)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_clean_matches_rules(spark, rows):
    raw = [
        raw_row(None, None, pax, dist, fare, tip, total, vendor=v, pu=pu, do=do,
                extra={"tpep_pickup_datetime": a, "tpep_dropoff_datetime": b})
        for v, a, b, pax, dist, fare, tip, total, pu, do in rows
    ]
    got = rows_of_spark(clean_trips(spark.createDataFrame(raw, RAW_WITH_PERIOD)))
    want = [e for e in (expected(r) for r in rows) if e is not None]
    assert_same_rows(got, want)
