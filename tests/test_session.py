"""Jobs do not depend on the caller's session time zone; periods are validated."""

import pytest

from tests.conftest import assert_same_rows, rows_of_spark
from tripyard.plans import marts, profiles
from tripyard.schema import Period


def test_jobs_read_trip_times_as_utc_whatever_the_session_zone(spark, sf0001):
    utc = rows_of_spark(profiles.trip_duration(spark, sf0001))
    daily = rows_of_spark(marts.daily_summary(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(rows_of_spark(profiles.trip_duration(spark, sf0001)), utc)
        assert_same_rows(rows_of_spark(marts.daily_summary(spark, sf0001)), daily)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_period_validation_and_arithmetic():
    assert Period.parse("2025-01") == Period(2025, 1) == Period.parse(" 2025-1 ")
    assert str(Period(2024, 7)) == "2024-07"
    assert Period(2025, 1).previous() == Period(2024, 12) and Period(2024, 12).next() == Period(2025, 1)
    for bad in ("2025-13", "2025/01", "25-01", ""):
        with pytest.raises(ValueError):
            Period.parse(bad)
    with pytest.raises(ValueError):
        Period(2025, 0)
    with pytest.raises(TypeError):
        Period("2025", 1)
