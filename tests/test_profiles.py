import pytest

from tests.conftest import check_against_sql
from tripyard.plans import profiles as P

CASES = [
    (P.cast_project, P.CAST_PROJECT_SQL),
    (P.valid_trips, P.VALID_TRIPS_SQL),
    (P.clean_trips, P.CLEAN_TRIPS_SQL),
    (P.pickup_calendar, P.PICKUP_CALENDAR_SQL),
    (P.trip_duration, P.TRIP_DURATION_SQL),
    (P.stray_matrix, P.STRAY_MATRIX_SQL),
    (P.late_arrivals, P.LATE_ARRIVALS_SQL),
    (P.null_or_nan_counts, P.NULL_OR_NAN_COUNTS_SQL),
    (P.duplicate_report, P.DUPLICATE_REPORT_SQL),
    (P.dedup_trips, P.DEDUP_TRIPS_SQL),
    (P.dq_report_bronze, P.DQ_REPORT_BRONZE_SQL),
    (P.dq_report_silver, P.DQ_REPORT_SILVER_SQL),
    (P.dq_custom_columns, P.DQ_CUSTOM_COLUMNS_SQL),
    (P.vendor_quality, P.VENDOR_QUALITY_SQL),
    (P.voided_trip_pairs, P.VOIDED_TRIP_PAIRS_SQL),
    (P.fare_component_mismatch, P.FARE_COMPONENT_MISMATCH_SQL),
    (P.speed_outliers, P.SPEED_OUTLIERS_SQL),
    (P.payment_mix, P.PAYMENT_MIX_SQL),
    (P.congestion_fee_totals, P.CONGESTION_FEE_TOTALS_SQL),
    (P.store_and_forward_share, P.STORE_AND_FORWARD_SHARE_SQL),
    (P.delivery_volume_change, P.DELIVERY_VOLUME_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf001, duck001, job, sql):
    check_against_sql(job(spark, sf001), duck001, sql)
