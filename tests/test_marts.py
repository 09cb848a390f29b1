import pytest

from tests.conftest import check_against_sql
from tripyard.plans import marts


@pytest.mark.parametrize(
    "job,sql",
    [
        (marts.daily_summary, marts.DAILY_SUMMARY_SQL),
        (marts.hourly_demand, marts.HOURLY_DEMAND_SQL),
        (marts.date_summary, marts.DATE_SUMMARY_SQL),
    ],
)
def test_marts_match_sql(spark, sf001, duck001, job, sql):
    check_against_sql(job(spark, sf001), duck001, sql)


def test_daily_summary_sorted_and_typed(spark, sf001):
    df = marts.daily_summary(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "int", "int", "bigint", "double", "double", "double", "double"
    ]
    keys = [tuple(r[:3]) for r in df.collect()]
    assert keys == sorted(keys)
    assert all(1 <= k[2] <= 7 for k in keys)
