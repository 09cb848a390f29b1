"""Pipeline jobs: each writes into a fresh lake and returns what it stored."""

import pytest

from tests.conftest import check_against_sql
from tripyard.plans import pipeline as PL

CASES = [
    (PL.bronze_land, PL.BRONZE_LAND_SQL),
    (PL.bronze_scan_month, PL.BRONZE_SCAN_MONTH_SQL),
    (PL.silver_stage, PL.SILVER_STAGE_SQL),
    (PL.check_stored_month, PL.CHECK_STORED_MONTH_SQL),
    (PL.gold_stage, PL.GOLD_STAGE_SQL),
    (PL.warehouse_replace_daily, PL.WAREHOUSE_REPLACE_DAILY_SQL),
    (PL.warehouse_replace_hourly, PL.WAREHOUSE_REPLACE_HOURLY_SQL),
    (PL.warehouse_load_all, PL.WAREHOUSE_LOAD_ALL_SQL),
    (PL.warehouse_layout, PL.WAREHOUSE_LAYOUT_SQL),
    (PL.run_month, PL.RUN_MONTH_SQL),
    (PL.backfill_months, PL.BACKFILL_MONTHS_SQL),
    (PL.catch_up_months, PL.CATCH_UP_MONTHS_SQL),
    (PL.catalog_register_layers, PL.CATALOG_REGISTER_LAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_pipeline_job_matches_sql(spark, sf001, duck001, job, sql):
    check_against_sql(job(spark, sf001), duck001, sql)
