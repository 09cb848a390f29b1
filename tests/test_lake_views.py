import pytest

from tests.conftest import check_against_sql, duck_for
from tripyard.plans import lake as K

CASES = [
    (K.bronze_landing_state, K.BRONZE_LANDING_STATE_SQL),
    (K.small_files_report, K.SMALL_FILES_REPORT_SQL),
    (K.orphan_temporary_objects, K.ORPHAN_TEMPORARY_OBJECTS_SQL),
    (K.lake_layer_sizes, K.LAKE_LAYER_SIZES_SQL),
    (K.gold_history_gaps, K.GOLD_HISTORY_GAPS_SQL),
    (K.stray_partition_report, K.STRAY_PARTITION_REPORT_SQL),
    (K.catalog_sync_partitions, K.CATALOG_SYNC_PARTITIONS_SQL),
    (K.catalog_deprecate, K.CATALOG_DEPRECATE_SQL),
    (K.catalog_unregistered, K.CATALOG_UNREGISTERED_SQL),
    (K.catalog_merge_columns, K.CATALOG_MERGE_COLUMNS_SQL),
    (K.schema_drift_report, K.SCHEMA_DRIFT_REPORT_SQL),
    (K.silver_compaction_plan, K.SILVER_COMPACTION_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    check_against_sql(job(spark, sf001), duck001, sql)


def test_landing_state_counts(spark, sf001):
    states = {(r.src_year, r.src_month): r.state for r in K.bronze_landing_state(spark, sf001).collect()}
    assert states[(2025, 6)] == "half_landed"
    assert states[(2025, 5)] == "complete"
    assert states[(2024, 7)] == "complete"
