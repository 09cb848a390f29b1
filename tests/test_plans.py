"""Plan shape: pruning, pushdown, one scan per report, no Python evaluation."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import edge_frame
from tripyard.operators.landing import period_filter
from tripyard.operators.quality import quality_report
from tripyard.plans import lake as K
from tripyard.plans import marts as M
from tripyard.plans import profiles as P
from tripyard.plans import zones as Z
from tripyard.plans import stages
from tripyard.schema import Period
from tripyard.sources.lake import Lake
from tripyard.sources.tables import trip_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> int:
    return len(re.findall(r"FileScan parquet", plan(df)))


def test_mart_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        p = plan(M.daily_summary(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    cols = {c.split(":")[0] for c in read.split(",")}
    assert cols == {
        "src_year", "src_month", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "passenger_count", "trip_distance", "tip_amount", "total_amount",
    }
    assert "GreaterThan(trip_distance,0.0)" in p and "GreaterThan(total_amount,0.0)" in p


def test_period_filter_reaches_the_scan(spark, sf001):
    df = trip_records(spark, sf001).where(period_filter([Period(2025, 1)]))
    assert "EqualTo(src_year,2025)" in plan(df) and "EqualTo(src_month,1)" in plan(df)


def test_quality_report_is_one_scan(spark, sf001):
    rep = quality_report(trip_records(spark, sf001), "Bronze", by=["src_year", "src_month"])
    assert scans(rep) == 1
    assert scans(P.dq_report_silver(spark, sf001)) == 1


def test_silver_month_read_lists_only_its_folder(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    edge = edge_frame(spark)
    feb = Period(2024, 2)
    stages.run_silver_stage(spark, edge, feb, lake)
    files = lake.read_silver_month(feb).inputFiles()
    assert files and all(f"pickup_year=2024/pickup_month=2/" in f for f in files)


JOBS = [
    P.clean_trips, P.stray_matrix, P.late_arrivals, P.null_or_nan_counts, P.duplicate_report,
    P.voided_trip_pairs, P.store_and_forward_share, M.daily_summary, M.hourly_demand, M.rolling_7day_trips,
    M.monthly_kpis, M.duration_quantiles_approx, M.distinct_od_pairs_approx, Z.top_pickup_zones,
    Z.od_flows, Z.hot_zone_daily_share, Z.unknown_zone_trips, K.catalog_sync_partitions, K.catalog_deprecate,
    K.schema_drift_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_zone_lookup_is_broadcast(spark, sf001):
    p = plan(Z.od_flows(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_rolling_window_has_no_global_window(spark, sf001):
    p = plan(M.rolling_7day_trips(spark, sf001))
    assert "Window" not in p and "SinglePartition" not in p


@pytest.mark.parametrize(
    "job,n",
    [(M.mart_reconcile, 1), (K.gold_history_gaps, 1), (P.delivery_volume_change, 1), (P.vendor_quality, 1),
     (P.null_or_nan_counts, 1), (M.monthly_kpis, 1)],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_single_scan_jobs(spark, sf001, job, n):
    assert scans(job(spark, sf001)) == n


def test_top_zones_limit_runs_before_the_window_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(Z.top_pickup_zones(spark, sf001))
