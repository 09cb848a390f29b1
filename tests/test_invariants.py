"""Invariants that tie the jobs together, on whole tables."""

import pytest
from pyspark.sql import functions as F

from tests.rows import edge_frame
from tripyard.operators.clean import cast_project, clean_trips, in_period
from tripyard.plans import marts as M
from tripyard.plans import profiles as P
from tripyard.schema import DELIVERY_KEYS
from tripyard.sources.tables import trip_records


def totals(df, col):
    return {(r[0], r[1]): r[2] for r in df.groupBy(df.columns[0], df.columns[1]).agg(F.sum(col)).collect()}


def test_marts_add_up_to_in_period_rows(spark, sf001):
    raw = trip_records(spark, sf001)
    clean = clean_trips(raw, carry=DELIVERY_KEYS)
    kept = clean.where(in_period()).groupBy("pickup_year", "pickup_month").count()
    kept = {(r[0], r[1]): r[2] for r in kept.collect()}
    assert totals(M.daily_summary(spark, sf001), "total_trips") == kept
    assert totals(M.hourly_demand(spark, sf001), "total_trips") == kept
    assert totals(M.date_summary(spark, sf001).select(F.year("pickup_date"), F.month("pickup_date"), "total_trips"), "total_trips") == kept


def test_kept_plus_strays_equal_clean_rows(spark, sf001):
    matrix = P.stray_matrix(spark, sf001)
    per_delivery = matrix.groupBy(*DELIVERY_KEYS).agg(
        F.sum("trips").alias("clean"), F.sum(F.when(~F.col("is_stray"), F.col("trips")).otherwise(0)).alias("kept")
    )
    reports = {(r.src_year, r.src_month): r.total_rows for r in P.dq_report_silver(spark, sf001).collect()}
    for r in per_delivery.collect():
        assert reports[(r.src_year, r.src_month)] == r.clean
    speed = {(r.src_year, r.src_month): r.clean_rows for r in P.speed_outliers(spark, sf001).collect()}
    assert speed == reports


def test_row_counts_agree_across_jobs(spark, sf001):
    raw_rows = trip_records(spark, sf001).count()
    assert P.cast_project(spark, sf001).count() == raw_rows
    assert {r.total_rows for r in P.null_or_nan_counts(spark, sf001).collect()} == {raw_rows}
    dup = P.duplicate_report(spark, sf001).agg(F.sum("rows"), F.sum("distinct_rows")).first()
    assert dup[0] == raw_rows and dup[1] == P.dedup_trips(spark, sf001).count()
    late = P.late_arrivals(spark, sf001).collect()
    assert all(r.rows_before + r.rows_in_period + r.rows_after + r.rows_null_pickup == r.rows_total for r in late)
    assert sum(r.rows_total for r in late) == raw_rows
    sf = P.store_and_forward_share(spark, sf001).agg(F.sum(F.col("flagged") + F.col("unflagged") + F.col("missing") + F.col("other"))).first()[0]
    assert sf == raw_rows
    vq = P.vendor_quality(spark, sf001).agg(F.sum("rows"), F.sum(F.col("rows") * F.col("dropped_share"))).first()
    assert vq[0] == raw_rows
    assert round(vq[1]) == raw_rows - P.clean_trips(spark, sf001).count()


def test_mart_reconcile_all_match(spark, sf001):
    assert M.mart_reconcile(spark, sf001).where(~F.col("matches")).count() == 0


def test_strict_cast_raises_on_unrepresentable_values(spark):
    edge = edge_frame(spark).withColumn("passenger_count", F.lit(float("nan")))
    assert cast_project(edge).where(F.col("passenger_count").isNull()).count() == 14
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises(Exception):
            cast_project(edge, strict=True).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
