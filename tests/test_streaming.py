"""Streaming ingest: final results, and restarts that neither lose nor repeat rows."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.conftest import check_against_sql, rows_of_spark, assert_same_rows
from tripyard.operators.clean import clean_trips, in_period
from tripyard.operators.landing import land_deliveries, period_filter
from tripyard.plans import streams
from tripyard.plans.stages import run_silver_stage
from tripyard.schema import SILVER_COLUMNS, Period
from tripyard.sources.lake import Lake
from tripyard.sources.tables import trip_records
from tripyard.streaming.ingest import read_hourly_counts, start_hourly_counts, start_silver_ingest


def test_streaming_silver_matches_sql(spark, sf001, duck001):
    check_against_sql(streams.streaming_silver_ingest(spark, sf001), duck001, streams.STREAMING_SILVER_INGEST_SQL)


def test_streaming_hourly_matches_sql(spark, sf001, duck001):
    check_against_sql(streams.streaming_hourly_counts(spark, sf001), duck001, streams.STREAMING_HOURLY_COUNTS_SQL)


def _periods(trips):
    return sorted(Period(r.src_year, r.src_month) for r in trips.select("src_year", "src_month").distinct().collect())


def test_restart_neither_loses_nor_repeats(spark, sf0001):
    trips = trip_records(spark, sf0001)
    periods = _periods(trips)
    run = tempfile.mkdtemp(prefix="stream-restart-")
    lake = Lake(spark, os.path.join(run, "lake"))
    ckpt_s, ckpt_h = os.path.join(run, "ck-s"), os.path.join(run, "ck-h")
    hourly_out = os.path.join(run, "hourly")
    # Deliveries arrive in three waves; the streams are stopped and restarted between waves.
    waves = [periods[:4], periods[4:9], periods[9:]]
    for wave in waves:
        land_deliveries(spark, trips, lake, wave)
        start_silver_ingest(lake, ckpt_s, 3).awaitTermination()
        start_hourly_counts(lake, hourly_out, ckpt_h, 3).awaitTermination()
    # A restart with nothing new changes nothing.
    start_silver_ingest(lake, ckpt_s, 3).awaitTermination()

    once = streams.streaming_silver_ingest(spark, sf0001)
    assert_same_rows(rows_of_spark(lake.read_silver().select(*SILVER_COLUMNS)), rows_of_spark(once))
    assert_same_rows(rows_of_spark(read_hourly_counts(spark, hourly_out)), rows_of_spark(streams.streaming_hourly_counts(spark, sf0001)))


def test_half_landed_month_is_streamed_once_and_shares_silver_with_batches(spark, sf0001):
    trips = trip_records(spark, sf0001)
    first, second, third = _periods(trips)[:3]
    run = tempfile.mkdtemp(prefix="stream-half-")
    lake = Lake(spark, os.path.join(run, "lake"))
    silver, hourly, out = (os.path.join(run, name) for name in ("ck-s", "ck-h", "hourly"))

    def stream():
        start_silver_ingest(lake, silver).awaitTermination()
        start_hourly_counts(lake, out, hourly).awaitTermination()

    land_deliveries(spark, trips, lake, [first])
    # Half of the second month lies in Bronze, as after a landing that was stopped.
    half = trips.where(period_filter([second])).sample(0.5, seed=1).drop("src_year", "src_month")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.bronze_dir(second))
    stream()
    assert lake.read_silver_month(second).isEmpty()
    land_deliveries(spark, trips, lake, [second])
    stream()
    # The same month announced once more repeats nothing.
    lake.log_landed([second])
    stream()
    run_silver_stage(spark, trips.where(period_filter([third])), third, lake)

    clean = clean_trips(trips.where(period_filter([first, second, third])), carry=["src_year", "src_month"])
    expected = clean.where(in_period()).select(*SILVER_COLUMNS)
    assert_same_rows(rows_of_spark(lake.read_silver().select(*SILVER_COLUMNS)), rows_of_spark(expected))
    streamed = clean.where(period_filter([first, second])).where("pickup_date IS NOT NULL").count()
    assert read_hourly_counts(spark, out).agg(F.sum("total_trips")).first()[0] == streamed


def test_month_delivered_as_a_file_is_streamed_once(spark, sf0001):
    trips = trip_records(spark, sf0001)
    month = _periods(trips)[0]
    run = tempfile.mkdtemp(prefix="stream-file-")
    lake = Lake(spark, os.path.join(run, "lake"))
    rows = trips.where(period_filter([month]))
    rows.drop("src_year", "src_month").coalesce(1).write.parquet(os.path.join(run, "sent"))
    (part,) = [f for f in os.listdir(os.path.join(run, "sent")) if f.endswith(".parquet")]
    os.makedirs(lake.bronze_dir(month))
    shutil.copy(os.path.join(run, "sent", part), os.path.join(lake.bronze_dir(month), f"trips_{month}.parquet"))
    for _ in range(2):
        assert land_deliveries(spark, trips, lake, [month]).first()["action"] == "skipped"
        start_silver_ingest(lake, os.path.join(run, "silver")).awaitTermination()
        start_hourly_counts(lake, os.path.join(run, "counts"), os.path.join(run, "hourly")).awaitTermination()
    assert lake.read_silver().count() == clean_trips(rows, carry=["src_year", "src_month"]).where(in_period()).count() > 0
    counted = read_hourly_counts(spark, os.path.join(run, "counts")).agg(F.sum("total_trips")).first()[0]
    assert counted == clean_trips(rows).where("pickup_date IS NOT NULL").count()
    assert spark.read.json(lake.landed_root).count() == 1
