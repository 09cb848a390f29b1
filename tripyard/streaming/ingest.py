"""Streaming ingest of landed deliveries into Silver, and live hourly counts.

Both streams follow the lake's log of landed months, so a delivery is read only
once its files are complete. What a delivery yields replaces what it yielded
before: a month that is landed again, or a micro-batch that is replayed after a
restart, changes nothing and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.clean import clean_trips, in_period
from tripyard.schema import DELIVERY_KEYS, Period
from tripyard.sources import fs
from tripyard.sources.lake import Lake, clear_partition, replace_partitions

HOURLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)


def follow_deliveries(
    lake: Lake,
    handle: Callable[[list[Period]], None],
    checkpoint: str,
    max_months_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Call ``handle`` with the months of each micro-batch as deliveries land; it must allow repeated calls."""
    reader = lake.spark.readStream.schema("year int, month int")
    if max_months_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_months_per_trigger)

    def run(batch: DataFrame, _: int) -> None:
        months = sorted(Period(r.year, r.month) for r in batch.distinct().collect())
        if months:
            handle(months)

    writer = reader.json(lake.landed_root).writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_silver_ingest(
    lake: Lake, checkpoint: str, max_months_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Store each delivery's in-period clean rows in Silver as it lands.

    Months are written as the batch stages write them, so streams and batch
    jobs can share one Silver folder. Strays are not written.
    """

    def store(months: list[Period]) -> None:
        rows = clean_trips(lake.read_deliveries(months), carry=DELIVERY_KEYS).where(in_period()).drop(*DELIVERY_KEYS)
        stored = [p for p in months if fs.exists(lake.spark, lake.silver_dir(p))]
        lake.write_silver(rows)
        for p in stored:
            if rows.where((F.col("pickup_year") == p.year) & (F.col("pickup_month") == p.month)).isEmpty():
                lake.clear_silver_month(p)

    return follow_deliveries(lake, store, checkpoint, max_months_per_trigger, available_now)


def start_hourly_counts(
    lake: Lake, output: str, checkpoint: str, max_months_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep trip counts and revenue per pickup date and hour as deliveries land.

    Each delivery's counts are stored below ``output`` in a partition of their
    own, at most a row for each date and hour, and :func:`read_hourly_counts`
    adds them up. So late trips, even months late, still count on their date.
    """

    def store(months: list[Period]) -> None:
        rows = clean_trips(lake.read_deliveries(months), carry=DELIVERY_KEYS).where("tpep_pickup_datetime IS NOT NULL")
        counts = rows.groupBy(*DELIVERY_KEYS, "pickup_date", "pickup_hour").agg(
            F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue")
        )
        folders = {p: f"{output.rstrip('/')}/src_year={p.year}/src_month={p.month}" for p in months}
        stored = [p for p in months if fs.exists(lake.spark, folders[p])]
        replace_partitions(counts, output, DELIVERY_KEYS)
        for p in stored:
            if rows.where((F.col("src_year") == p.year) & (F.col("src_month") == p.month)).isEmpty():
                clear_partition(lake.spark, folders[p], HOURLY_COUNTS_SCHEMA)

    return follow_deliveries(lake, store, checkpoint, max_months_per_trigger, available_now)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The live hourly counts over all deliveries so far (empty before the first)."""
    if not fs.exists(spark, output):
        return spark.createDataFrame([], HOURLY_COUNTS_SCHEMA)
    counts = spark.read.schema(HOURLY_COUNTS_SCHEMA).parquet(output)
    return counts.groupBy("pickup_date", "pickup_hour").agg(
        F.sum("total_trips").alias("total_trips"), F.sum("total_revenue").alias("total_revenue")
    )
