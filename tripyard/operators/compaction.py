"""Packing the many small files of Silver months into few large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.clean import PICKUP
from tripyard.schema import SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA, Period
from tripyard.session import new_run_dir
from tripyard.sources import fs
from tripyard.sources.lake import Lake, replace_partitions

TARGET_BYTES = 128 << 20
REPORT = (
    "pickup_year int, pickup_month int, silver_rows long, revenue double, files_before long, files_after long, bytes_after long"
)


def _contents(trips: DataFrame) -> dict[Period, tuple]:
    """Rows, a fingerprint of all values that ignores row order, and revenue of each month."""
    digest = F.sum(F.xxhash64(*SILVER_COLUMNS).cast("decimal(20,0)"))
    rows = trips.groupBy(*SILVER_PARTITIONS).agg(F.count("*").alias("n"), digest.alias("digest"), F.sum("total_amount").alias("revenue"))
    return {Period(r["pickup_year"], r["pickup_month"]): (r["n"], r["digest"], r["revenue"]) for r in rows.collect()}


def compact_silver(lake: Lake, periods: Sequence[Period], target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite Silver months so that their files have ``target_bytes`` or more; returns a report of all ``periods``.

    Months that have few enough files already stay as they are. The others are
    first written to a folder of their own and compared with their originals,
    row contents included; only then do the new files replace the old ones. Up
    to then, and when a comparison fails, the old files stay in place. Should the
    replacement itself break off, the packed copy still holds every trip.
    """
    spark = lake.spark
    before = {p: fs.data_files(spark, lake.silver_dir(p)) for p in periods}
    wanted = {p: max(1, sum(sizes) // target_bytes) for p, sizes in before.items()}
    small = [p for p in periods if len(before[p]) > wanted[p]]
    old = _contents(lake.read_own_silver(periods))
    if small:
        trips = lake.read_own_silver(small)
        place, files = F.xxhash64(PICKUP, "PULocationID", "DOLocationID"), 0
        task = F.lit(0)
        for p in small:  # each new file has a task of its own
            here = (F.col("pickup_year") == p.year) & (F.col("pickup_month") == p.month)
            task = F.when(here, files + F.pmod(place, F.lit(wanted[p]))).otherwise(task)
            files += wanted[p]
        packed = f"{new_run_dir(spark, 'packed-silver')}/trips"
        rows = trips.repartitionById(files, task.cast("int")).sortWithinPartitions(*SILVER_PARTITIONS, PICKUP)
        rows.write.partitionBy(*SILVER_PARTITIONS).parquet(packed)
        copy = spark.read.schema(SILVER_SCHEMA).parquet(packed).select(*SILVER_COLUMNS)
        for p, found in _contents(copy).items():
            if found[:2] != old[p][:2]:
                raise RuntimeError(f"packed files of {p} do not hold the month's trips; its old files stay")
        replace_partitions(copy, lake.silver_root, SILVER_PARTITIONS)
        old |= _contents(lake.read_own_silver(small))
    after = {p: fs.data_files(spark, lake.silver_dir(p)) for p in periods}
    report = [(p.year, p.month, old[p][0], old[p][2], len(before[p]), len(after[p]), sum(after[p])) for p in periods if p in old]
    return spark.createDataFrame(report, REPORT)
