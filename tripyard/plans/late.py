"""Taking late trips into the Silver month they were picked up in.

A Silver month is made of slices: the trips of its own delivery, and those that
each other delivery has brought for it. A delivery replaces its own slices only.
So deliveries can come in any order and more than once, and running a month's
Silver stage again leaves the late trips of that month in place.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.clean import clean_trips
from tripyard.operators.landing import period_filter, periods_of
from tripyard.operators.warehouse import Warehouse
from tripyard.plans.sql import CLEAN_TRIPS_CTE, SILVER_SELECT
from tripyard.plans.stages import refresh_marts
from tripyard.schema import SILVER_COLUMNS, SILVER_PARTITIONS, Period
from tripyard.session import new_run_dir, use_utc
from tripyard.sources import fs
from tripyard.sources.lake import Lake
from tripyard.sources.tables import trip_records

REFRESHED = (
    "src_year int, src_month int, pickup_year int, pickup_month int, gained_trips long, total_trips long, total_revenue double"
)


@dataclass(frozen=True)
class MergeResult:
    """What a delivery changed: months whose marts are out of date, with the trips they gained (negative: lost)."""

    delivery: Period
    gained: dict[Period, int]
    not_stored: int


def _contents(trips: DataFrame) -> dict[tuple, tuple]:
    """Number and fingerprint of the trips of each pickup month; the order of rows doesn't matter."""
    digest = F.sum(F.xxhash64(*SILVER_COLUMNS).cast("decimal(20,0)"))
    rows = trips.groupBy(*SILVER_PARTITIONS).agg(F.count("*").alias("trips"), digest.alias("digest")).collect()
    return {(r["pickup_year"], r["pickup_month"]): (r["trips"], r["digest"]) for r in rows}


def merge_delivery(delivery: DataFrame, period: Period, lake: Lake, months: Collection[Period]) -> MergeResult:
    """Store all clean trips of a delivery in the Silver months of their pickups.

    ``months`` are those that the lake covers; clean trips of other months and
    those without a pickup time are counted, not stored. A delivery that changes
    nothing writes nothing.
    """
    months = set(months) | {period}
    trips = clean_trips(delivery)
    brought = _contents(trips)
    new = {p: brought.pop((p.year, p.month), (0, None)) for p in months}
    stored = _contents(lake.read_silver_slices(period, months))
    old = {p: stored.get((p.year, p.month), (0, None)) for p in months}
    changed = {p for p in months if new[p] != old[p]}

    in_month = lambda p: (F.col("pickup_year") == p.year) & (F.col("pickup_month") == p.month)
    if period in changed:
        if new[period][0]:
            lake.write_silver(trips.where(in_month(period)))
        else:
            lake.clear_silver_month(period)
    late = changed - {period}
    if any(new[p][0] for p in late):
        wanted = F.lit(False)
        for p in late:
            wanted = wanted | in_month(p)
        lake.write_late(trips.where(wanted), period)
    for p in late:
        if not new[p][0]:
            lake.clear_late(p, period)
    gained = {p: new[p][0] - old[p][0] for p in sorted(changed)}
    return MergeResult(period, gained, sum(n for n, _ in brought.values()))


def outdated_months(lake: Lake, months: Collection[Period]) -> list[Period]:
    """Months whose daily mart doesn't count as many trips as Silver holds, as after a run that stopped halfway."""
    by = SILVER_PARTITIONS
    stored = lake.read_silver_months(months).groupBy(*by).agg(F.count("*").alias("n"))
    if fs.exists(lake.spark, lake.gold_root("daily_summary")):
        counted = lake.read_gold("daily_summary").groupBy(*by).agg(F.sum("total_trips").alias("n"))
        stored = stored.join(counted, [*by, "n"], "left_anti")
    return sorted(Period(r["pickup_year"], r["pickup_month"]) for r in stored.collect())


def take_in_deliveries(deliveries: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Merge deliveries one by one, late trips included, and refresh the marts and warehouse rows of the months they change.

    Returns a row for each delivery and month that gained trips. A delivery that
    changes nothing refreshes nothing, unless an earlier run has left marts behind
    their trips: those are put right first, and not reported.
    """
    months = periods_of(deliveries)
    behind = outdated_months(lake, months)
    if behind:
        refresh_marts(lake, behind, warehouse)
    report = []
    for delivery in months:
        gained = merge_delivery(deliveries.where(period_filter([delivery])), delivery, lake, months).gained
        totals = refresh_marts(lake, list(gained), warehouse) if gained else {}
        for p, n in gained.items():
            if n > 0:
                report.append((delivery.year, delivery.month, p.year, p.month, n, totals[p]["total_trips"], totals[p]["total_revenue"]))
    return lake.spark.createDataFrame(report, REFRESHED)


def refresh_late_months(spark: SparkSession, root: str) -> DataFrame:
    """Take all deliveries into an empty lake and warehouse, in order; report every month that each one refreshed."""
    use_utc(spark)
    run = new_run_dir(spark, "refresh-late")
    return take_in_deliveries(trip_records(spark, root), Lake(spark, f"{run}/lake"), Warehouse(spark, f"{run}/warehouse"))


def silver_merge_late(spark: SparkSession, root: str) -> DataFrame:
    """Merge all deliveries into an empty lake, one after the other; returns the Silver trips stored."""
    use_utc(spark)
    lake = Lake(spark, f"{new_run_dir(spark, 'merge-late')}/lake")
    deliveries = trip_records(spark, root)
    months = periods_of(deliveries)
    for period in months:
        merge_delivery(deliveries.where(period_filter([period])), period, lake, months)
    return lake.read_silver()


SILVER_MERGE_LATE_SQL = CLEAN_TRIPS_CTE + f"""
SELECT {SILVER_SELECT} FROM clean
WHERE EXISTS (SELECT 1 FROM trip_records t WHERE t.src_year = clean.pickup_year AND t.src_month = clean.pickup_month)
"""
#: A month's totals after a delivery are those of all trips that it and earlier deliveries have brought.
REFRESH_LATE_MONTHS_SQL = CLEAN_TRIPS_CTE + """,
brought AS (
  SELECT src_year, src_month, pickup_year, pickup_month, count(*) AS trips, sum(total_amount) AS revenue
  FROM clean
  WHERE EXISTS (SELECT 1 FROM trip_records t WHERE t.src_year = clean.pickup_year AND t.src_month = clean.pickup_month)
  GROUP BY ALL
)
SELECT src_year, src_month, pickup_year, pickup_month, trips AS gained_trips,
       CAST(sum(trips) OVER so_far AS BIGINT) AS total_trips, sum(revenue) OVER so_far AS total_revenue
FROM brought
WINDOW so_far AS (PARTITION BY pickup_year, pickup_month ORDER BY src_year, src_month)
"""
