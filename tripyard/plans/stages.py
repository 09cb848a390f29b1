"""The monthly pipeline: Silver stage, stored-month check, Gold stage, and a full run.

Each stage works on a :class:`~tripyard.sources.lake.Lake` and one period
(or, for a backfill, a set of periods processed in one set-based job). The
stages are re-runnable: each replaces exactly the months it produces.

Action budget of one month: the Silver stage is one write that also
collects both quality reports (``DataFrame.observe``); the stored-month
check is one aggregation; the Gold stage scans the stored month once into
both marts (grouping sets) and writes them.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.catalog import register_layers, register_month
from tripyard.operators.clean import clean_trips, in_period
from tripyard.operators.landing import is_landed, land_deliveries, period_filter, periods_of
from tripyard.operators.marts import both_marts, daily_of, hourly_of
from tripyard.operators.quality import PASSED, QualityReport, quality_report, report_from_metrics
from tripyard.operators.quarantine import failed_tests
from tripyard.operators.warehouse import Warehouse
from tripyard.schema import DELIVERY_KEYS, SILVER_PARTITIONS, Period
from tripyard.session import observed, work_dir
from tripyard.sources import fs
from tripyard.sources.lake import Lake

logger = logging.getLogger(__name__)

#: Months that a run over many takes at once; a run that stops loses the work on these at most.
MONTHS_TOGETHER = 6
LEDGER = "src_year int, src_month int, outcome string, silver_rows long"


@dataclass
class SilverResult:
    period: Period
    bronze_report: dict
    silver_report: dict
    in_period_rows: int
    stray_rows: int

    @property
    def clean_rows(self) -> int:
        return self.silver_report["total_rows"]


@dataclass
class GoldResult:
    period: Period
    rows: dict = field(default_factory=dict)


def run_silver_stage(spark: SparkSession, delivery: DataFrame, period: Period, lake: Lake) -> SilverResult:
    """Clean one delivery, report its quality before and after, store its in-period rows.

    ``delivery`` holds the raw rows of ``period`` (period columns, if present,
    are ignored). Strays (other months, NULL pickups) are counted and not
    written, so they never touch another month's partition. An empty result
    clears the month's old rows.
    """
    raw = delivery.drop(*[c for c in DELIVERY_KEYS if c in delivery.columns])
    bronze = QualityReport(raw, "Bronze")
    bronze_obs = Observation("bronze_report")
    observed_raw = raw.observe(bronze_obs, *bronze.aggregates())

    clean = clean_trips(observed_raw)
    silver = QualityReport(clean, "Silver")
    in_month = F.coalesce(
        (F.col("pickup_year") == period.year) & (F.col("pickup_month") == period.month), F.lit(False)
    )
    silver_obs = Observation("silver_report")
    observed_clean = clean.observe(
        silver_obs, *silver.aggregates(), F.count_if(in_month).alias("in_period_rows")
    )
    lake.write_silver(observed_clean.where(in_month))

    b = report_from_metrics(bronze, observed(bronze_obs))
    s_metrics = observed(silver_obs)
    s = report_from_metrics(silver, s_metrics)
    kept = s_metrics.get("in_period_rows")
    if kept is None:  # nothing was observed; count before deciding that the month is empty
        kept = clean_trips(raw).where(in_month).count()
    if kept == 0:
        lake.clear_silver_month(period)
    return SilverResult(period, b, s, kept, s["total_rows"] - kept)


def check_stored(lake: Lake, period: Period) -> DataFrame:
    """Quality report of the Silver month as stored (strays already left out)."""
    return quality_report(lake.read_silver_month(period), layer="Silver").drop("missing_columns")


def run_gold_stage(spark: SparkSession, lake: Lake, period: Period) -> GoldResult:
    """Build and store both marts of one month from its stored Silver partition.

    The month is scanned once: both marts are grouping sets of one
    aggregation, checkpointed (at most 175 rows); the stage is that scan, a
    count over the checkpoint and two small writes. Other months of the
    marts are left as they are; an empty month clears both marts' month.
    """
    work_dir(spark)
    sets = both_marts(lake.read_silver_month(period)).checkpoint(eager=True)
    n = sets.agg(
        F.count_if(F.col("gid") == 1).alias("daily_summary"), F.count_if(F.col("gid") == 0).alias("hourly_demand")
    ).first()
    counts = {"daily_summary": int(n["daily_summary"]), "hourly_demand": int(n["hourly_demand"])}
    for mart, rows in (("daily_summary", daily_of(sets)), ("hourly_demand", hourly_of(sets))):
        if counts[mart]:
            lake.write_gold(mart, rows)
        else:
            lake.clear_gold_month(mart, period)
    return GoldResult(period, counts)


SUMMARY_COLUMNS = [
    "src_year", "src_month", "landing", "bronze_rows", "clean_rows", "stray_rows", "silver_rows",
    "daily_rows", "hourly_rows", "bronze_status", "silver_status", "stored_status",
]


def bronze_source(spark: SparkSession, deliveries: DataFrame, period: Period, lake: Lake) -> DataFrame:
    """The month's raw rows: the Bronze copy in this lake when it holds one, else the delivery.

    A month can count as landed from an existing listing while its files
    sit in storage this session does not read; its rows are then taken from
    the delivery itself, which Bronze holds unchanged.
    """
    if is_landed(spark, lake, period):
        return lake.read_delivery(period)
    return deliveries.where(period_filter([period])).drop(*DELIVERY_KEYS)


def require_delivery(spark: SparkSession, deliveries: DataFrame, period: Period, lake: Lake) -> None:
    """Raise ``FileNotFoundError`` if neither Bronze nor the deliveries hold the month."""
    if not is_landed(spark, lake, period) and deliveries.where(period_filter([period])).isEmpty():
        raise FileNotFoundError(f"month {period} was not delivered")


def run_one_month(
    spark: SparkSession,
    deliveries: DataFrame,
    period: Period,
    lake: Lake,
    warehouse: Warehouse | None = None,
    catalog_database: str | None = None,
    listing: DataFrame | None = None,
) -> dict:
    """Land, clean, check, aggregate, register and load one month; returns its summary.

    Quality is advisory and never blocks. Each step replaces only this
    month, so a failure leaves earlier months intact and a re-run gives the
    same result. A month that was never delivered raises
    ``FileNotFoundError`` before anything is written.
    """
    if not isinstance(period, Period):
        raise TypeError("period must be a Period")
    require_delivery(spark, deliveries, period, lake)
    landing = land_deliveries(spark, deliveries, lake, [period], listing).first()
    silver = run_silver_stage(spark, bronze_source(spark, deliveries, period, lake), period, lake)
    stored = check_stored(lake, period).first()
    gold = run_gold_stage(spark, lake, period)
    if catalog_database:
        register_month(spark, catalog_database, lake.root, period)
    if warehouse is not None:
        warehouse.load_all(period, lake)
    return {
        "src_year": period.year,
        "src_month": period.month,
        "landing": landing["action"],
        "bronze_rows": silver.bronze_report["total_rows"],
        "clean_rows": silver.clean_rows,
        "stray_rows": silver.stray_rows,
        "silver_rows": silver.in_period_rows,
        "daily_rows": gold.rows["daily_summary"],
        "hourly_rows": gold.rows["hourly_demand"],
        "bronze_status": silver.bronze_report["status"],
        "silver_status": silver.silver_report["status"],
        "stored_status": stored["status"],
    }


def _reports(df: DataFrame, layer: str, by: list[str], **more: Column) -> dict[Period, dict]:
    """A quality report of each month in one aggregation, with the aggregates ``more``."""
    report = QualityReport(df, layer)
    rows = df.groupBy(*by).agg(*report.aggregates(), *[c.alias(name) for name, c in more.items()]).collect()
    return {Period(r[by[0]], r[by[1]]): report_from_metrics(report, r.asDict()) | {c: r[c] for c in more} for r in rows}


def run_months(
    spark: SparkSession, deliveries: DataFrame, periods: list[Period], lake: Lake, warehouse: Warehouse | None = None
) -> dict[Period, dict]:
    """All steps of ``run_one_month`` but the catalog, for several months together; returns their summaries."""
    land_deliveries(spark, deliveries, lake, periods)
    return renew_months(lake.read_deliveries(periods), periods, lake, warehouse)


def renew_months(raw: DataFrame, periods: list[Period], lake: Lake, warehouse: Warehouse | None = None) -> dict[Period, dict]:
    """Build Silver, both marts and the warehouse rows of several months from their raw rows; returns their summaries.

    Each step is one job over all these months, and replaces exactly them.
    Quality is advisory here too.
    """
    bronze = _reports(raw, "Bronze", DELIVERY_KEYS)
    clean = clean_trips(raw, carry=DELIVERY_KEYS)
    silver = _reports(clean, "Silver", DELIVERY_KEYS, silver_rows=F.count_if(in_period()))
    lake.write_silver(clean.where(in_period()).drop(*DELIVERY_KEYS))
    for p in periods:
        if not silver.get(p, {}).get("silver_rows"):
            lake.clear_silver_month(p)

    stored = _reports(lake.read_silver_months(periods), "Silver", SILVER_PARTITIONS)
    gold = refresh_marts(lake, periods, warehouse)
    return {
        p: {
            "src_year": p.year,
            "src_month": p.month,
            "silver_rows": silver.get(p, {}).get("silver_rows", 0),
            "daily_rows": gold[p]["daily_summary"],
            "hourly_rows": gold[p]["hourly_demand"],
            "bronze_status": bronze[p]["status"] if p in bronze else PASSED,
            "silver_status": silver[p]["status"] if p in silver else PASSED,
            "stored_status": stored[p]["status"] if p in stored else PASSED,
        }
        for p in periods
    }


def refresh_marts(lake: Lake, periods: list[Period], warehouse: Warehouse | None = None) -> dict[Period, dict]:
    """Rebuild both marts of several stored Silver months and load them into the warehouse.

    Returns the rows of each mart, and the trips and revenue of the daily one.
    Other months stay as they are; months without trips lose their rows.
    """
    work_dir(lake.spark)
    sets = both_marts(lake.read_silver_months(periods)).checkpoint(eager=True)
    daily = F.col("gid") == 1
    totals = sets.groupBy(*SILVER_PARTITIONS).agg(
        F.count_if(daily).alias("daily_summary"),
        F.count_if(~daily).alias("hourly_demand"),
        F.sum(F.when(daily, F.col("total_trips"))).alias("total_trips"),
        F.sum(F.when(daily, F.col("total_revenue"))).alias("total_revenue"),
    )
    found = {Period(r["pickup_year"], r["pickup_month"]): r.asDict() for r in totals.collect()}

    def store(mart: str, rows: DataFrame) -> None:
        lake.write_gold(mart, rows)
        for p in periods:
            if p not in found:
                lake.clear_gold_month(mart, p)
        if warehouse is not None:
            warehouse.replace_months(mart, periods, lake)

    # The marts are small and don't depend on each other, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(store, ("daily_summary", "hourly_demand"), (daily_of(sets), hourly_of(sets))))
    nothing = {"daily_summary": 0, "hourly_demand": 0, "total_trips": 0, "total_revenue": 0.0}
    return {p: found.get(p, nothing) for p in periods}


def groups_of(periods: list[Period]) -> list[list[Period]]:
    return [periods[k : k + MONTHS_TOGETHER] for k in range(0, len(periods), MONTHS_TOGETHER)]


def backfill(
    spark: SparkSession,
    deliveries: DataFrame,
    lake: Lake,
    periods: list[Period] | None = None,
    catalog_database: str | None = None,
    warehouse: Warehouse | None = None,
) -> list[Period]:
    """Run every pending month with all steps of ``run_one_month``; returns the months processed.

    Months are taken in groups, each step being one job over a group. They are
    marked done under ``<lake>/_runs/backfill/`` as soon as their group has
    finished, so a restart after a stop resumes with the first unfinished group.
    Each delivery contributes only its in-period rows, so the order of months
    never matters.
    """
    periods = sorted(periods) if periods is not None else periods_of(deliveries)
    done_dir = f"{lake.root}/_runs/backfill"
    pending = [p for p in periods if not fs.has_marker(spark, f"{done_dir}/{p}")]
    for p in pending:
        require_delivery(spark, deliveries, p, lake)
    for group in groups_of(pending):
        run_months(spark, deliveries, group, lake, warehouse)
        for p in group:
            fs.write_marker(spark, f"{done_dir}/{p}")
    if pending and catalog_database:
        register_layers(spark, catalog_database, lake.root)
    return pending


LOADED, NO_TRIPS, NOT_DELIVERED = "loaded", "no_trips", "not_delivered"


def read_ledger(lake: Lake) -> DataFrame:
    """The outcome of every month that :func:`catch_up` has settled: ``src_year, src_month, outcome, silver_rows``."""
    if not fs.exists(lake.spark, lake.ledger_root):
        return lake.spark.createDataFrame([], LEDGER)
    latest = F.max_by(F.struct("outcome", "silver_rows"), "run").alias("latest")
    rows = lake.spark.read.schema(f"{LEDGER}, run long").json(lake.ledger_root)
    return rows.groupBy(*DELIVERY_KEYS).agg(latest).select(*DELIVERY_KEYS, "latest.*")


def catch_up(
    spark: SparkSession, deliveries: DataFrame, first: Period, last: Period, lake: Lake, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all months from ``first`` to ``last`` that the lake's ledger does not have as loaded; returns the ledger.

    Months without a delivery, and those whose delivery holds no valid trip of the
    month, are entered in the ledger and logged before anything is written. They
    change nothing and stop no other month; the next run tries them again. The
    others are entered when their group has finished, so a stopped run keeps them.
    """
    settled = {Period(r["src_year"], r["src_month"]) for r in read_ledger(lake).where(F.col("outcome") == LOADED).collect()}
    wanted, period = [], first
    while period <= last:
        wanted += [] if period in settled else [period]
        period = period.next()
    if not wanted:
        return read_ledger(lake)
    trips = deliveries.where(period_filter(wanted)).withColumn("ours", F.size(failed_tests()) == 0)
    found = trips.groupBy(*DELIVERY_KEYS).agg(F.count_if("ours").alias("n")).collect()
    found = {Period(r["src_year"], r["src_month"]): r["n"] for r in found}

    def enter(rows: list[tuple]) -> None:
        run = time.time_ns()
        entries = spark.createDataFrame([(*row, run) for row in rows], f"{LEDGER}, run long")
        entries.coalesce(1).write.mode("append").json(lake.ledger_root)

    missing = [(p.year, p.month, NO_TRIPS if p in found else NOT_DELIVERED, 0) for p in wanted if not found.get(p)]
    for year, month, outcome, _ in missing:
        logger.error("month %04d-%02d: %s", year, month, outcome.replace("_", " "))
    if missing:
        enter(missing)
    for group in groups_of([p for p in wanted if found.get(p)]):
        done = run_months(spark, deliveries, group, lake, warehouse)
        enter([(p.year, p.month, LOADED, done[p]["silver_rows"]) for p in group])
    return read_ledger(lake)


def partition_summary(lake: Lake) -> DataFrame:
    """Rows per stored Silver month with the month's Gold mart rows."""
    keys = ["pickup_year", "pickup_month"]
    silver = lake.read_silver().groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_rows"))
    daily = lake.read_gold("daily_summary").groupBy(*keys).agg(F.count(F.lit(1)).alias("daily_rows"))
    hourly = lake.read_gold("hourly_demand").groupBy(*keys).agg(F.count(F.lit(1)).alias("hourly_rows"))
    out = silver.join(daily, keys, "left").join(hourly, keys, "left")
    return out.fillna({"daily_rows": 0, "hourly_rows": 0})
