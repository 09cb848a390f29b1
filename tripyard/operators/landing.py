"""Landing monthly deliveries into Bronze, idempotently.

A Bronze month is complete when its folder, or an existing listing, holds a
``_SUCCESS`` marker or its single delivered file. Complete months are
left untouched; every other month is written again, which also replaces
the partial content of a half-landed folder. All months to land go out in
one partitioned write; once it has committed, the months are logged for the
streams that follow the lake and get their markers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.storage import bronze_landing_state
from tripyard.schema import DELIVERY_KEYS, Period
from tripyard.sources import fs
from tripyard.sources.lake import Lake, replace_partitions

LANDED = "landed"
SKIPPED = "skipped"

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("src_year", T.IntegerType()),
        T.StructField("src_month", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("rows_landed", T.LongType()),
    ]
)


def periods_of(deliveries: DataFrame) -> list[Period]:
    """The delivery periods present (one small aggregate; bounded by the number of months)."""
    rows = deliveries.select(*DELIVERY_KEYS).distinct().collect()
    return sorted(Period(r.src_year, r.src_month) for r in rows)


def period_filter(periods: Sequence[Period]) -> Column:
    """``src_year``/``src_month`` in ``periods``, as equalities the Parquet scan can push down."""
    cond = F.lit(False)
    for p in periods:
        cond = cond | ((F.col("src_year") == p.year) & (F.col("src_month") == p.month))
    return cond


def complete_in_listing(listing: DataFrame, periods: Sequence[Period]) -> set[Period]:
    spark = listing.sparkSession
    pdf = spark.createDataFrame([(p.year, p.month) for p in periods], "src_year int, src_month int")
    state = bronze_landing_state(listing, pdf).where(F.col("state") == "complete").collect()
    return {Period(r.src_year, r.src_month) for r in state}


def is_landed(spark: SparkSession, lake: Lake, period: Period) -> bool:
    """Whether the month's folder holds a marker or the month's single delivered file."""
    folder = lake.bronze_dir(period)
    delivered = f"{folder}/trips_{period.year:04d}-{period.month:02d}.parquet"
    return fs.has_marker(spark, folder) or fs.exists(spark, delivered)


def stored_rows(lake: Lake, period: Period) -> int:
    """Rows of a month in Bronze, taken from what its files say of themselves."""
    return lake.read_delivery(period).count() if fs.exists(lake.spark, lake.bronze_dir(period)) else 0


def store_deliveries(deliveries: DataFrame, periods: Sequence[Period], lake: Lake) -> dict[Period, int]:
    """Write the Bronze months ``periods``, replacing what they hold; returns the rows of each that has any."""
    out = deliveries.where(period_filter(periods)).withColumns(
        {
            "year": F.lpad(F.col("src_year").cast("string"), 4, "0"),
            "month": F.lpad(F.col("src_month").cast("string"), 2, "0"),
        }
    ).drop(*DELIVERY_KEYS)
    if len(periods) > 1:
        # Rows of many months lie mixed, and each task would write a small file for every one of them.
        # Spark splits large months over several tasks again.
        out = out.hint("rebalance", "year", "month")
    replace_partitions(out, lake.bronze_root, ["year", "month"])
    counts = {p: n for p in periods if (n := stored_rows(lake, p))}
    landed = sorted(counts)
    if landed:
        # Logged before the markers: a stop in between lands and logs the month again, which streams allow.
        lake.log_landed(landed)
    for p in landed:
        fs.write_marker(lake.spark, lake.bronze_dir(p))
    return counts


def land_deliveries(
    spark: SparkSession,
    deliveries: DataFrame,
    lake: Lake,
    periods: Sequence[Period] | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Land the deliveries of ``periods`` (default: all present) into Bronze.

    ``deliveries`` holds raw rows with their period in ``src_year`` and
    ``src_month``. ``listing`` optionally describes objects already in the
    lake's storage (as ``lake_objects`` does). Returns one row per period:
    ``action`` is ``skipped`` or ``landed`` and ``rows_landed`` the rows written.
    """
    periods = sorted(periods) if periods is not None else periods_of(deliveries)
    done = complete_in_listing(listing, periods) if listing is not None and periods else set()
    here = [p for p in periods if is_landed(spark, lake, p)]
    done |= set(here)
    # Months that were put in place as files are new to the streams.
    unknown = set(here) - lake.read_landed() if here else ()
    if unknown:
        lake.log_landed(sorted(unknown))
    to_land = [p for p in periods if p not in done]
    counts: dict[Period, int] = {}
    if to_land:
        counts = store_deliveries(deliveries, to_land, lake)
    report = [
        (p.year, p.month, SKIPPED if p in done else LANDED, 0 if p in done else counts.get(p, 0))
        for p in periods
    ]
    return spark.createDataFrame(report, LANDING_SCHEMA)
