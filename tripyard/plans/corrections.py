"""Taking in corrected versions of deliveries that the lake already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.landing import period_filter, periods_of, store_deliveries
from tripyard.operators.warehouse import Warehouse
from tripyard.plans.stages import groups_of, renew_months
from tripyard.schema import DELIVERY_KEYS, RAW_SCHEMA, SILVER_PARTITIONS, Period
from tripyard.sources.lake import Lake, conform_raw

REPLACED, KEPT = "replaced", "kept"
REPORT = "src_year int, src_month int, action string, added_rows long, removed_rows long, silver_rows long"


def _contents(deliveries: DataFrame) -> dict[Period, tuple]:
    """Number and fingerprint of the rows of each delivery; their order doesn't matter."""
    digest = F.sum(F.xxhash64(*RAW_SCHEMA.names).cast("decimal(20,0)"))
    rows = deliveries.groupBy(*DELIVERY_KEYS).agg(F.count("*").alias("n"), digest.alias("digest")).collect()
    return {Period(r["src_year"], r["src_month"]): (r["n"], r["digest"]) for r in rows}


def changed_rows(old: DataFrame, new: DataFrame) -> dict[Period, tuple[int, int]]:
    """Rows that ``new`` has beyond ``old``, and the reverse, of each delivery; every repeat counts.

    NULL equals NULL, and NaN equals NaN. Only deliveries whose fingerprints
    differ are compared row by row, in one aggregation of both versions, which
    folds repeats together before the shuffle.
    """
    before, after = _contents(old), _contents(new)
    differing = [p for p in before.keys() | after.keys() if before.get(p) != after.get(p)]
    if not differing:
        return {}
    wanted = period_filter(differing)
    both = new.where(wanted).withColumn("n", F.lit(1)).unionByName(old.where(wanted).withColumn("n", F.lit(-1)))
    n = F.col("n")
    beyond = both.groupBy(*DELIVERY_KEYS, *RAW_SCHEMA.names).agg(F.sum("n").alias("n")).where("n <> 0")
    rows = beyond.groupBy(*DELIVERY_KEYS).agg(
        F.sum(F.greatest(n, F.lit(0))).alias("added"), F.sum(F.greatest(-n, F.lit(0))).alias("removed")
    )
    return {Period(r["src_year"], r["src_month"]): (r["added"], r["removed"]) for r in rows.collect()}


def redeliver(corrected: DataFrame, lake: Lake, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the months whose corrected delivery differs from the one in Bronze, in every layer; report all of them.

    Months without a difference are not written anywhere. Bronze is replaced last.
    So if a run stops, its unfinished months still differ, and the next run takes
    them again. Each layer keeps its earlier rows until its own write is complete.
    """
    periods = periods_of(corrected)
    rows = conform_raw(corrected, keep=DELIVERY_KEYS)
    changes = changed_rows(lake.read_deliveries(periods), rows)
    for group in groups_of(sorted(changes)):
        renew_months(rows.where(period_filter(group)), group, lake, warehouse)
        store_deliveries(corrected, group, lake)
    stored = lake.read_own_silver(periods).groupBy(*SILVER_PARTITIONS).agg(F.count("*").alias("n")).collect()
    silver = {Period(r["pickup_year"], r["pickup_month"]): r["n"] for r in stored}
    report = [
        (p.year, p.month, REPLACED if p in changes else KEPT, *changes.get(p, (0, 0)), silver.get(p, 0)) for p in periods
    ]
    return lake.spark.createDataFrame(report, REPORT)
