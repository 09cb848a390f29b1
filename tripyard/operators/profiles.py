"""Profiles of raw and cleaned trip rows, one aggregation each.

Every profile here is a grouped aggregate (usually per delivery period)
made of conditional counts and sums. Spark computes them with a partial
aggregate in each task and a final aggregate after a small shuffle, so a
delivery or vendor holding most rows is no harder than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.calendar import month_index, month_start
from tripyard.functions.casts import cast_column
from tripyard.functions.predicates import count_where, is_nan, null_or_nan, valid_trip
from tripyard.functions.text import strip_space
from tripyard.operators.clean import PICKUP, DROPOFF, in_period
from tripyard.operators.trends import attach_previous
from tripyard.schema import DELIVERY_KEYS, MONEY_COMPONENTS


def stray_matrix(clean: DataFrame) -> DataFrame:
    """Clean rows per delivery and actual pickup month, flagging strays.

    ``clean`` must carry the delivery period. NULL pickups form their own
    group. A group is a stray when its pickup month is not the delivery's.
    """
    return (
        clean.groupBy(*DELIVERY_KEYS, "pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("is_stray", ~in_period())
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows per delivery whose pickup is before, inside or after the month, or missing.

    ``max_days_early`` is the largest number of whole days between an early
    pickup and the first instant of the delivery month.
    """
    y, m = F.col("src_year"), F.col("src_month")
    start = month_start(y, m)
    nxt_idx = month_index(y, m) + 1
    next_start = month_start(F.floor(nxt_idx / 12).cast("int"), (nxt_idx % 12 + 1).cast("int"))
    p = F.col(PICKUP)
    before = p < start
    after = p >= next_start
    return raw.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("rows_total"),
        count_where(before).alias("rows_before"),
        count_where(p.isNotNull() & ~before & ~after).alias("rows_in_period"),
        count_where(after).alias("rows_after"),
        count_where(p.isNull()).alias("rows_null_pickup"),
        F.max(F.when(before, F.timestamp_diff("DAY", p, start))).cast("int").alias("max_days_early"),
    )


def null_or_nan_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows where it is NULL (or NaN, for floating columns).

    A single aggregation computes every count; the one-row result is then
    turned into one row per column.
    """
    cols = df.columns
    aggs = [count_where(null_or_nan(df, c)).alias(f"c{i}") for i, c in enumerate(cols)]
    row = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_missing")) for i, c in enumerate(cols)]
    )
    return row.select(F.inline(pairs), "total_rows")


#: Tasks that compare rows for each task that reads them, so that one holds some hundred thousand rows.
COMPARING_TASKS = 8


def _copies_together(raw: DataFrame) -> DataFrame:
    """The rows dealt out by all their values, to a number of tasks that grows with the input.

    Most rows have no copy, so collecting distinct rows before this shuffle
    would fill each reading task's memory and hardly make the shuffle smaller.
    """
    return raw.repartition(COMPARING_TASKS * max(1, raw.rdd.getNumPartitions()), *raw.columns)


def duplicate_report(raw: DataFrame, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Exact repeats among rows, per ``by`` group.

    Rows are equal when every column is (NULL equals NULL and NaN equals NaN,
    as in Spark grouping). First every distinct row is counted, then the
    counts are summarised per group.
    """
    copies = _copies_together(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy(*by).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_groups"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_rows"),
    )


def dedup(raw: DataFrame) -> DataFrame:
    """Each distinct row once; every column takes part in the comparison."""
    return _copies_together(raw).distinct()


def vendor_quality(raw: DataFrame) -> DataFrame:
    """Per delivery and vendor: missing passengers, non-positive distance and total, flex rows.

    ``dropped_share`` is the fraction of rows the cleaning rule would drop.
    """
    p = cast_column(F.col("passenger_count"), "int")
    valid = F.coalesce(valid_trip(p, F.col("trip_distance"), F.col("total_amount")), F.lit(False))
    rows = F.count(F.lit(1))
    return raw.groupBy(*DELIVERY_KEYS, "VendorID").agg(
        rows.alias("rows"),
        count_where(null_or_nan(raw, "passenger_count")).alias("missing_passengers"),
        count_where(F.col("trip_distance") <= 0).alias("nonpositive_distance"),
        count_where(F.col("total_amount") <= 0).alias("nonpositive_total"),
        count_where(F.col("payment_type") == 0).alias("flex_rows"),
        (F.count_if(~valid) / rows).alias("dropped_share"),
    )


TRIP_IDENTITY = ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID"]


def voided_trip_pairs(raw: DataFrame) -> DataFrame:
    """Voids (negative totals) per delivery, and how many cancel an original trip.

    A void is matched when its delivery holds a row with the same vendor,
    times and zones and the opposite total; NULL in any of those matches
    nothing. One scan groups voids with their originals, copies of a trip
    collapse before the shuffle, and a second aggregation adds up deliveries.
    """
    total = F.col("total_amount")
    trips = raw.groupBy(*DELIVERY_KEYS, *TRIP_IDENTITY, F.abs(total).alias("size")).agg(
        F.count_if(total < 0).alias("voids"),
        F.count_if(total > 0).alias("originals"),
        F.sum(F.when(total < 0, total)).alias("amount"),
    )
    known = F.lit(True)
    for c in TRIP_IDENTITY:
        known = known & F.col(c).isNotNull()
    out = trips.groupBy(*DELIVERY_KEYS).agg(
        F.sum("voids").alias("void_rows"),
        F.sum(F.when(known & (F.col("originals") > 0), F.col("voids")).otherwise(0)).alias("matched_voids"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("voided_amount"),
    )
    return out.select(
        *DELIVERY_KEYS,
        "void_rows",
        "matched_voids",
        (F.col("void_rows") - F.col("matched_voids")).alias("unmatched_voids"),
        "voided_amount",
    )


def fare_component_mismatch(raw: DataFrame, tolerance: float = 0.011) -> DataFrame:
    """Rows whose total differs from the sum of its money components by more than a cent.

    NULL components count as 0. Rows with a NULL or NaN total, or a NaN
    component, are skipped.
    """
    comp_sum = None
    any_nan = F.lit(False)
    for c in MONEY_COMPONENTS:
        v = F.coalesce(F.col(c), F.lit(0.0))
        comp_sum = v if comp_sum is None else comp_sum + v
        any_nan = any_nan | is_nan(F.col(c))
    total = F.col("total_amount")
    skipped = total.isNull() | is_nan(total) | any_nan
    diff = F.abs(total - comp_sum)
    bad = ~skipped & (diff > tolerance)
    return raw.groupBy(*DELIVERY_KEYS).agg(
        F.count_if(~skipped).alias("checked_rows"),
        F.count_if(bad).alias("mismatched_rows"),
        F.count_if(skipped).alias("skipped_rows"),
        F.max(F.when(bad, diff)).alias("max_abs_diff"),
    )


def speed_outliers(clean: DataFrame, max_mph: float = 80.0, max_minutes: float = 1440.0) -> DataFrame:
    """Clean rows per delivery with a non-positive or too long duration, or too high a speed."""
    d = F.col("trip_duration_minutes")
    dist = F.col("trip_distance")
    fast = (d > 0) & ~is_nan(dist) & (dist / (d / 60.0) > max_mph)
    return clean.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        count_where(d <= 0).alias("nonpositive_duration"),
        count_where(d > max_minutes).alias("too_long"),
        count_where(fast).alias("too_fast"),
    )


def _sum_numbers(c: Column) -> Column:
    """Sum ignoring NULL and NaN; 0 when nothing is left."""
    return F.coalesce(F.sum(F.when(~is_nan(c), c)), F.lit(0.0))


def payment_mix(raw: DataFrame) -> DataFrame:
    """Rows and money totals per delivery and payment type, voids and disputes included."""
    return raw.groupBy(*DELIVERY_KEYS, "payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum_numbers(F.col("total_amount")).alias("total_amount"),
        _sum_numbers(F.col("tip_amount")).alias("tip_amount"),
        count_where(F.col("total_amount") < 0).alias("negative_rows"),
    )


def congestion_fee_totals(raw: DataFrame) -> DataFrame:
    """Congestion surcharge and central-zone fee totals per delivery, with their NULL counts."""
    return raw.groupBy(*DELIVERY_KEYS).agg(
        F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("congestion_total"),
        F.coalesce(F.sum("cbd_congestion_fee"), F.lit(0.0)).alias("cbd_total"),
        F.count_if(F.col("congestion_surcharge").isNull()).alias("congestion_missing"),
        F.count_if(F.col("cbd_congestion_fee").isNull()).alias("cbd_missing"),
    )


def store_and_forward_share(raw: DataFrame) -> DataFrame:
    """Per vendor: rows flagged store-and-forward, not flagged, missing, or unreadable.

    The flag is compared after stripping white space of any kind and
    upper-casing, so ``' y'`` counts as ``Y``.
    """
    flag = F.upper(strip_space(F.col("store_and_fwd_flag")))
    return raw.groupBy("VendorID").agg(
        count_where(flag == "Y").alias("flagged"),
        count_where(flag == "N").alias("unflagged"),
        F.count_if(flag.isNull()).alias("missing"),
        count_where(~flag.isin("Y", "N")).alias("other"),
    )


def delivery_volume_change(raw: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Per delivery: raw, clean and in-period rows, and the raw volume against the previous month.

    One scan: the cleaning rule and the in-period test are evaluated as
    flags on every raw row and counted per delivery. The previous delivery
    is the previous calendar month (a join on the month index); without
    one, the change is NULL. A delivery is flagged when its raw rows move
    by more than ``threshold`` of the previous month's.
    """
    p = cast_column(F.col("passenger_count"), "int")
    valid = F.coalesce(valid_trip(p, F.col("trip_distance"), F.col("total_amount")), F.lit(False))
    pickup = cast_column(F.col(PICKUP), "timestamp")
    same_month = F.coalesce(
        (F.year(pickup) == F.col("src_year")) & (F.month(pickup) == F.col("src_month")), F.lit(False)
    )
    m = raw.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("clean_rows"),
        F.count_if(valid & same_month).alias("in_period_rows"),
    ).withColumn("idx", month_index(F.col("src_year"), F.col("src_month")))
    out = attach_previous(m, "idx", ["raw_rows"])
    change = (F.col("raw_rows") - F.col("prev_raw_rows")) / F.col("prev_raw_rows")
    return out.select(
        *DELIVERY_KEYS, "raw_rows", "clean_rows", "in_period_rows", "prev_raw_rows",
        change.alias("raw_change"),
        F.coalesce(F.abs(change) > threshold, F.lit(False)).alias("flagged"),
    )
