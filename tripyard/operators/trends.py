"""Trend and distribution views over in-period trips and marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.calendar import month_index
from tripyard.functions.predicates import count_where, is_nan
from tripyard.schema import DAILY_KEYS, HOURLY_KEYS

MONTH = ["pickup_year", "pickup_month"]


def attach_previous(df: DataFrame, index: str, columns, prefix: str = "prev_") -> DataFrame:
    """Add the ``columns`` of the row whose ``index`` is one less (NULL when there is none).

    Each row is sent to its own index and, as the "previous" values, to the
    next index; one aggregation then puts them side by side. Unlike a
    self-join this reads ``df`` once, and unlike an ordered window it needs
    no single partition.
    """
    row_t = T.StructType(df.schema.fields)
    prev_t = T.StructType([T.StructField(prefix + c, df.schema[c].dataType) for c in columns])
    own = F.struct(
        F.col(index).alias("_k"), F.struct(*df.columns).alias("row"), F.lit(None).cast(prev_t).alias("prev")
    )
    nxt = F.struct(
        (F.col(index) + 1).alias("_k"),
        F.lit(None).cast(row_t).alias("row"),
        F.struct(*[F.col(c).alias(prefix + c) for c in columns]).alias("prev"),
    )
    spread = df.select(F.explode(F.array(own, nxt)).alias("e")).select("e.*")
    paired = spread.groupBy("_k").agg(
        F.any_value("row", True).alias("row"), F.any_value("prev", True).alias("prev")
    )
    return paired.where(F.col("row").isNotNull()).select("row.*", *[F.col(f"prev.{prefix}{c}") for c in columns])


def rolling_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    """Per pickup date: trips that day and over the ``days`` calendar days ending that day.

    Instead of one window over all dates (which Spark would run in a single
    task), each date's count is sent to the ``days`` dates whose span it
    falls in and summed there; dates without trips count 0. The date's own
    count travels along, so the daily counts are read once.
    """
    per_day = trips.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    offsets = F.sequence(F.lit(0), F.lit(days - 1))
    spread = per_day.select(
        F.explode(
            F.transform(
                offsets,
                lambda k: F.struct(
                    F.date_add(F.col("pickup_date"), k).alias("pickup_date"),
                    F.col("trips").alias("contrib"),
                    F.when(k == 0, F.col("trips")).alias("own"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    sums = spread.groupBy("pickup_date").agg(
        F.max("own").alias("trips"), F.sum("contrib").alias(f"trips_{days}d")
    )
    return sums.where(F.col("trips").isNotNull())


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, revenue, average distance, card tip rate, change in trips.

    ``trips`` must carry the raw ``payment_type``. The change is against the
    previous calendar month, found by a join on the month index, and NULL
    when that month has no trips.
    """
    d = F.col("trip_distance")
    card = F.col("payment_type") == 1
    m = trips.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(F.when(~is_nan(d), d)).alias("avg_distance"),
        count_where(card & (F.col("tip_amount") > 0)).alias("card_tipped"),
        count_where(card).alias("card_rows"),
    ).withColumn("idx", month_index(F.col("pickup_year"), F.col("pickup_month")))
    out = attach_previous(m, "idx", ["trips"])
    return out.select(
        *MONTH,
        "trips",
        "revenue",
        "avg_distance",
        F.when(F.col("card_rows") > 0, F.col("card_tipped") / F.col("card_rows")).alias("card_tip_rate"),
        (F.col("trips") - F.col("prev_trips")).alias("trips_change"),
    )


# Distance bands in miles: label and lower bound; each band ends where the next begins.
DISTANCE_BANDS = [("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5-10", 5.0), ("10-20", 10.0), ("20+", 20.0)]


def distance_band(d: Column) -> Column:
    expr = F.when(is_nan(d), F.lit("NaN"))
    for label, lower in reversed(DISTANCE_BANDS[1:]):
        expr = expr.when(d >= lower, F.lit(label))
    return expr.otherwise(F.lit(DISTANCE_BANDS[0][0]))


def distance_histogram(trips: DataFrame) -> DataFrame:
    """In-period trips per month and distance band."""
    return trips.groupBy(*MONTH, distance_band(F.col("trip_distance")).alias("band")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per pickup hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so the
    shuffle carries one small sketch per hour and task; its rank error is
    at most ``1 / accuracy`` of the group size.
    """
    d = trips.where(F.col("trip_duration_minutes").isNotNull())
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    agg = d.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return agg.select("pickup_hour", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def distinct_od_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (pickup, dropoff) zone pairs per month, with exact trip counts.

    A HyperLogLog++ sketch per task and month (relative standard deviation
    ``rsd``). Spark's hash passes over NULLs, so flags tell (5, NULL) from (NULL, 5).
    """
    ids = [F.col("PULocationID"), F.col("DOLocationID")]
    pair = F.struct(*ids, *[c.isNull() for c in ids])
    return trips.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("od_pairs")
    )


def busiest_hour(hourly: DataFrame) -> DataFrame:
    """Per month and weekday of an hourly mart: the hour with most trips and its share.

    Ties go to the earlier hour.
    """
    best = F.max(F.struct(F.col("total_trips"), (-F.col("pickup_hour")).alias("neg_hour")))
    agg = hourly.groupBy(*DAILY_KEYS).agg(best.alias("best"), F.sum("total_trips").alias("all_trips"))
    return agg.select(
        *DAILY_KEYS,
        (-F.col("best.neg_hour")).cast("int").alias("pickup_hour"),
        F.col("best.total_trips").alias("total_trips"),
        (F.col("best.total_trips") / F.col("all_trips")).alias("share"),
    )


def reconcile_trips(trips: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Daily and hourly marts of ``trips`` computed independently in one scan, then compared.

    The two marts are grouping sets of one aggregation (each set aggregates
    the trips themselves); a second aggregation per month and weekday puts
    the daily values next to the sum of the hourly ones.
    """
    sets = trips.groupingSets([HOURLY_KEYS, DAILY_KEYS], *HOURLY_KEYS).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.grouping_id().alias("gid"),
    )
    daily, hourly = F.col("gid") == 1, F.col("gid") == 0
    # The day's (at most 24) hourly revenues are added in hour order, so the
    # roll-up does not depend on how Spark partitioned the hours.
    by_hour = F.array_sort(F.collect_list(F.when(hourly, F.struct("pickup_hour", "total_revenue"))))
    both = sets.groupBy(*DAILY_KEYS).agg(
        F.coalesce(F.sum(F.when(daily, F.col("total_trips"))), F.lit(0)).alias("daily_trips"),
        F.coalesce(F.sum(F.when(hourly, F.col("total_trips"))), F.lit(0)).alias("hourly_trips"),
        F.coalesce(F.sum(F.when(daily, F.col("total_revenue"))), F.lit(0.0)).alias("daily_revenue"),
        F.aggregate(by_hour, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["total_revenue"], F.lit(0.0))).alias(
            "hourly_revenue"
        ),
    )
    return _with_match(both, rel_tol)


def _with_match(both: DataFrame, rel_tol: float) -> DataFrame:
    a, b = F.col("daily_revenue"), F.col("hourly_revenue")
    close = (a == b) | (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    return both.select(
        *DAILY_KEYS, "daily_trips", "hourly_trips", "daily_revenue", "hourly_revenue",
        ((F.col("daily_trips") == F.col("hourly_trips")) & F.coalesce(close, F.lit(False))).alias("matches"),
    )


def warehouse_drift(warehouse_daily: DataFrame, lake_daily: DataFrame) -> DataFrame:
    """Warehouse daily rows against the daily mart rebuilt from the lake.

    Warehouse rows without a year or month are ignored and repeated rows are
    summed. Only months present on both sides are compared; a weekday absent
    on one side counts 0 there. Both sides are tagged and aggregated in one
    union, and the both-sides test is a window per month over at most seven
    rows.
    """
    wh = warehouse_daily.where(F.col("pickup_year").isNotNull() & F.col("pickup_month").isNotNull()).select(
        *DAILY_KEYS, F.col("total_trips").alias("w_trips"), F.col("total_revenue").alias("w_rev"),
        F.lit(None).cast("bigint").alias("l_trips"), F.lit(None).cast("double").alias("l_rev"),
        F.lit(True).alias("w"), F.lit(False).alias("l"),
    )
    lake = lake_daily.select(
        *DAILY_KEYS, F.lit(None).cast("bigint").alias("w_trips"), F.lit(None).cast("double").alias("w_rev"),
        F.col("total_trips").alias("l_trips"), F.col("total_revenue").alias("l_rev"),
        F.lit(False).alias("w"), F.lit(True).alias("l"),
    )
    both = wh.unionByName(lake).groupBy(*DAILY_KEYS).agg(
        F.coalesce(F.sum("w_trips"), F.lit(0)).alias("warehouse_trips"),
        F.coalesce(F.sum("l_trips"), F.lit(0)).alias("lake_trips"),
        F.coalesce(F.sum("w_rev"), F.lit(0.0)).alias("warehouse_revenue"),
        F.coalesce(F.sum("l_rev"), F.lit(0.0)).alias("lake_revenue"),
        F.max("w").alias("w"), F.max("l").alias("l"),
    )
    month = Window.partitionBy(*MONTH)
    shared = both.withColumn("shared", F.max("w").over(month) & F.max("l").over(month)).where("shared")
    return shared.select(
        *DAILY_KEYS, "warehouse_trips", "lake_trips",
        (F.col("warehouse_trips") - F.col("lake_trips")).alias("trip_diff"),
        "warehouse_revenue", "lake_revenue",
    )


def tip_rate_by_hour(trips: DataFrame) -> DataFrame:
    """Card-paid trips per pickup hour: average tip as a share of fare, share tipped.

    ``trips`` must carry ``payment_type``. Rows need a positive, non-NaN fare
    and a known tip.
    """
    fare, tip = F.col("fare_amount"), F.col("tip_amount")
    keep = (F.col("payment_type") == 1) & (fare > 0) & ~is_nan(fare) & tip.isNotNull()
    agg = trips.where(keep).groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(tip / fare).alias("avg_tip_rate"),
        F.count_if(tip > 0).alias("tipped"),
    )
    return agg.select("pickup_hour", "trips", "avg_tip_rate", (F.col("tipped") / F.col("trips")).alias("tipped_share"))
