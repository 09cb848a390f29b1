"""Zone-based views of trips: top zones, borough demand, flows, airports, unknown ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.predicates import is_nan
from tripyard.functions.text import tidy_name
from tripyard.operators.lookup import attach

UNMATCHED = "Unmatched"
MONTH = ["pickup_year", "pickup_month"]


def top_pickup_zones(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with most trips per month, with their names.

    Ties go to the smaller id, NULL last. Counting happens first, so the
    ranking window sees one row per zone and month; Spark also applies the
    rank limit inside each task before the window's shuffle.
    """
    counts = trips.groupBy(*MONTH, "PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy(*MONTH).orderBy(F.desc("trips"), F.asc_nulls_last("PULocationID"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    named = attach(ranked, zones, "PULocationID", "LocationID", [("Borough", "Borough"), ("Zone", "Zone")])
    return named.select(*MONTH, F.col("rank").cast("int"), "PULocationID", "Borough", "Zone", "trips")


def _borough(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(UNMATCHED))


def borough_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per month, pickup borough and hour; unknown zones are 'Unmatched'.

    Trips are counted per zone first, so the join with the lookup sees one
    row per zone and hour and a hot zone cannot skew it.
    """
    per_zone = trips.groupBy(*MONTH, "pickup_hour", "PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")
    )
    named = attach(per_zone, zones, "PULocationID", "LocationID", [("Borough", "pu_borough")])
    return named.groupBy(*MONTH, _borough("pu_borough").alias("borough"), "pickup_hour").agg(
        F.sum("n").alias("trips"), F.sum("rev").alias("revenue")
    )


def od_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and average duration between pickup and dropoff boroughs per month.

    Trips are added up per zone pair before both lookups.
    """
    pairs = trips.groupBy(*MONTH, "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("rev"),
        F.sum("trip_duration_minutes").alias("duration_sum"),
        F.count("trip_duration_minutes").alias("duration_n"),
    )
    named = attach(pairs, zones, "PULocationID", "LocationID", [("Borough", "pu_borough")])
    named = attach(named, zones, "DOLocationID", "LocationID", [("Borough", "do_borough")])
    return named.groupBy(
        *MONTH, _borough("pu_borough").alias("from_borough"), _borough("do_borough").alias("to_borough")
    ).agg(
        F.sum("n").alias("trips"),
        F.sum("rev").alias("revenue"),
        F.try_divide(F.sum("duration_sum"), F.sum("duration_n")).alias("avg_duration"),
    )


def airport_pickups(trips: DataFrame, zones: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Per month: trips picked up in airport zones, their share, average total and distance.

    Trips are added up per pickup zone before the lookup; NaN distances are left out.
    """
    distance = F.when(~is_nan(F.col("trip_distance")), F.col("trip_distance"))
    per_zone = trips.groupBy(*MONTH, "PULocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("total_sum"),
        F.count("total_amount").alias("total_n"),
        F.sum(distance).alias("dist_sum"),
        F.count(distance).alias("dist_n"),
    )
    named = attach(per_zone, zones, "PULocationID", "LocationID", [("service_zone", "service_zone")])
    air = F.coalesce(F.col("service_zone") == service_zone, F.lit(False))
    of_air = lambda column: F.sum(F.when(air, F.col(column)))
    m = named.groupBy(*MONTH).agg(
        F.coalesce(of_air("n"), F.lit(0)).alias("airport_trips"),
        F.sum("n").alias("all_trips"),
        F.try_divide(of_air("total_sum"), of_air("total_n")).alias("avg_total"),
        F.try_divide(of_air("dist_sum"), of_air("dist_n")).alias("avg_distance"),
    )
    share = (F.col("airport_trips") / F.col("all_trips")).alias("share")
    return m.select(*MONTH, "airport_trips", "all_trips", share, "avg_total", "avg_distance")


def _zone_uses(raw: DataFrame) -> DataFrame:
    """One row per zone id use: (location_id, as_pickup, as_dropoff) flags."""
    uses = F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
    )
    return raw.select(F.inline(uses))


def unknown_zone_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips but missing from the lookup (NULL included), with use counts.

    Each trip contributes its pickup and its dropoff id; the counts are
    pre-aggregated per id before the anti join with the lookup.
    """
    counts = _zone_uses(raw).groupBy("location_id").agg(
        F.sum("p").cast("bigint").alias("as_pickup"), F.sum("d").cast("bigint").alias("as_dropoff")
    )
    known = zones.select(F.col("LocationID").alias("location_id"))
    return counts.join(known, "location_id", "left_anti")


def zone_dimension(zones: DataFrame, raw: DataFrame) -> DataFrame:
    """The zone lookup with tidy names, plus placeholder rows for ids used but not listed.

    Names are NFC-composed with white space squeezed. ``name_clash`` marks
    rows whose name equals another row's ignoring case.
    """
    listed = zones.select(
        F.col("LocationID").alias("location_id"),
        tidy_name(F.col("Borough")).alias("borough"),
        tidy_name(F.col("Zone")).alias("zone_name"),
        F.col("service_zone"),
        F.lit(True).alias("is_listed"),
    )
    used = _zone_uses(raw).select("location_id").where(F.col("location_id").isNotNull()).distinct()
    known = zones.select(F.col("LocationID").alias("location_id"))
    unlisted = used.join(known, "location_id", "left_anti").select(
        "location_id",
        F.lit(UNMATCHED).alias("borough"),
        F.lit(None).cast("string").alias("zone_name"),
        F.lit(None).cast("string").alias("service_zone"),
        F.lit(False).alias("is_listed"),
    )
    # Only named rows can clash; the others stay out of the window, where they would form one group.
    same_name = Window.partitionBy(F.lower("zone_name"))
    named = listed.where(F.col("zone_name").isNotNull()).withColumn("name_clash", F.count(F.lit(1)).over(same_name) > 1)
    nameless = listed.where(F.col("zone_name").isNull()).unionByName(unlisted)
    return named.unionByName(nameless.withColumn("name_clash", F.lit(False)))


def hot_zone_daily_share(trips: DataFrame) -> DataFrame:
    """Per pickup date: the busiest pickup zone, its trips, the day's trips and its share.

    Ties go to the smaller id and a NULL id ranks after every id. The pick
    is a ``max`` over (trips, id present, -id), so no window or sort is needed.
    """
    counts = trips.groupBy("pickup_date", "PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    best = F.max(
        F.struct(
            F.col("trips"),
            F.col("PULocationID").isNotNull().alias("listed"),
            (-F.col("PULocationID")).alias("neg_id"),
        )
    )
    per_day = counts.groupBy("pickup_date").agg(best.alias("best"), F.sum("trips").alias("day_trips"))
    return per_day.select(
        "pickup_date",
        (-F.col("best.neg_id")).cast("int").alias("top_zone"),
        F.col("best.trips").alias("top_trips"),
        "day_trips",
        (F.col("best.trips") / F.col("day_trips")).alias("share"),
    )


def zone_pair_durations(trips: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone pair: trips, average and longest duration."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.max("trip_duration_minutes").alias("max_duration"),
    )
