"""How many taxis are occupied at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.clean import DROPOFF, PICKUP, in_period_trips

HOUR_MICROS = 3_600_000_000


def fleet_in_use(deliveries: DataFrame) -> DataFrame:
    """Largest and average number of trips under way in every hour of the months that have trips.

    A trip is under way from its pickup up to its dropoff; one that ends when
    another starts doesn't overlap it. Trips without a dropoff after the pickup
    never are. A trip counts in all hours it touches, however long it lasts.

    Trips are not repeated per hour. Each adds 1 at its pickup and takes 1 away at
    its dropoff; these changes are added up per instant before they are sorted
    within their hour. What is under way when an hour starts is the sum of all
    earlier hours' changes, a table of one row an hour.
    """
    under_way = F.coalesce(F.col(DROPOFF) > F.col(PICKUP), F.lit(False))
    start = F.struct(F.col(PICKUP).alias("at"), under_way.cast("long").alias("change"), F.lit(True).alias("pickup"))
    end = F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).cast("long").alias("change"), F.lit(False).alias("pickup"))
    changes = in_period_trips(deliveries).select(F.explode(F.when(under_way, F.array(start, end)).otherwise(F.array(start))).alias("c"))
    instants = changes.select("c.*").groupBy("at").agg(F.sum("change").alias("change"), F.bool_or("pickup").alias("pickup"))

    within = Window.partitionBy("hour").orderBy("at")
    passed = F.pmod(F.unix_micros("at"), F.lit(HOUR_MICROS))
    hours = (
        instants.withColumns({"hour": F.date_trunc("hour", "at"), "passed": passed})
        .withColumn("level", F.sum("change").over(within))
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            # The level at the start of the hour counts too, unless it changes at that very instant.
            F.greatest(F.max("level"), F.when(F.min("passed") > 0, 0)).alias("rise"),
            F.sum(F.col("change") * (HOUR_MICROS - F.col("passed"))).alias("micros"),
            F.bool_or("pickup").alias("pickup"),
        )
    )
    first = F.trunc("hour", "month")
    months = hours.where("pickup").select(first.alias("first")).distinct()
    dates = months.select(F.explode(F.sequence("first", F.last_day("first"))).alias("date"))
    calendar = dates.select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("number"))
    calendar = calendar.withColumn("hour", F.col("date").cast("timestamp") + F.make_interval(hours="number"))

    earlier = Window.partitionBy(F.lit(0)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    all_hours = calendar.join(hours, "hour", "full").withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    nothing = F.lit(0).cast("long")
    return all_hours.where("date IS NOT NULL").select(
        "date",
        F.col("number").alias("hour"),
        (F.col("before") + F.coalesce("rise", nothing)).alias("peak_trips"),
        ((F.col("before") * HOUR_MICROS + F.coalesce("micros", nothing)) / HOUR_MICROS).alias("avg_trips"),
    )
