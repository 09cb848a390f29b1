"""Revenue once voids have cancelled the trips they reverse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.profiles import TRIP_IDENTITY
from tripyard.operators.quarantine import failed_tests
from tripyard.schema import DELIVERY_KEYS


def net_revenue(deliveries: DataFrame) -> DataFrame:
    """Gross, cancelled and net trips and revenue per pickup month.

    A void is a row with a negative total. It cancels one trip of its delivery
    with the same vendor, times and zones and the opposite total; NULL in any
    of these matches nothing. Trips and voids of one identity are counted
    together in one scan, and the smaller number of the two cancels out.
    """
    total = F.col("total_amount")
    counted = F.size(failed_tests()) == 0
    alike = deliveries.groupBy(*DELIVERY_KEYS, *TRIP_IDENTITY, F.abs(total).alias("total")).agg(
        F.count_if(counted).alias("trips"), F.count_if(F.coalesce(total < 0, F.lit(False))).alias("voids")
    )
    known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in TRIP_IDENTITY))
    alike = alike.where("trips > 0").withColumn("cancelled", F.when(known, F.least("trips", "voids")).otherwise(0))
    # Without the condition, no cancelled trip times a NaN total would be NaN.
    money = lambda n: F.sum(F.when(F.col(n) > 0, F.col(n) * F.col("total")).otherwise(0.0))
    months = alike.groupBy(*DELIVERY_KEYS).agg(
        F.sum("trips").alias("gross_trips"),
        money("trips").alias("gross_revenue"),
        F.sum("cancelled").alias("cancelled_trips"),
        money("cancelled").alias("cancelled_revenue"),
    )
    return months.select(
        F.col("src_year").alias("pickup_year"),
        F.col("src_month").alias("pickup_month"),
        *months.columns[2:],
        (F.col("gross_trips") - F.col("cancelled_trips")).alias("net_trips"),
        (F.col("gross_revenue") - F.col("cancelled_revenue")).alias("net_revenue"),
    )
