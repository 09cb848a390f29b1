"""Usual fares, learnt from trips of earlier months, to find trips charged far off them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.clean import in_period_trips

RATE = "RatecodeID"
INPUTS = {"miles": "trip_distance", "minutes": "trip_duration_minutes"}
#: Values beyond so many times the 99th percentile of a rate are taken for faults of the meter.
PLAUSIBLE = 3
COPIED = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "PULocationID", "DOLocationID", RATE, "fare_amount"]


def _finite(name: str) -> Column:
    """The column's value, NULL where it is NaN or infinite."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def _trips(deliveries: DataFrame) -> DataFrame:
    return in_period_trips(deliveries, carry=[RATE]).withColumns({k: _finite(c) for k, c in INPUTS.items()})


def learn_fares(deliveries: DataFrame) -> DataFrame:
    """A model of the usual fare: one row per rate code, and one for all trips together (``all_rates``).

    The fare of a rate is a base amount plus an amount per mile and per minute,
    fitted by least squares to its trips between the 1st and the 99th percentile
    of fare, distance and duration. A few rows result, whatever the input's size.
    """
    trips = _trips(deliveries).withColumn("fare", _finite("fare_amount")).where("fare IS NOT NULL").select(RATE, "fare", *INPUTS)
    usual = {c: F.percentile_approx(c, [0.01, 0.5, 0.99]).alias(f"usual_{c}") for c in ("fare", *INPUTS)}
    rates = trips.rollup(RATE).agg(F.grouping(RATE).cast("boolean").alias("all_rates"), *usual.values())

    typical = F.lit(True)
    for c in usual:
        typical = typical & F.col(c).between(F.col(f"usual_{c}")[0], F.col(f"usual_{c}")[2])
    own = rates.where("NOT all_rates").withColumnRenamed(RATE, "rate")
    fitted = trips.join(own, F.col(RATE).eqNullSafe(F.col("rate"))).where(typical).groupBy("rate").agg(
        F.var_pop("miles").alias("v1"), F.var_pop("minutes").alias("v2"), F.covar_pop("miles", "minutes").alias("c12"),
        F.covar_pop("miles", "fare").alias("c1"), F.covar_pop("minutes", "fare").alias("c2"),
        F.avg("miles").alias("m1"), F.avg("minutes").alias("m2"), F.avg("fare").alias("m"),
    )
    # Where distance and duration hardly vary, or only together, they can't be told apart: no fit then.
    spread = F.expr("v1 * v2 - c12 * c12")
    apart = F.when(spread > 1e-6 * F.col("v1") * F.col("v2"), spread)
    fitted = fitted.withColumns({"per_mile": F.expr("c1 * v2 - c2 * c12") / apart, "per_minute": F.expr("c2 * v1 - c1 * c12") / apart})
    fitted = fitted.select("rate", "per_mile", "per_minute", F.expr("m - per_mile * m1 - per_minute * m2").alias("base"))
    same = rates[RATE].eqNullSafe(fitted["rate"]) & ~F.col("all_rates")
    return rates.join(fitted, same, "left").drop("rate")


def expected_fares(deliveries: DataFrame, model: DataFrame) -> DataFrame:
    """In-period trips with the fare that ``model`` expects for them; their own amounts play no part.

    A missing or implausible distance or duration counts as the usual one of the
    rate. Rates that were not learnt get the median fare of all trips, and 0 if
    the model has seen none.
    """
    overall = model.where("all_rates").select(F.col("usual_fare")[1]).first()
    overall = overall[0] if overall and overall[0] is not None else 0.0
    rates = model.where("NOT all_rates").withColumnRenamed(RATE, "rate")
    trips = _trips(deliveries).join(rates, F.col(RATE).eqNullSafe(F.col("rate")), "left")
    value = {}
    for c in INPUTS:
        plausible = (F.col(c) > 0) & (F.col(c) <= PLAUSIBLE * F.col(f"usual_{c}")[2])
        value[c] = F.when(plausible, F.col(c)).otherwise(F.col(f"usual_{c}")[1])
    fare = F.col("base") + F.col("per_mile") * value["miles"] + F.col("per_minute") * value["minutes"]
    fare = F.coalesce(F.greatest(fare, F.lit(0.0)), F.col("usual_fare")[1], F.lit(overall))
    return trips.select(*COPIED, fare.alias("expected_fare"))
