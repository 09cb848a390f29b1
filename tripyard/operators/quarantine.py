"""Delivered trips that do not reach their month's Silver partition, with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.casts import cast_column
from tripyard.operators.clean import PICKUP
from tripyard.operators.landing import periods_of
from tripyard.schema import DELIVERY_KEYS, TRIP_FIELDS
from tripyard.sources.lake import Lake, clear_partition, replace_partitions, without

REASONS = "reasons"
_TYPES = dict(TRIP_FIELDS)


def failed_tests() -> Column:
    """Names of all tests a raw row fails; empty exactly for the rows that its month's Silver partition gets.

    Passengers, distance and total must be above zero after the casts of the
    cleaning (NULL fails, NaN passes), and the pickup must fall in the
    delivery's month.
    """
    positive = {c: cast_column(F.col(c), _TYPES[c]) > 0 for c in ("passenger_count", "trip_distance", "total_amount")}
    in_month = (F.year(PICKUP) == F.col("src_year")) & (F.month(PICKUP) == F.col("src_month"))
    tests = positive | {"pickup_month": in_month}
    failed = [F.when(~F.coalesce(passed, F.lit(False)), F.lit(name)) for name, passed in tests.items()]
    return F.array_compact(F.array(*failed))


def quarantined(deliveries: DataFrame) -> DataFrame:
    """Raw rows (with their delivery period) that fail a test, unchanged, plus ``reasons``."""
    return deliveries.withColumn(REASONS, failed_tests()).where(F.size(REASONS) > 0)


def quarantine(deliveries: DataFrame, lake: Lake) -> None:
    """Store the rejected rows of each delivery apart from Silver, replacing those it had before."""
    rows = quarantined(deliveries)
    replace_partitions(rows, lake.quarantine_root, DELIVERY_KEYS)
    present = set(periods_of(rows))
    for p in periods_of(deliveries):
        if p not in present:
            clear_partition(lake.spark, lake.quarantine_dir(p), without(rows.schema, DELIVERY_KEYS))


def read_quarantine(lake: Lake, columns: T.StructType) -> DataFrame:
    """All rejected rows; ``columns`` is the schema of :func:`quarantined`."""
    return lake.spark.read.schema(columns).parquet(lake.quarantine_root).select(*columns.fieldNames())
