"""Predicates over trip columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def null_or_nan(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN for a floating-point column.

    ``isnan`` is only applied to float and double columns: other types
    (dates, timestamps, strings) have no NaN.
    """
    c = F.col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_nan(c: Column) -> Column:
    """NaN test that is false (not NULL) on NULL input."""
    return F.coalesce(F.isnan(c), F.lit(False))


def valid_trip(passengers: Column, distance: Column, total: Column) -> Column:
    """The validity rule: passengers, distance and total all positive.

    NULL fails. NaN passes, since Spark orders NaN above every number.
    """
    return (passengers > 0) & (distance > 0) & (total > 0)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false and no rows give 0."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
