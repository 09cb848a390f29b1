"""Casting raw columns to their target types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_column(c: Column, target: T.DataType, strict: bool = False) -> Column:
    """Cast one column.

    Numbers cast to an integer type truncate toward zero (1.9 -> 1,
    0.9 -> 0). By default a value the target cannot represent (NaN, an
    overflow, unparsable text) becomes NULL whatever the ANSI setting;
    ``strict=True`` uses a plain cast, which raises under ANSI mode.
    """
    return c.cast(target) if strict else c.try_cast(target)


def conform(
    df: DataFrame,
    fields: Sequence[tuple[str, T.DataType]],
    strict: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep ``carry`` columns as they are, then each field cast to its type.

    One projection, so Catalyst prunes every other column out of the scan.
    A field missing from ``df`` fails analysis, as it should.
    """
    cols = [F.col(c) for c in carry]
    cols += [cast_column(F.col(n), t, strict).alias(n) for n, t in fields]
    return df.select(*cols)
