"""Joining aggregated trips to a dimension table such as the zone lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: Sequence[tuple[str, str]], how: str = "left"
) -> DataFrame:
    """Left-join dimension ``columns`` ((source, alias) pairs) onto ``fact`` by key.

    NULL fact keys match nothing and keep NULL attributes. Spark chooses the
    join from the measured sizes of both sides.
    """
    key = f"__{fact_key}_key"
    side = dim.select(F.col(dim_key).alias(key), *[F.col(s).alias(a) for s, a in columns])
    return fact.join(side, fact[fact_key] == side[key], how).drop(key)
