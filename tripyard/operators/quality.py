"""Data quality reports computed in one aggregation.

A report counts rows, NULL-or-NaN values of a list of critical columns,
and three range checks. Its status is ``PASSED`` when no critical value is
missing and ``WARNINGS`` otherwise; range counts never change the status
and the report never blocks a job. All checks share one scan: they are
conditional counts of a single ``agg``, optionally grouped (for example per
delivery), or attached to another action with ``DataFrame.observe``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.predicates import count_where, null_or_nan
from tripyard.schema import BRONZE_CRITICAL, SILVER_CRITICAL

PASSED = "PASSED"
WARNINGS = "WARNINGS"

# Range checks: (report column, data column, predicate).
RANGE_CHECKS = [
    ("negative_total", "total_amount", lambda c: c < 0),
    ("negative_duration", "trip_duration_minutes", lambda c: c < 0),
    ("nonpositive_distance", "trip_distance", lambda c: c <= 0),
]

REPORT_COLUMNS = [
    "layer",
    "total_rows",
    "null_counts",
    "negative_total",
    "negative_duration",
    "nonpositive_distance",
    "status",
]


def default_columns(layer: str) -> list[str]:
    """The critical columns of a layer: ``Bronze`` has six, any other layer seven."""
    return list(BRONZE_CRITICAL) if layer == "Bronze" else list(SILVER_CRITICAL)


class QualityReport:
    """Aggregate expressions of one report over ``df``'s schema.

    ``critical_columns`` defaults to the layer's list. Names match the
    schema case-sensitively; absent ones are listed in ``missing``.
    """

    def __init__(self, df: DataFrame, layer: str, critical_columns: Sequence[str] | None = None):
        wanted = default_columns(layer) if critical_columns is None else list(critical_columns)
        present = set(df.columns)
        self.layer = layer
        self.columns = [c for c in wanted if c in present]
        self.missing = [c for c in wanted if c not in present]
        self._df = df
        self._ranges = [(name, col, pred) for name, col, pred in RANGE_CHECKS if col in present]

    def aggregates(self) -> list[Column]:
        """Flat aggregate columns: ``total_rows``, ``nn_<i>`` per column, range counts."""
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        aggs += [count_where(null_or_nan(self._df, c)).alias(f"nn_{i}") for i, c in enumerate(self.columns)]
        aggs += [count_where(pred(F.col(col))).alias(name) for name, col, pred in self._ranges]
        return aggs

    def finish(self, agg_row: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Shape the aggregate row(s) into report columns."""
        pairs: list[Column] = []
        for i, c in enumerate(self.columns):
            pairs += [F.lit(c), F.col(f"nn_{i}")]
        null_counts = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,bigint>")
        missing_sum = F.lit(0).cast("bigint")
        for i in range(len(self.columns)):
            missing_sum = missing_sum + F.col(f"nn_{i}")
        present_ranges = {name for name, _, _ in self._ranges}
        ranges = [
            (F.col(name) if name in present_ranges else F.lit(None).cast("bigint")).alias(name)
            for name, _, _ in RANGE_CHECKS
        ]
        return agg_row.select(
            *keys,
            F.lit(self.layer).alias("layer"),
            F.col("total_rows"),
            null_counts.alias("null_counts"),
            *ranges,
            F.array(*[F.lit(m) for m in self.missing]).cast("array<string>").alias("missing_columns"),
            F.when(missing_sum == 0, F.lit(PASSED)).otherwise(F.lit(WARNINGS)).alias("status"),
        )


def quality_report(
    df: DataFrame,
    layer: str = "Silver",
    critical_columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """One report row (per ``by`` group) in a single aggregation.

    Columns: ``by``, layer, total_rows, null_counts (map of column to
    count), negative_total, negative_duration, nonpositive_distance (NULL
    when the column is absent), missing_columns, status. Empty input and an
    empty column list both give ``PASSED``.
    """
    rep = QualityReport(df, layer, critical_columns)
    agg = df.groupBy(*by).agg(*rep.aggregates())
    return rep.finish(agg, keys=by)


def report_from_metrics(rep: QualityReport, metrics: dict) -> dict:
    """A report as a Python dict, from metrics observed during another action."""
    null_counts = {c: int(metrics.get(f"nn_{i}", 0) or 0) for i, c in enumerate(rep.columns)}
    out = {
        "layer": rep.layer,
        "total_rows": int(metrics.get("total_rows", 0) or 0),
        "null_counts": null_counts,
        "missing_columns": list(rep.missing),
        "status": PASSED if sum(null_counts.values()) == 0 else WARNINGS,
    }
    present = {name for name, _, _ in rep._ranges}
    for name, _, _ in RANGE_CHECKS:
        out[name] = int(metrics.get(name, 0) or 0) if name in present else None
    return out
