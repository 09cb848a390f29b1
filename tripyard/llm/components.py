"""Connected components of an edge table, by label spreading with pointer jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(set_id, component)`` of every node in ``edges`` (``a``, ``b``); the component is its smallest node.

    Each pass gives a node the smallest label among its neighbours and itself,
    then the label of that label, so long chains shrink by half or more. The
    labels are written after each pass; only a count reaches the driver.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = staged(both.groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("near")), "labels").select(
        "set_id", F.least("set_id", "near").alias("component")
    )
    while True:
        near = both.join(labels, both["b"] == labels["set_id"]).select(F.col("a").alias("set_id"), "component")
        spread = labels.unionByName(near).groupBy("set_id").agg(F.min("component").alias("component"))
        spread = staged(spread, "labels")
        jump = spread.select(F.col("set_id").alias("component"), F.col("component").alias("next"))
        old = labels.select("set_id", F.col("component").alias("old"))
        moved = staged(
            spread.join(jump, "component").join(old, "set_id").select("set_id", F.col("next").alias("component"), "old"),
            "labels",
        )
        labels = moved.select("set_id", "component")
        if moved.where("component != old").isEmpty():
            return labels
