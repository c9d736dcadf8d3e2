"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every end of `links` (`a`, `b`).

    In each round a node takes the smallest label among itself, its neighbours and the node its
    label names, so long chains shrink geometrically. Rounds go on until no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        target = labels.select(F.col("node").alias("_node"), F.col("component").alias("_next"))
        jumped = closer.join(target, F.col("component") == F.col("_node"), "left").select(
            "node", "was", F.least("component", "_next").alias("component")
        )
        new = stored(jumped, "labels")
        labels = new.select("node", "component")
        if new.where("component < was").isEmpty():
            return labels
