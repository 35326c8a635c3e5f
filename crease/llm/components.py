"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every vertex of ``edges`` (columns ``a`` and ``b``, longs).

    Returns ``vertex`` and ``component``, its smallest vertex. In every round a
    vertex takes the smallest label among its neighbours, then that label's own
    label, so even long chains settle in few rounds. Each round is written out.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a != b").distinct(), "edges")
    labels = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("near"))
        ahead = labels.select(F.col("a").alias("near"), F.col("label").alias("ahead"))
        moved = lower.join(ahead, "near", "left").select(
            "a", F.least("near", "ahead").alias("label"), (F.least("near", "ahead") < F.col("label")).alias("moved")
        )
        moved = materialize(moved, "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels.select(F.col("a").alias("vertex"), F.col("label").alias("component"))
