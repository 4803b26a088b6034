"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import kept


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with over any number of links.

    Every node takes the least label around it, then its label's own label, until none changes; the second step
    halves long chains. Labels are combined before they are shuffled, so a node with very many links is no
    heavier than others. Nodes without links are not returned.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = kept(both.union(both.select("other", "node")).where("node <> other").distinct())
    labels = kept(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        around = both.join(labels.select(F.col("node").alias("other"), "component"), "other")
        least = around.groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(least, "node").select("node", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("further"))
        moved = kept(nearer.join(jump, "near").select("node", F.col("component").alias("was"), F.least("near", "further").alias("component")))
        labels = moved.drop("was")
        if moved.where("was <> component").isEmpty():
            return labels
