"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconspark.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``; the component is its smallest id.

    Each round gives a node the smallest label among itself and its neighbours,
    then the label of that label, so even long chains settle in a few rounds.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct(), "components")
    labels = settled(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("next"))
        moved = settled(lower.join(jump, "low", "left").select(
            "id", "component", F.least("low", "next").alias("new")), "components")
        changed = moved.where("new < component").limit(1).count()
        labels = moved.select("id", F.col("new").alias("component"))
        if not changed:
            return labels
