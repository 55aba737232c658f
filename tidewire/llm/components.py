"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every end of ``edges`` (``node``, ``other``); the label is one node of the component.

    Alternates the large-star and small-star steps (Kiveris et al.), which
    turn every component into a star in few rounds; edges that already form
    stars need none.  No node's neighbours are ever gathered in one place.
    """
    def towards_smallest(pairs: DataFrame, both_ways: bool) -> DataFrame:
        """Link each node's neighbours (with ``both_ways`` the larger ones) to the smallest of them and itself."""
        around = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))) if both_ways else pairs
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        moved = around.join(least, "node")
        moved = moved.where("other > node") if both_ways else moved
        linked = moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
        if not both_ways:
            linked = linked.unionByName(least.select("node", F.col("least").alias("other")))
        return linked.where("node != other").distinct()

    def are_stars(pairs: DataFrame) -> bool:
        """Whether every node points to one centre, and no centre points on."""
        sides = pairs.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(pairs.select(F.col("other").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
        return sides.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 or out > 0 and into > 0").isEmpty()

    pairs = edges.where("node != other")
    if not are_stars(pairs):
        pairs = pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
        while True:
            pairs = keep(towards_smallest(towards_smallest(pairs, both_ways=True), both_ways=False), "components")
            if are_stars(pairs):
                break
    return pairs.select("node", F.col("other").alias("label")).unionByName(pairs.select(F.col("other").alias("node"), F.col("other").alias("label")).distinct())
