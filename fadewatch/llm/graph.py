"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import join_groups, stored


def _towards_minimum(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = join_groups(neighbours, least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b); component is the smallest node that it is linked to.

    Each step links nodes to smaller ones of their surroundings, first over larger and then over smaller
    neighbours, until every component is a star; the number of steps grows with the logarithm of the size.
    Hubs do no harm, because minima are taken before the shuffle and links are joined, never grouped.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        both = both.unionAll(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        large = join_groups(both.where("other > node"), least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a > b").distinct(), "large-star")
        small = stored(_towards_minimum(large, large.select(F.col("a").alias("node"), F.col("b").alias("other"))), "small-star")
        # a star is left when no node is both linked and linked to, and none has two links
        parents = small.groupBy("a").agg(F.count("*").alias("n"))
        linked_on = small.select("b").join(parents.select(F.col("a").alias("b")), "b", "left_semi")
        unfinished = parents.where("n > 1").select("a").unionAll(linked_on)
        edges = small
        if unfinished.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            )
