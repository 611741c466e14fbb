"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each node that has a link: node and component, the lowest
    node that can be reached.

    ``links`` has two columns of nodes, in any direction.  In each round every
    node points to its lowest neighbour, pointers are followed to their ends,
    and only the links between different ends remain.  Every end gathers at
    least one other node, so each round halves the nodes, and following takes
    a number of steps that grows with the logarithm of the longest way.
    """
    links = links.toDF("a", "b").where("a != b")
    labels = None
    while True:
        both = links.union(links.select("b", "a"))
        ends = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("end"))
        ends = follow(checkpointed(ends))
        if labels is None:
            labels = ends.withColumnRenamed("end", "component")
        else:
            moved = labels.join(ends.withColumnRenamed("node", "component"), "component", "left")
            labels = checkpointed(moved.select("node", F.coalesce("end", "component").alias("component")))
        sides = [ends.select(F.col("node").alias(c), F.col("end").alias(f"_{c}")) for c in ("a", "b")]
        links = links.join(sides[0], "a").join(sides[1], "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        links = checkpointed(links.where("a != b").distinct())
        if links.isEmpty():
            return labels


def follow(pointers: DataFrame) -> DataFrame:
    """Pointers (node, end) replaced by where the way they begin ends."""
    while True:
        onward = pointers.where("node != end").select(F.col("node").alias("end"), F.col("end").alias("_next"))
        moved = checkpointed(pointers.join(onward, "end", "left").select("node", F.coalesce("_next", "end").alias("end"), F.col("_next").isNotNull().alias("_moved")))
        if moved.where("_moved").isEmpty():
            return pointers
        pointers = moved.drop("_moved")
