"""Connected components of a large graph, given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def find_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected with) of each node in a link (a, b).

    Every round hangs each node's larger neighbors, then its smaller ones, under
    the smallest node around it, until each component is a star. Minima are
    aggregated before the shuffle, and only links are joined, so a node with
    very many neighbors is split over tasks.
    """
    linked = links.where("a != b")
    edges = linked.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct()
    edges = cut_lineage(edges)
    while True:
        # A node's larger neighbors go under the smallest node around it.
        around = edges.union(edges.select("parent", "child")).toDF("node", "other")
        least = around.groupBy("node").agg(F.min("other").alias("other")) \
            .select("node", F.least("node", "other").alias("root"))
        hung = edges.join(least, edges["parent"] == least["node"]) \
            .select("child", F.col("root").alias("parent")).distinct()
        # Its smaller neighbors, and itself, go under the smallest of them.
        lowest = hung.groupBy("child").agg(F.min("parent").alias("root"))
        below = hung.join(lowest, "child")
        new = cut_lineage(below.select("child", "root")
                          .union(below.where("parent != root").select("parent", "root"))
                          .toDF("child", "parent").distinct())
        edges = new
        # A star has no parent that is itself a child, and no child that hangs under two parents.
        children = edges.groupBy("child").agg(F.count("parent").alias("parents"))
        inner = children.select(F.col("child").alias("parent"))
        if children.where("parents > 1").isEmpty() and edges.join(inner, "parent", "left_semi").isEmpty():
            roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
            return edges.toDF("node", "root").union(roots)
