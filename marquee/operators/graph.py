"""Connected groups of users who share favorites, transitively.

The graph is kept bipartite (user -- favorite links) instead of expanding
each favorite into all pairs of its users, so its size is the number of
links. Only favorites that several users link can join anyone, so the links
of all others stay out of the rounds.

Labels start as the user's own id; each round a favorite takes the smallest
label among its users, each user the smallest label among its favorites, and
then every label jumps to its own label's label (pointer jumping), which
shortens long chains geometrically. A round ends with a checkpoint; the loop
stops when no label changes. At the fixed point all users of a component carry
its smallest user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def user_components(links: DataFrame) -> DataFrame:
    """user_id, group_id (smallest user id of its component), group_size."""
    links = links.select("user_id", "favorite_id").filter("user_id is not null")
    shared = links.groupBy("favorite_id").agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).filter("a < b")
    edges = cut_lineage(links.join(shared.select("favorite_id"), "favorite_id").select("user_id", "favorite_id").distinct())
    labels = cut_lineage(edges.select("user_id").distinct().withColumn("label", F.col("user_id")))
    while True:
        fav = edges.join(labels, "user_id").groupBy("favorite_id").agg(F.min("label").alias("fl"))
        cand = edges.join(fav, "favorite_id").groupBy("user_id").agg(F.min("fl").alias("cand"))
        step = labels.join(cand, "user_id", "left").select(
            "user_id", F.least("label", F.coalesce("cand", "label")).alias("label"))
        parent = step.select(F.col("user_id").alias("label"), F.col("label").alias("grand"))
        jumped = cut_lineage(step.join(parent, "label", "left").select(
            "user_id", F.least("label", F.coalesce("grand", "label")).alias("label")))
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "user_id")
                   .filter(F.col("label") != F.col("old")))
        labels = jumped
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (links.select("user_id").distinct().join(labels.join(sizes, "label"), "user_id", "left")
            .select("user_id", F.coalesce("label", "user_id").alias("group_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")))
