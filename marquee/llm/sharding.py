"""Documents dealt to shards by a weighted hash tree: regions, their racks, and the racks' shards.

A document descends from level to level. At each one, the branches draw a time
from a hash of the document's key and the branch's name, exponential with the
branch's weight as its rate, and the earliest wins. So every branch gets its
weight's share, and a branch's draws depend on nothing but its own name and
weight: when weights change, a document leaves only a branch on whose level
some weight has changed. A new shard that joins as a region of its own takes
documents into itself and moves none between the others.

All draws are SQL expressions over the key, so no document is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

#: Region to rack to shard number to weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Rows of a table of offsets up to which it is sent to all tasks (24 bytes a row).
BROADCAST_ROWS = 1_000_000

_BRANCHES = "map<string, array<struct<name: string, weight: double>>>"
_PARTITION_BITS = 33


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, in racks of ``per_rack`` and regions of ``racks``."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        region, rack = shard // (racks * per_rack), shard // per_rack % racks
        tree.setdefault(f"region {region}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, as a region of its own: documents move to it and nowhere else."""
    if any(shard in shards for racks in tree.values() for shards in racks.values()):
        raise ValueError(f"shard {shard} is in the tree already")
    return {**tree, f"shard {shard}": {"rack 0": {shard: weight}}}


def _levels(tree: Tree) -> list[dict[str, dict[str, float]]]:
    """For each level, the branches below each node with their weights; weightless ones are left out."""
    top: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    seen: set[int] = set()
    for region, inner in tree.items():
        for rack, leaves in inner.items():
            if min(leaves.values(), default=0.0) < 0 or not seen.isdisjoint(leaves):
                raise ValueError("weights must not be negative, and each shard must be in one rack")
            seen |= leaves.keys()
            if weight := sum(leaves.values()):
                path = f"{region}/{rack}"
                shards[path] = {str(shard): w for shard, w in leaves.items() if w}
                racks.setdefault(region, {})[path] = weight
                top[region] = top.get(region, 0.0) + weight
    if not top:
        raise ValueError("no shard has a weight")
    return [{"": top}, racks, shards]


def shard_of(key: Column, tree: Tree) -> Column:
    """The number of the shard that ``key`` belongs to; all null keys share one."""
    node = F.lit("")
    for level in _levels(tree):
        listed = {name: [{"name": n, "weight": w} for n, w in below.items()] for name, below in level.items()}
        branches = F.from_json(F.lit(json.dumps(listed)), _BRANCHES)

        def arrival(branch: Column) -> Column:
            # The hash's upper 53 bits, as a number between 0 and 1 that is neither.
            drawn = F.shiftrightunsigned(F.xxhash64(key.cast("string"), branch["name"]), 11)
            return F.struct((-F.ln((drawn + 0.5) / float(1 << 53)) / branch["weight"]).alias("time"), branch["name"])

        node = F.array_min(F.transform(F.element_at(branches, node), arrival))["name"]
    return node.cast("int")


def deal(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, the number of each row's shard, in place of any such column.

    Only ``key`` and the tree decide, so repeated rows stay together. Rows
    without a key share one shard. Texts aren't looked at.
    """
    return docs.withColumn("shard", shard_of(F.col(key), tree))


def number_slots(dealt: DataFrame) -> DataFrame:
    """``dealt`` with ``slot``: the place of each row in its shard, from 0 without a gap.

    Rows are sorted by shard where they lie and written once; a small table of
    how many rows of each shard every partition holds then gives the places. No
    shard is gathered in one task. All columns are written, so leave out texts.
    """
    rows = dealt.select("shard", F.struct(*[c for c in dealt.columns if c.lower() != "slot"]).alias("row"))
    placed = cut_lineage(rows.sortWithinPartitions("shard").withColumn("place", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("place", _PARTITION_BITS)))
    held = placed.groupBy("part", "shard").agg(F.min("place").alias("first"), F.count("place").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = held.select("part", "shard", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
                         .alias("shift"))
    if held.count() <= BROADCAST_ROWS:
        shifts = F.broadcast(shifts)
    return placed.join(shifts, ["part", "shard"]).select("row.*", (F.col("place") + F.col("shift")).alias("slot"))


def write_shards(docs: DataFrame, tree: Tree, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet to ``path``, one folder a shard, without a shuffle."""
    deal(docs, tree, key).write.partitionBy("shard").parquet(path)
