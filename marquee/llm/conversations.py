"""The prefix tree of all conversations: which openings they share, and what sharing them saves.

A conversation becomes a path, a digest for each turn, and the paths are sorted
over the cluster by range. A node, which is an opening that some conversation
has, then lies in one shard unless a border between two shards runs through it.
The nodes on such borders form a small tree of their own, the skeleton, which
every task gets. Each shard finishes all its other nodes in one pass and gives
partial sums for the skeleton's, which are added up at the end. So an opening,
or a whole conversation, that is repeated without end is spread over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marquee.llm.batches import batches_of
from marquee.session import cut_lineage

#: Conversations that a shard holds on average, at most.
SHARD_ROWS = 200_000

#: Bytes of a path for each turn: an MD5 digest and the number of words.
_TURN = 20
#: Ids in a piece of the list of conversations that end at a skeleton node.
_PIECE_IDS = 50_000
_ROWS_OUT = 10_000

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
# A row is a finished node, of which ``above`` may name the skeleton node it hangs under; partial sums of the
# skeleton node ``part_of``; or, with ``ids``, a piece of the list of conversations that end there.
_FOUND = f"{_NODE}, above long, part_of long, place long, ids string"
_FOUND_TYPES = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64())
                          for f in _FOUND.split(", ")])


class Skeleton(NamedTuple):
    """The nodes that borders between shards run through: (parent, turn) to node. The root is node 0."""

    below: dict[tuple[int, bytes], int]

    def add(self, turns: list[bytes]) -> None:
        node = 0
        for turn in turns:
            node = self.below.setdefault((node, turn), len(self.below) + 1)


def _turns(path: bytes) -> list[bytes]:
    return [path[i:i + _TURN] for i in range(0, len(path), _TURN)]


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """How many turns two paths begin with alike."""
    same = 0
    for x, y in zip(a, b):
        if x != y:
            break
        same += 1
    return same


def _words(turn: bytes) -> int:
    return int.from_bytes(turn[16:])


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path of each conversation. Only the digests of texts are shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    step = F.concat(digest, F.lpad(F.hex(words.cast("long")), 8, "0"))
    listed = (turns.where("conv_id is not null").groupBy("conv_id")
              .agg(F.sort_array(F.collect_list(F.struct("turn", step.alias("step")))).alias("steps")))
    found = listed.select("conv_id", F.unhex(F.array_join("steps.step", "")).alias("path"))
    if conversations is None:
        return found
    everyone = conversations.where("conv_id is not null").select("conv_id").distinct()
    return everyone.join(found, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


class _Open:
    """A node on the path that is being read, with what is known of it so far."""

    __slots__ = ("turn", "slot", "conv_id", "members", "children", "leaves", "saved", "waiting", "ends", "hash")

    def __init__(self, turn: bytes | None, slot: int | None):
        self.turn, self.slot = turn, slot
        self.conv_id: int | None = None
        self.members = self.children = self.leaves = self.saved = self.ends = 0
        self.waiting: list[list] = []
        self.hash: Any = None


class _Shard:
    """One pass over the sorted conversations of a shard; ``rows`` holds what it has found."""

    def __init__(self, skeleton: Skeleton, number: int, piece_ids: int):
        self.below, self.piece_ids = skeleton.below, piece_ids
        self.path: list[bytes] = []
        self.stack = [_Open(None, 0)]
        self.rows: list[list] = []
        self.ids: list[int] = []
        self.place = number << 33

    def add(self, conv_id: int, path: list[bytes]) -> None:
        same = len(path)
        if path != self.path:
            self._give_ids()
            same = _shared(path, self.path)
        self._close(same)
        for turn in path[same:]:
            above = self.stack[-1].slot
            self.stack.append(_Open(turn, None if above is None else self.below.get((above, turn))))
        self.path = path
        end = self.stack[-1]
        # Members are counted where they end and passed upwards when a node closes.
        end.members += 1
        end.conv_id = conv_id if end.conv_id is None else min(conv_id, end.conv_id)
        if end.slot is None:
            end.hash = end.hash or hashlib.sha256()
            end.hash.update(b",%d" % conv_id if end.ends else b"%d" % conv_id)
            end.ends += 1
        else:
            self.ids.append(conv_id)
            if len(self.ids) >= self.piece_ids:
                self._give_ids()

    def _give_ids(self) -> None:
        """Hand over the ids gathered for the deepest open node, which is then of the skeleton."""
        if self.ids:
            self.rows.append([None] * 9 + [self.stack[-1].slot, self.place, ",".join(map(str, self.ids))])
            self.place += 1
            self.ids = []

    def _close(self, depth: int) -> None:
        """Close all open nodes below ``depth``."""
        while len(self.stack) - 1 > depth:
            node, above = self.stack.pop(), self.stack[-1]
            above.members += node.members
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            if node.slot is not None:
                self._give_sums(node)
                continue
            saved = node.saved + (node.members - 1) * _words(node.turn)
            leaves = node.leaves or 1
            above.children += 1
            above.leaves += leaves
            above.saved += saved
            self._name_parent(node)
            row = [node.conv_id, len(self.stack), None, node.members, node.children, leaves, saved,
                   (node.hash or hashlib.sha256()).hexdigest(), above.slot, None, None, None]
            (self.rows if above.slot is not None else above.waiting).append(row)

    def _name_parent(self, node: _Open) -> None:
        for row in node.waiting:
            row[2] = node.conv_id
        self.rows += node.waiting

    def _give_sums(self, node: _Open) -> None:
        self.rows.append([node.conv_id, None, None, node.members, node.children, node.leaves, node.saved,
                          None, None, node.slot, None, None])

    def finish(self) -> None:
        self._give_ids()
        self._close(0)
        self._give_sums(self.stack[0])

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(_FOUND_TYPES)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND_TYPES.types)],
                                           schema=_FOUND_TYPES)
        self.rows = []
        return batch


def _skeleton(ordered: DataFrame) -> Skeleton:
    """What the last path of each shard shares with the first of the next: two paths a shard are gathered."""
    edges = (ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .orderBy("shard").collect())
    skeleton = Skeleton({})
    for before, after in zip(edges, edges[1:]):
        first = _turns(bytes(after.first))
        skeleton.add(first[:_shared(_turns(bytes(before.last)), first)])
    return skeleton


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, of which the pieces come in order."""
    node, running = None, None
    done: list[tuple[int, str]] = []
    for batch in batches:
        for slot, ids in zip(batch.column("part_of").to_pylist(), batch.column("ids")):
            if slot != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = slot, hashlib.sha256()
            else:
                running.update(b",")
            running.update(ids.as_buffer())
    if running:
        done.append((node, running.hexdigest()))
    yield pa.RecordBatch.from_pydict({"part_of": pa.array([s for s, _ in done], pa.int64()),
                                      "ends_sha256": pa.array([h for _, h in done], pa.string())})


def _finish_skeleton(skeleton: Skeleton, sums: dict[int, Row], ends: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes with whole sums, from the partial ones of the nodes themselves."""
    above = {node: (parent, turn) for (parent, turn), node in skeleton.below.items()}
    depth = {0: 0}
    for node in sorted(above):
        depth[node] = depth[above[node][0]] + 1
    children = {node: sums[node].n_children for node in depth}
    leaves = {node: sums[node].n_leaves for node in depth}
    saved = {node: sums[node].saved_tokens for node in depth}
    for node in sorted(above, reverse=True):
        parent, turn = above[node]
        saved[node] += (sums[node].n_convs - 1) * _words(turn)
        leaves[node] = leaves[node] or 1
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    leaves[0] = leaves[0] or 1
    none = hashlib.sha256().hexdigest()
    return [(sums[node].conv_id, depth[node], sums[above[node][0]].conv_id if node else None, sums[node].n_convs,
             children[node], leaves[node], saved[node], ends.get(node, none), node) for node in depth]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is the first ``depth`` turns, by role and text; that of depth 0
    belongs to all. Its members are the conversations that start with it:

    * conv_id: the smallest member; parent_conv_id: that of the opening one turn shorter
    * n_convs: members; n_children: openings one turn longer; n_leaves: openings below it,
      itself included, that none continues
    * saved_tokens: words that need no second pass when each opening is processed once:
      members but one, times the words of the last turn, over it and all below it
    * ends_sha256: hash of the ids, in order and comma-joined, of the members that end there

    Turns are ordered by ``turn``, null first, and among equals by a digest; a
    null role or text is as an empty one, and a repeated row is a turn of its
    own. Rows without a conv_id are left out. ``conversations`` (conv_id) adds
    those without any turn. No conversations give no rows. A conversation must
    fit a task with some 100 bytes a turn; its texts need not.
    """
    spark = turns.sparkSession
    known = cut_lineage(paths(turns, conversations))
    count = known.count()
    if not count:
        return spark.createDataFrame([], _NODE)
    if shards is None:
        shards = max(-(-count // SHARD_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), count))
    ordered = cut_lineage(known.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                          .withColumn("shard", F.spark_partition_id()))
    skeleton = _skeleton(ordered)
    shared = spark.sparkContext.broadcast(skeleton)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = shard or _Shard(shared.value, batch.column("shard")[0].as_py(), _PIECE_IDS)
            for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path")):
                shard.add(conv_id, _turns(path.as_py()))
                if len(shard.rows) >= _ROWS_OUT:
                    yield shard.take()
        if shard:
            shard.finish()
            yield shard.take()

    with batches_of(spark, 1000):
        found = cut_lineage(ordered.mapInArrow(walk, _FOUND))
    sums = (found.where("part_of is not null and ids is null").groupBy("part_of")
            .agg(F.min("conv_id").alias("conv_id"),
                 *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))))
    # A list of ids may be long, but its pieces pass through a task one by one.
    with batches_of(spark, 16):
        ends = (found.where("ids is not null").select("part_of", "place", "ids").repartition("part_of")
                .sortWithinPartitions("part_of", "place").mapInArrow(_hash_pieces, "part_of long, ends_sha256 string")
                .collect())
    top = spark.createDataFrame(
        _finish_skeleton(skeleton, {r.part_of: r for r in sums.collect()}, {r.part_of: r.ends_sha256 for r in ends}),
        f"{_NODE}, slot long")
    names = [f.split()[0] for f in _NODE.split(", ")]
    parents = top.select(F.col("slot").alias("above"), F.col("conv_id").alias("named"))
    nodes = found.where("depth is not null").join(F.broadcast(parents), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "named"))
    return nodes.select(*names).union(top.select(*names))
