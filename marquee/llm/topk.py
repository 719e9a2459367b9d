"""Exact search for the vectors with the highest inner products.

Vectors are dealt into blocks, each with an index in order of impact: for every
component, the rows by descending value, rounded down to one of LEVELS steps.
A query takes in the postings of all components from the highest impact down. It
ends when the sums so far prove that few rows can still be among the best; those
are scored exactly. A block that never allows such a proof is taken in whole.

Every batch of queries meets every block, so their copies grow with the square of
the vectors. They travel between tasks in small numbers and never through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import batches_of
from marquee.session import cut_lineage

#: Components are compared as whole numbers of this part of one.
SCALE = 1024
#: Vectors of an index block, and queries that meet it at a time.
BLOCK, QUERIES = 4096, 1024
LEVELS, _ROUNDS = 256, 4
#: So few possible members end a search, as a multiple of the rows asked for.
_FEW = 10
#: With components from here on, sums may not fit in 64 bits.
_WIDE = 2.0**24
_MOST = 2**63 - 1

_PACKED = "part int, width int, ids array<long>, values binary"


def _pack(table: pa.Table) -> pa.Table:
    """A part's vectors as one row: their ids, and their components as whole numbers."""
    table = table.sort_by("vec_id")
    lists = table.column("embedding").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    width = int(sizes.max())
    values = np.zeros((len(lists), width))
    values[np.arange(width) < sizes[:, None]] = np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64))
    if np.abs(values).max(initial=0) < 2**15:
        values = values.astype(np.int16)
    return pa.table({"part": pa.array([table.column("part")[0].as_py()], pa.int32()),
                     "width": pa.array([width], pa.int32()),
                     "ids": pa.array([table.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                     "values": pa.array([values.tobytes()], pa.binary())})


def _packed(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The vectors in parts of about ``size`` rows, and how many parts there are."""
    parts = max(1, -(-vectors.count() // size))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).cast("int"))
    return dealt.groupBy("part").applyInArrow(_pack, _PACKED), parts


class ImpactIndex:
    """The postings of a block: for each component, rows from the highest impact down.

    There are two lists for a component, as a positive weight favors high values
    and a negative one low values.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        columns = values.T
        low, high = columns.min(axis=1, keepdims=True), columns.max(axis=1, keepdims=True)
        self.step = (high - low) // LEVELS + 1
        rising = np.argsort(columns, axis=1)
        self.rows = rising[:, ::-1].copy(), rising
        gains = columns - low, high - columns
        self.levels = [np.take_along_axis(gain // self.step, rows, axis=1) for gain, rows in zip(gains, self.rows)]
        # For each component and level, how many rows have that level or a higher one.
        self.reaching = [np.stack([np.searchsorted(-levels, -np.arange(LEVELS + 1), "right") for levels in side])
                         if len(side) else np.zeros((0, LEVELS + 1), int) for side in self.levels]

    def search(self, weights: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and exact scores of the k best rows whose id isn't ``own``, ties to the smaller id."""
        possible = allowed = self.ids != own
        used = np.flatnonzero(weights)
        side = (weights[used] < 0).astype(int)
        unit = np.abs(weights[used]) * self.step[used, 0]
        reaching = np.where(side[:, None] == 0, self.reaching[0][used], self.reaching[1][used])
        lists = [(u, self.levels[s][c], self.rows[s][c])
                 for u, s, c in zip(unit.tolist(), side.tolist(), used.tolist())]
        done, sums = np.zeros(len(used), int), np.zeros(len(self.ids), np.int64)
        top = int(unit.max(initial=0)) * LEVELS
        for turn in range(1, _ROUNDS + 1) if allowed.sum() > k else ():
            # The lowest level of each component whose impact is high enough for this turn.
            level = np.minimum(-(-(top * (_ROUNDS - turn) // _ROUNDS) // unit), LEVELS)
            stop = reaching[np.arange(len(used)), level]
            for (u, levels, rows), a, b in zip(lists, done.tolist(), stop.tolist()):
                if a < b:
                    sums[rows[a:b]] += u * levels[a:b]
            done = stop
            # A row can still gain what was rounded off, or a whole posting that is yet to come.
            beyond = int((unit * np.maximum(level, 1)).sum())
            bound = np.partition(sums[allowed], -k)[-k]
            possible = allowed & (sums + beyond >= bound)
            if possible.sum() <= _FEW * k:
                break
        members = np.flatnonzero(possible)
        scores = self.values[members] @ weights
        best = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members[best]], scores[best]


def _matrix(ids: list[int], values: bytes, width: int, wanted: int) -> np.ndarray:
    short = len(values) == 2 * len(ids) * width
    matrix = np.frombuffer(values, np.int16 if short else np.float64).reshape(len(ids), width)
    return np.pad(matrix.astype(np.float64), ((0, 0), (0, wanted - width)))


def _score_all(ids: np.ndarray, values: np.ndarray, weights: np.ndarray, own: int,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """As ImpactIndex.search, with numbers of any size and without an index."""
    others = np.flatnonzero(ids != own)
    numbers = [int(w) for w in weights]
    scores = [sum(int(v) * w for v, w in zip(row, numbers)) for row in values[others]]
    best = sorted(range(len(others)), key=lambda i: (-scores[i], ids[others[i]]))[:k]
    return ids[others[best]], np.array([max(-_MOST, min(_MOST, scores[i])) for i in best], np.int64)


def _search_all(block: ImpactIndex | None, ids: np.ndarray, values: np.ndarray, small: np.ndarray,
                weights: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows of a block, of which ``block`` indexes the ``small`` ones."""
    if block is None or np.abs(weights).max(initial=0) >= _WIDE:
        return _score_all(ids, values, weights, own, k)
    found = block.search(weights.astype(np.int64), own, k)
    if small.all():
        return found
    return tuple(map(np.concatenate, zip(found, _score_all(ids[~small], values[~small], weights, own, k))))


def _meetings(asked: DataFrame, index: DataFrame, blocks: int) -> DataFrame:
    """Each batch of queries beside each block.

    A merge join, as a broadcast would bring a copy of the queries for each block to the driver.
    """
    batches = asked.select(F.col("part").alias("batch"), F.col("width").alias("query_width"),
                           F.col("ids").alias("query_ids"), F.col("values").alias("query_values"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"))
    return batches.join(index.hint("merge"), "part")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best rows for each query.

    Both inputs have vec_id and embedding. A component x counts as
    floor(1024 * x); vectors without an id, or null, or with a null, infinite or
    NaN component take no part. A score beyond 64 bits is given as the largest
    number of its sign. Rows that share the query's
    id are its own and don't count; other repeated rows do. Shorter vectors end in zeros.
    Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    sound = ("vec_id is not null and embedding is not null and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    index, blocks = _packed(vectors.select("vec_id", "embedding").where(sound), BLOCK)
    asked, _ = _packed(queries.select("vec_id", "embedding").where(sound), QUERIES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = max(row["width"], row["query_width"])
                ids, values = np.array(row["ids"]), _matrix(row["ids"], row["values"], row["width"], width)
                weights = _matrix(row["query_ids"], row["query_values"], row["query_width"], width)
                # Vectors with very large components are rare; they are scored one by one, beside the index.
                small = np.abs(values).max(axis=1, initial=0) < _WIDE
                block = ImpactIndex(ids[small], values[small].astype(np.int64)) if small.any() else None
                found = [_search_all(block, ids, values, small, w, own, k) for w, own in zip(weights, row["query_ids"])]
                sizes = [len(ids) for ids, _ in found]
                places = np.repeat(np.arange(len(found)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), row["batch"]), pa.int32()), pa.array(places, pa.int32()),
                     pa.array(np.repeat(row["query_ids"], sizes), pa.int64()),
                     *(pa.array(np.concatenate(x), pa.int64()) for x in zip(*found))],
                    ["batch", "place", "query_id", "vec_id", "score"])

    with batches_of(spark, 1):
        best = cut_lineage(_meetings(asked, index, blocks).mapInArrow(
            search, "batch int, place int, query_id long, vec_id long, score long"))
    order = Window.partitionBy("batch", "place").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
