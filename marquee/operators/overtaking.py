"""Requests that later ones of the same sender overtook, and by how many.

In the order of ``seq``, a request is overtaken by each later one that arrived
earlier. These pairs are counted like the inversions of a sequence, by merging
sorted halves, so the work grows with the requests and not with the pairs. A
sender with a large share of all requests is cut into chunks: each counts its
own pairs, and a request that arrived later than one of a following chunk is
also looked up there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.chunks import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_THRESHOLD, chunk_hot_keys

#: Rows that are merged at once, made up of whole chunks.
_MERGED_ROWS = 500_000


def smaller_later(group: np.ndarray, value: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each place, how many later ones of its group have a smaller value and count themselves.

    The places of a group follow each other, and groups are numbered upwards.
    """
    order = np.lexsort((np.arange(len(value)), value, group))
    found = np.zeros(len(value), np.int64)
    # Places lie in blocks, by value within a block. Each step halves all blocks, after every place
    # of a left half has counted those of the right half that come before it.
    for bit in reversed(range(max(1, len(value) - 1).bit_length())):
        right = (order >> bit & 1).astype(bool)
        passed = np.cumsum(right & counts[order])
        block = order >> (bit + 1)
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        before = np.repeat(np.concatenate([[0], passed[starts[1:] - 1]]), np.diff([*starts, len(order)]))
        found[order[~right]] += (passed - before)[~right]
        order = order[np.argsort(order >> bit, kind="stable")]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``overtaken_by`` for all rows of a partition that lies in the order of sender, chunk and seq."""
    def counted(rows: pa.Table) -> pa.RecordBatch:
        new = rows.column("first").to_numpy()
        found = smaller_later(np.cumsum(new), rows.column("t").to_numpy(), rows.column("own").to_numpy())
        rows = rows.select(["seq", "sender", "t", "lo"]).append_column("overtaken_by", pa.array(found))
        return rows.filter(pa.array(found > 0)).combine_chunks()

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        firsts = np.flatnonzero(batch.column("first").to_numpy(zero_copy_only=False))
        if size >= _MERGED_ROWS and len(firsts):
            held.append(batch.slice(0, firsts[0]))
            yield from counted(pa.Table.from_batches(held)).to_batches()
            held, size, batch = [], 0, batch.slice(firsts[0])
        held.append(batch)
        size += batch.num_rows
    if size:
        yield from counted(pa.Table.from_batches(held)).to_batches()


def overtaken(requests: DataFrame, hot_threshold: int = DEFAULT_HOT_THRESHOLD,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The overtaken rows of ``requests`` (seq, sender, t), with ``overtaken_by`` and ``lo``.

    seq is unique; t is the time of arrival as a number. lo is the earliest
    arrival among later requests of the sender.
    """
    chunked = chunk_hot_keys(requests, "sender", "seq", hot_threshold, chunk_rows)
    later = Window.partitionBy("sender", "chunk").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    later_chunks = Window.partitionBy("sender").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    earliest = chunked.filter("chunk >= 0").groupBy("sender", "chunk").agg(F.min("t").alias("earliest"))
    after = earliest.select("sender", "chunk", F.min("earliest").over(later_chunks).alias("lo_after"))
    marked = (chunked.withColumn("lo_in", F.min("t").over(later)).join(after, ["sender", "chunk"], "left")
              .withColumn("lo", F.least("lo_in", "lo_after")))
    own = (marked.withColumn("any", F.max(F.col("lo_in") < F.col("t")).over(Window.partitionBy("sender", "chunk")))
           .filter("any or chunk >= 0").select("sender", "chunk", "seq", "t", "lo", F.lit(True).alias("own")))
    followers = earliest.select("sender", F.col("chunk").alias("next"), "earliest")
    guests = (marked.filter("lo_after < t").join(followers, "sender").filter("next > chunk and earliest < t")
              .select("sender", F.col("next").alias("chunk"), "seq", "t", "lo", F.lit(False).alias("own")))
    in_order = Window.partitionBy("sender", "chunk").orderBy("seq")
    rows = own.union(guests).withColumn("first", F.row_number().over(in_order) == 1)
    schema = requests.select("seq", "sender", "t").schema.add("lo", "long").add("overtaken_by", "long")
    return (rows.mapInArrow(_count, schema).groupBy("seq", "sender", "t", "lo")
            .agg(F.sum("overtaken_by").alias("overtaken_by")))
