"""Near-copies of documents by SimHash: fingerprints, links between them, and groups.

Two fingerprints that differ in few bits are found by cutting them into so few
segments that one segment differs in one bit at most. Each segment is indexed
once for every bit left out, so such a pair meets under a common key, where the
whole fingerprints are compared. Equal fingerprints are merged before that, and
a group of near-copies is linked by a chain and not by all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, batches_of, packed
from marquee.llm.components import find_components
from marquee.session import cut_lineage

SHINGLE, MAX_BITS, SEED = 4, 4, 42
#: Fingerprints under one key that are compared in one go; more are cut by further segments first.
BUCKET = 20_000
#: Up to this size, all pairs under a key are compared side by side with those of other keys.
_SMALL = 12
#: How often a large bucket is cut by other segments, each time into thousands of parts.
_CUTS = 3


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words])
    last = end[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate(([0], end))[:len(last)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint``, a signed 64-bit number. Null texts are as empty ones."""
    return add_columns(docs, ["text"], "fingerprint long", lambda texts: [
        pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())], keep)


def _variants(max_bits: int, cut: int) -> list[int]:
    """For each of the 64 bits, the mask of the rest of its segment.

    With max_bits // 2 + 1 segments, one differs in one bit at most. Each cut
    deals the bits into segments by another stride.
    """
    stride = pow(13, cut, 64)
    segments = np.array_split([i * stride % 64 for i in range(64)], max_bits // 2 + 1)
    masks = [sum(1 << int(b) for b in segment if b != left_out) for segment in segments for left_out in segment]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(a: np.ndarray, b: np.ndarray | np.int64, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _chain(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all members within reach of each other: a member and those first reached from it."""
    left = members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _near(left, at, max_bits)
            if near.any():
                yield at, left[near]
                reached.extend(left[near])
                left = left[~near]


def _bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.concatenate((first, [len(keys)])))
    a, b = [], []
    place = np.flatnonzero(np.repeat((size > 1) & (size <= _SMALL), size))
    rest = (np.repeat(first + size, size) - np.arange(len(keys)))[place]
    for step in range(1, _SMALL):
        place, rest = place[rest > step], rest[rest > step]
        near = _near(prints[place], prints[place + step], max_bits)
        a.append(prints[place[near]])
        b.append(prints[place[near] + step])
    for k in np.flatnonzero(size > _SMALL).tolist():
        for at, near in _chain(prints[first[k]:first[k] + size[k]], max_bits):
            a.append(np.full(len(near), at))
            b.append(near)
    return np.concatenate(a), np.concatenate(b)


def _compare(max_bits: int, bucket: int | None):
    """For batches sorted by key: links (a, b), and (key, a) of buckets that are too large."""
    names = ["key", "a", "b"]

    def batch(key, a, b) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([none if key is None else pa.array(key), pa.array(a),
                                           none if b is None else pa.array(b)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)
        passed = None  # the key of a large bucket whose rows go on as they come
        for rows in batches:
            keys = np.concatenate((keys, rows.column("key").to_numpy()))
            prints = np.concatenate((prints, rows.column("fingerprint").to_numpy()))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if passed is not None and len(keys):
                n = int(np.searchsorted(keys, passed, "right"))
                yield batch(keys[:n], prints[:n], None)
                keys, prints, whole = keys[n:], prints[n:], max(0, whole - n)
            if whole:
                yield batch(None, *_bucket_links(keys[:whole], prints[:whole], max_bits))
                keys, prints = keys[whole:], prints[whole:]
            if len(keys):
                passed = passed if keys[0] == passed else None
            if bucket and len(keys) > bucket:
                passed = keys[0]
                yield batch(keys, prints, None)
                keys, prints = keys[:0], prints[:0]
        if len(keys):
            yield batch(None, *_bucket_links(keys, prints, max_bits))

    return run


def find_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in ``max_bits`` bits or fewer.

    Not all of them: enough to connect whatever the whole set connects.
    """
    spark = prints.sparkSession
    rows = prints.select(F.lit(0).cast("long").alias("key"), "fingerprint").distinct()
    links = None
    for cut in range(_CUTS + 1):
        keys = [F.xxhash64("key", F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                for i, mask in enumerate(_variants(max_bits, cut))]
        buckets = (rows.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
                   .repartition("key").sortWithinPartitions("key"))
        with batches_of(spark, 20_000):
            found = cut_lineage(buckets.mapInArrow(_compare(max_bits, bucket if cut < _CUTS else None),
                                                   "key long, a long, b long"))
        new = found.where("key is null").select("a", "b")
        links = new if links is None else links.union(new)
        rows = found.where("key is not null").select("key", F.col("a").alias("fingerprint"))
        if rows.isEmpty():
            break
    return links.distinct()


def group_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                 bucket: int = BUCKET) -> DataFrame:
    """doc_id, fingerprint, group and component_id of each document.

    Documents are in one group if a chain of links leads from one to the other;
    component_id is the smallest doc_id of the group, null if all are null.
    Texts without words share the fingerprint 0. Repeated rows stay repeated.
    """
    prints = cut_lineage(add_fingerprints(docs.select("doc_id", "text"), shingle, keep=["doc_id"]))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = (find_components(find_links(prints, max_bits, bucket))
              .select(F.col("node").alias("fingerprint"), "root"))
    members = cut_lineage(firsts.join(linked, "fingerprint", "left")
                          .select("fingerprint", F.coalesce("root", "fingerprint").alias("group"), "first"))
    groups = members.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(groups, "group").select("fingerprint", "group", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "group", "component_id")


def drop_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest doc_id (then fingerprint).

    Documents without a doc_id stay only if their group has no other. Rows
    that share both doc_id and fingerprint are one document.
    """
    key = F.concat_ws(":", "doc_id", "fingerprint")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint")
    kept = (group_copies(docs, shingle, max_bits).groupBy("group").agg(F.min(order).alias("kept"))
            .select("kept.*").select(key.alias("copy_key")))
    return (add_fingerprints(packed(docs, "doc_id", "text"), shingle, keep=["doc_id", "document"])
            .select(key.alias("copy_key"), "document")
            .join(kept, "copy_key", "left_semi").dropDuplicates(["copy_key"]).select("document.*"))
