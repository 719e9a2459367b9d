"""Two tokenizers side by side: which tokens cover the same bytes, and how often across the corpus.

Each text is encoded by a byte-level BPE (A) and by a piece vocabulary (B). A
token of A and one of B are linked where their byte ranges overlap. For every
pair of ids, the corpus keeps an inverted list: the documents that link them,
as a bitmap for each block of documents, compressed to a list of places where
few are set, and further bitmaps (planes) for the binary digits of how many
more links than one a document has. The blocks' bitmaps together are the
pair's documents; counting their bits gives a pair's documents and links
without a row for each. The counts then go back through the same bitmaps to
the documents.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.batches import packed, small_batches
from marquee.llm.byte_bpe import SPLIT
from marquee.session import work_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: Bytes of text that are aligned at once, but for a longer document.
_SLICE_BYTES = 1 << 21
#: A block is full with this many links or documents.
BLOCK_LINKS, BLOCK_DOCUMENTS = 4_000_000, 1 << 16

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT = ", ".join(f"{c} long" for c in _COUNTS) + ", groups string"
# places holds the documents of a block as 16-bit numbers, or one bit for each document if ``dense``;
# each of them stands for ``weight`` links. In a pair's first plane, of weight 1, are all its documents.
_POSTING = "a_id int, b_id int, first boolean, weight long, n_documents long, dense boolean, places binary"


class Alignment(NamedTuple):
    """documents: the kept columns and each text's alignment. pairs: a_id, b_id, documents, links."""

    documents: DataFrame
    pairs: DataFrame


class Tokenizers:
    """Both tokenizers, with the bytes of their tokens as Arrow arrays by id."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
            read = json.load(file)
        # The vocabulary writes a byte as the character of that number, if it is printable, or the next one from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {token["content"] for token in read["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): rank for token, rank in read["model"]["vocab"].items()
                 if token not in special}
        # Its ids are in the order of its merges, so they serve as ranks.
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        by_rank = {rank: token for token, rank in ranks.items()}
        a_bytes = [by_rank.get(i, b"") for i in range(max(by_rank) + 1)]
        b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                   else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.a_size = np.array([len(t) for t in a_bytes])
        self.b_size = np.array([len(t) for t in b_bytes])
        # What follows an id in the written groups: (",", "|") for A and (",", ";", nothing) for B.
        self.written = pa.array([f"{i}{end}" for end in (",", "|") for i in range(len(a_bytes))]
                                + [f"{i}{end}" for end in (",", ";", "") for i in range(len(b_bytes))],
                                pa.large_string())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A and B; none if the bytes of either are not those of the text after a space."""
        want = b" " + text.encode()
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = np.array(self.b.encode(text), np.int64)
        if _joined(self.a_bytes, a) == want and _joined(self.b_bytes, b) == want:
            return a, b
        return a[:0], b[:0]


@functools.cache
def _tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def _joined(values: pa.Array, places: np.ndarray) -> bytes:
    taken = values.take(pa.array(places))
    return taken.buffers()[2].to_pybytes() if len(places) else b""


class Aligned(NamedTuple):
    """Some texts' alignment: per text its counts and written groups, and all links in order."""

    counts: list[np.ndarray]
    groups: pa.Array
    text: np.ndarray
    a_id: np.ndarray
    b_id: np.ndarray


def align_texts(both: Tokenizers, texts: Sequence[str | None]) -> Aligned:
    """Align whole texts. Null and empty ones, and those that a tokenizer changes, have no tokens."""
    n = len(texts)
    ids = [both.encode(t) if t else (np.zeros(0, np.int64),) * 2 for t in texts]
    a, b = (np.concatenate([pair[side] for pair in ids] or [np.zeros(0, np.int64)]) for side in (0, 1))
    n_a, n_b = (np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1))
    # Both sides cover the same bytes, so ends can be compared over all texts at once.
    a_end, b_end = np.cumsum(both.a_size[a]), np.cumsum(both.b_size[b])
    ends = np.zeros((int(a_end[-1]) if len(a) else 0) + 1, np.uint8)
    ends[a_end] = 1
    ends[b_end] |= 2
    ends = ends[np.flatnonzero(ends)]
    ends_a, ends_b, ends_both = (ends & 1).astype(bool), (ends & 2).astype(bool), ends == 3
    # A link ends wherever a token of A or B does; before it, this many tokens and groups have ended.
    link_a, link_b, group = (np.cumsum(e) - e for e in (ends_a, ends_b, ends_both))
    text = np.repeat(np.arange(n), n_a)[link_a]

    # Groups are written as A's ids, then B's.
    a_last, b_last = ends_both[ends_a], ends_both[ends_b]
    a_upto, b_upto = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
    places = np.zeros(len(a) + len(b), np.int64)
    places[np.arange(len(a)) + b_upto[group[ends_a]]] = a + a_last * len(both.a_size)
    final = np.zeros(len(b), bool)
    final[np.cumsum(n_b)[n_b > 0] - 1] = True
    if len(b):
        places[np.arange(len(b)) + a_upto[group[ends_b]]] = (
            b + 2 * len(both.a_size) + (b_last.astype(np.int64) + final) * len(both.b_size))
    written = both.written.take(pa.array(places))
    starts = np.frombuffer(written.buffers()[1], np.int64)[:len(places) + 1] if len(places) else np.zeros(1, np.int64)
    bounds = starts[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    data = written.buffers()[2] if len(places) else pa.py_buffer(b"")
    groups = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(bounds.tobytes()), data])
    counts = [n_a, n_b, np.bincount(text[ends_both], minlength=n), np.bincount(text, minlength=n)]
    return Aligned(counts, groups.cast(pa.string()), text, a[link_a], b[link_b])


def _postings(pair: np.ndarray, place: np.ndarray, documents: int, b_ids: int) -> pa.StructArray:
    """The bitmaps of a block's pairs, from one (pair, place) for each link."""
    keys, times = np.unique(pair << 16 | place, return_counts=True)
    parts = []
    more = times - 1
    for plane in range(int(more.max()).bit_length() + 1):
        # The first plane has all documents, the next ones a binary digit of the further links each.
        chosen = keys if plane == 0 else keys[(more >> (plane - 1) & 1).astype(bool)]
        pairs, first, size = np.unique(chosen >> 16, return_index=True, return_counts=True)
        dense = size * 16 > documents
        sparse = np.repeat(~dense, size)
        bounds = np.concatenate([[0], np.cumsum(size[~dense] * 2)]).astype(np.int32)
        lists = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds.tobytes()), pa.py_buffer((chosen[sparse] & 0xFFFF).astype("<u2").tobytes())])
        maps = []
        for k in np.flatnonzero(dense):
            bits = np.zeros(documents, bool)
            bits[chosen[first[k]:first[k] + size[k]] & 0xFFFF] = True
            maps.append(np.packbits(bits).tobytes())
        order = np.concatenate([np.flatnonzero(~dense), np.flatnonzero(dense)])
        pairs, size = pairs[order], size[order]
        parts.append(pa.StructArray.from_arrays([
            pa.array(pairs // b_ids, pa.int32()), pa.array(pairs % b_ids, pa.int32()),
            pa.array(np.full(len(pairs), plane == 0)), pa.array(np.full(len(pairs), 1 << max(0, plane - 1))),
            pa.array(size), pa.array(dense[order]), pa.concat_arrays([lists, pa.array(maps, pa.binary())])],
            ["a_id", "b_id", "first", "weight", "n_documents", "dense", "places"]))
    return pa.concat_arrays(parts)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of _SLICE_BYTES together or less, or of one text."""
    start = total = 0
    for k, text in enumerate(texts):
        size = text.as_buffer().size if text.is_valid else 0
        if k > start and total + size > _SLICE_BYTES:
            yield start, k
            start, total = k, 0
        total += size
    if len(texts):
        yield start, len(texts)


def align(docs: DataFrame, folder: str | None = None, keep: Sequence[str] | None = None,
          groups: Column | None = None) -> Alignment:
    """Align every whole ``text`` of ``docs``, and count the links of each pair of ids over all of them.

    folder: where the vocabularies are (by default TOKENIZER_DIR). keep: input
    columns to return (all by default); one with the name of a new column is
    replaced. The new ones are:

    * n_a, n_b: tokens; n_groups: the parts into which offsets cut the text where both tokenizers end a token
    * groups: the parts in order, as ``a1,a2|b1;a3|b2,b3``. It takes more room than
      the text; an expression over ``groups``, such as its hash, is written in its place
    * n_links: pairs of tokens that overlap; count_sum: over these, how many links the corpus
      has between the same two ids; n_best: those where no other id of A has more with that of B

    Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens: zeros and an empty string. Repeated rows are documents of their own.
    All is written once to the session's shared folder, so texts are encoded once.
    """
    spark = docs.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    new = {"n_best", "count_sum", *(f.name for f in StructType.fromDDL(_DOCUMENT))}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    rows = packed(docs, "text").select("text", F.struct(*[F.col("document")[c].alias(c) for c in kept])
                                       .alias("document") if kept else F.struct(F.lit(0)).alias("document"),
                                       F.monotonically_increasing_id().alias("row"))
    schema = (StructType.fromDDL("block long, place int").add("document", rows.schema["document"].dataType)
              .add("text", StructType.fromDDL(_DOCUMENT)).add("posting", StructType.fromDDL(_POSTING)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(folder)
        b_ids = len(both.b_size)
        block, size, links, pairs, places = None, 0, 0, [], []

        def flush() -> pa.RecordBatch:
            found = _postings(np.concatenate(pairs), np.concatenate(places), size, b_ids)
            return batch_of(len(found), block, None, None, None, found)

        def batch_of(rows, block, place, document, text, posting) -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), document_type, text_type, posting_type]
            values = [pa.array(np.full(rows, block)), place, document, text, posting]
            return pa.RecordBatch.from_arrays(
                [pa.nulls(rows, t) if v is None else v for v, t in zip(values, types)], schema.names)

        text_type = pa.struct([(c, pa.int64()) for c in _COUNTS] + [("groups", pa.string())])
        posting_type = _postings(np.zeros(1, np.int64), np.zeros(1, np.int64), 1, 1).type
        for batch in batches:
            texts, document_type = batch.column("text"), batch.column("document").type
            for start, end in _slices(texts):
                if block is not None and (links >= BLOCK_LINKS or size + end - start > BLOCK_DOCUMENTS):
                    if links:
                        yield flush()
                    block = None
                if block is None:
                    block, size, links, pairs, places = batch.column("row")[start].as_py(), 0, 0, [], []
                got = align_texts(both, texts[start:end].to_pylist())
                yield batch_of(end - start, block, pa.array(np.arange(size, size + end - start), pa.int32()),
                               batch.column("document")[start:end],
                               pa.StructArray.from_arrays([*map(pa.array, got.counts), got.groups],
                                                          [*_COUNTS, "groups"]), None)
                pairs.append(got.a_id * b_ids + got.b_id)
                places.append(got.text + size)
                size, links = size + end - start, links + len(got.text)
        if links:
            yield flush()

    table = work_dir(spark, "token_alignment")
    found = small_batches(rows).mapInArrow(run, schema)
    if groups is not None:
        bare = found.select("*", F.col("text.groups").alias("groups"))
        found = bare.withColumn("text", F.when(F.col("text").isNotNull(),
                                               F.col("text").withField("groups", groups))).drop("groups")
    found.write.parquet(table)
    written = spark.read.parquet(table)

    postings = written.where("posting is not null").select("block", "posting.*")
    pairs = postings.groupBy("a_id", "b_id").agg(
        F.sum(F.when(F.col("first"), F.col("n_documents")).otherwise(0)).alias("documents"),
        F.sum(F.col("weight") * F.col("n_documents")).alias("links"))
    # One row for each id of B, so its size is bounded by the vocabulary.
    best = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    scored = (postings.join(pairs.select("a_id", "b_id", "links"), ["a_id", "b_id"]).join(F.broadcast(best), "b_id")
              .select("block", "dense", "places", F.col("weight") * F.col("links"),
                      F.when(F.col("links") == F.col("most"), F.col("weight")).otherwise(0)))
    sums = (scored.toDF("block", "dense", "places", "count_sum", "n_best")
            .groupBy("block").applyInArrow(_return_scores, "block long, place int, count_sum long, n_best long"))
    texts = written.where("text is not null").select("block", "place", "document", "text")
    scores = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    joined = texts.join(sums, ["block", "place"], "left")
    return Alignment(joined.select(*[F.col("document")[c].alias(c) for c in kept], "text.*", *scores), pairs)


def _return_scores(postings: pa.Table) -> pa.Table:
    """The sums of a block's documents over all pairs that link them."""
    block = postings.column("block")[0].as_py()
    values = [postings.column(c).to_numpy() for c in ("count_sum", "n_best")]
    dense = postings.column("dense").to_numpy()
    sums = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
    lists = postings.column("places").to_pylist()
    few = np.flatnonzero(~dense)
    places = np.frombuffer(b"".join(map(lists.__getitem__, few)), "<u2")
    sizes = np.array([len(lists[k]) // 2 for k in few], np.int64)
    for k in (0, 1):
        np.add.at(sums[k], places, np.repeat(values[k][few], sizes))
    for row in np.flatnonzero(dense):
        bits = np.flatnonzero(np.unpackbits(np.frombuffer(lists[row], np.uint8)))
        for k in (0, 1):
            sums[k][bits] += values[k][row]
    seen = np.flatnonzero(sums[0])
    return pa.table({"block": pa.array(np.full(len(seen), block)), "place": pa.array(seen, pa.int32()),
                     "count_sum": sums[0][seen], "n_best": sums[1][seen]})
