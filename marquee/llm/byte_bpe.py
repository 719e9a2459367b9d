"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
resolves those that are tokens as a whole; the others are merged pair by pair
from a heap over their linked bytes, so a pre-token of n bytes takes n log n
steps however long it is. Documents are encoded where they lie, without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from marquee.llm.batches import add_columns

#: How the vocabularies split a text; their merges never cross such a border.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII alone, which the faster engine can split.
_ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Pre-tokens that a worker remembers with their ids; beyond it, it starts anew.
REMEMBERED = 700_000
#: Pre-tokens of more bytes than this are not remembered.
_SHORT = 64

#: Bits for a place in a pre-token.
_BITS = 32
_SEEDS_TRIED = 64
_SPREAD, _MIX, _ALL = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFFFFFFFFFFFFFFFF


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file (by default that in the folder TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash: each of n keys has its own slot from 0 to n - 1.

    Keys fall into buckets of about four. From the largest bucket on, each gets
    the first seed that sends its keys to free slots; a bucket of one key names
    the next free slot outright (as -1 - slot).
    """

    def __init__(self, keys: Iterable[bytes]):
        keys = list(keys)
        self.size = len(keys)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        if len(np.unique(hashes)) < self.size:
            raise ValueError("two keys are equal or share a 64-bit hash")
        buckets = max(1, self.size // 4)
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
        self.seeds, free, owner = [0] * buckets, np.ones(self.size, bool), np.zeros(self.size, np.int64)
        shared = [b for b in range(buckets) if len(groups[b]) > 1]
        for b in sorted(shared, key=lambda b: -len(groups[b])):
            self.seeds[b], slots = self._place(hashes[groups[b]], free)
            free[slots], owner[slots] = False, groups[b]
        single = [b for b in range(buckets) if len(groups[b]) == 1]
        for b, slot in zip(single, np.flatnonzero(free).tolist(), strict=True):
            self.seeds[b], owner[slot] = -1 - slot, groups[b][0]
        self.keys = [keys[k] for k in owner.tolist()]

    def _place(self, hashes: np.ndarray, free: np.ndarray) -> tuple[int, np.ndarray]:
        """The first seed that sends the hashes to different free slots, and these slots."""
        for first in count(0, _SEEDS_TRIED):
            seeds = np.arange(first, first + _SEEDS_TRIED, dtype=np.uint64)[:, None]
            slots = (((hashes ^ (seeds * np.uint64(_SPREAD))) * np.uint64(_MIX)) >> np.uint64(32)) % np.uint64(self.size)
            slots = slots.astype(np.int64)
            good = free[slots].all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
            if good.any():
                return first + int(good.argmax()), slots[good.argmax()]

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 if it isn't among the keys."""
        code = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[code % len(self.seeds)]
        slot = -1 - seed if seed < 0 else (
            ((code ^ (seed * _SPREAD & _ALL)) * _MIX & _ALL) >> 32) % self.size
        return slot if self.keys[slot] == key else -1


class Codec:
    """Encodes texts by a vocabulary's ranks, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.ids = [ranks[token] for token in self.whole.keys]
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT).findall
        self.split_ascii = re.compile(_ASCII_SPLIT).findall

    def encode_piece(self, piece: bytes) -> bytes:
        """The ids of one pre-token: its own if it is a token, else those left after all merges."""
        slot = self.whole.slot(piece)
        ids = [self.ids[slot]] if slot >= 0 else self.merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbors, the lowest rank first and the leftmost among equals.

        ``end[i]`` links the part that starts at byte i to the next one. The heap
        holds rank, start and end of pairs, packed in one number each; a pair
        that another merge has changed is passed over.
        """
        size, rank = len(piece), self.ranks.get
        if size >= 1 << _BITS:
            raise ValueError(f"a pre-token of {size} bytes")
        end, before, low = list(range(1, size + 1)), list(range(-1, size)), (1 << _BITS) - 1
        heap = [(r << _BITS | i) << _BITS | i + 2 for i in range(size - 1)
                if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            i, stop = pair >> _BITS & low, pair & low
            middle = end[i]
            if not middle or middle >= size or end[middle] != stop:
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            if stop < size and (r := rank(piece[i:end[stop]])) is not None:
                heappush(heap, (r << _BITS | i) << _BITS | end[stop])
            if i and (r := rank(piece[(first := before[i]):stop])) is not None:
                heappush(heap, (r << _BITS | first) << _BITS | stop)
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        pieces, known = self.split_ascii(text) if text.isascii() else self.split(text), self.known
        new = set(pieces).difference(known)
        if new and len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(pieces)
        for piece in new:
            known[piece] = self.encode_piece(piece.encode())
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4")
        for piece in new:
            if len(piece) > _SHORT:
                del known[piece]
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _shared_codec(docs: DataFrame, ranks: dict[bytes, int] | None):
    """The codec, sent to each executor once; its size is that of the vocabulary."""
    return docs.sparkSession.sparkContext.broadcast(Codec(ranks or read_ranks()))


def encode(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``; null and empty texts have none."""
    codec = _shared_codec(docs, ranks)

    def ids(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([codec.value.encode(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))]

    return add_columns(docs, ["text"], "token_ids array<int>", ids, keep=[c for c in docs.columns if c != "text"])


def decode(tokens: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``tokens`` with ``text`` in place of ``token_ids``; null lists give empty texts."""
    codec = _shared_codec(tokens, ranks)

    def texts(lists: pa.Array) -> list[pa.Array]:
        return [pa.array([codec.value.decode(ids or ()).decode() for ids in lists.to_pylist()], pa.string())]

    return add_columns(tokens, ["token_ids"], "text string", texts,
                       keep=[c for c in tokens.columns if c != "token_ids"])


def round_trip(docs: DataFrame, ranks: dict[bytes, int] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_tokens, the hash of the ids and that of the bytes decoded from them.

    Encodes and decodes each whole text in one pass, to audit a corpus without
    storing its ids. ids_sha256 is taken over little-endian unsigned 32-bit
    integers; null texts are as empty ones.
    """
    codec = _shared_codec(docs, ranks)

    def digests(texts: pa.Array) -> list[pa.Array]:
        sizes, ids_hash, text_hash = [], [], []
        for text in texts.to_pylist():
            ids = codec.value.encode(text or "")
            sizes.append(len(ids))
            ids_hash.append(hashlib.sha256(ids).hexdigest())
            text_hash.append(hashlib.sha256(codec.value.decode(ids.tolist())).hexdigest())
        return [pa.array(sizes, pa.int64()), pa.array(ids_hash), pa.array(text_hash)]

    return add_columns(docs, ["text"], "n_tokens long, ids_sha256 string, decoded_sha256 string", digests, keep)
