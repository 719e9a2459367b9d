"""Benchmark passages in training texts: find them, and remove them or their documents.

Each benchmark item is cut into windows of consecutive words. The windows go to
every executor as a hash set; documents are scanned in one pass, a hit in the set
is verified word by word, and no document is shuffled. A benchmark with more
windows than ``WINDOWS_PER_PASS`` is dealt into several sets, with one pass each.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, packed, text_bytes
from marquee.llm.spans import bind
from marquee.llm.words import ALPHANUMERIC, LOWER, find_words, window_hashes

WINDOW = 10
#: Rows of (window, item) that one pass sends to the executors, about 100 bytes each.
WINDOWS_PER_PASS = 500_000
_FILTER_BITS = 22
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """window (its words, joined by spaces) and item_id, each pair once.

    An item of fewer words than a window is one window; one without words has none.
    """
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0))

    def windows(found: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(found) - window + 1, F.lit(1)))
        cut = F.transform(firsts, lambda i: F.array_join(F.slice(found, i, window), " "))
        return F.when(F.size(found) > 0, cut)

    return items.select("item_id", F.explode(bind(words, windows)).alias("window")).distinct()


class WindowSet:
    """Windows by hash, with a bit table in front that settles most look-ups."""

    def __init__(self, rows: list[tuple[str, int | None]]):
        items = defaultdict(set)
        for window, item in rows:
            items[window].add(item)
        windows = list(items)
        data, offsets = text_bytes(pa.array(windows, pa.string()))
        words = find_words(data, offsets, ALPHANUMERIC)
        sizes = np.bincount(words.text, minlength=len(windows))
        self.by_size: dict[int, tuple[np.ndarray, dict[int, list]]] = {}
        for size in np.unique(sizes).tolist():
            hashes = window_hashes(words.hash, size)
            bits, table = np.zeros(1 << _FILTER_BITS, bool), defaultdict(list)
            firsts = np.searchsorted(words.text, np.flatnonzero(sizes == size))
            for i in firsts.tolist():
                window = windows[words.text[i]]
                table[int(hashes[i])].append((window.encode().split(b" "), items[window]))
            bits[hashes[firsts] >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_size[size] = bits, dict(table)

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        """For each text: how many words it has, which are in a window, and whose windows occur."""
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        words = find_words(data, offsets, ALPHANUMERIC)
        hit = np.zeros(len(words.text), bool)
        items: list[set] = [set() for _ in range(len(texts))]
        for size, (bits, table) in self.by_size.items():
            hashes = window_hashes(words.hash, size)
            likely = bits[hashes >> np.uint64(64 - _FILTER_BITS)]
            likely &= words.text[:len(hashes)] == words.text[size - 1:]
            for i in np.flatnonzero(likely).tolist():
                for window, owners in table.get(int(hashes[i]), ()):
                    spans = zip(words.start[i:i + size].tolist(), words.end[i:i + size].tolist())
                    if all(data[a:b].tobytes() == w for (a, b), w in zip(spans, window)):
                        hit[i:i + size] = True
                        items[words.text[i]] |= owners
        counts = np.bincount(words.text, minlength=len(texts))
        first = np.cumsum(counts) - counts
        hits = np.flatnonzero(hit)
        owner = words.text[hits]
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        return [pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hits - first[owner], pa.int32())),
                pa.array([list(x) for x in items], pa.list_(pa.int64()))]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, keep: list[str] | None = None,
               windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``docs`` with n_words, hit_words (their places among the words) and leaked_items.

    Words are compared in lower case, without punctuation. A word is hit if any
    occurrence of a window covers it. Null and empty texts have no words; an item
    without text has no windows; items that share an id are one item, and a null
    item id is listed as null. Repeated documents are each reported.
    """
    spark = docs.sparkSession
    windows = item_windows(items, window)
    passes = -(-max(1, windows.count()) // windows_per_pass)
    share = F.pmod(F.xxhash64("window", "item_id"), F.lit(passes))
    found = docs
    kept = [c for c in (docs.columns if keep is None else keep)
            if c.lower() not in ("n_words", "hit_words", "leaked_items")]
    for k in range(passes):
        rows = [tuple(r) for r in windows.where(share == k).select("window", "item_id").collect()]
        known = spark.sparkContext.broadcast(WindowSet(rows))
        last = [f"hit_words_{i}" for i in range(k)] + [f"leaked_items_{i}" for i in range(k)]
        found = add_columns(found, ["text"], f"n_words long, hit_words_{k} array<int>, leaked_items_{k} array<long>",
                            lambda texts, known=known: known.value.scan(texts),
                            keep=[*kept, *last, *(["text"] if "text" not in kept and k + 1 < passes else [])])
    both = {name: reduce(F.array_union, [F.col(f"{name}_{k}") for k in range(passes)])
            for name in ("hit_words", "leaked_items")}
    return found.select(*kept, "n_words", *(c.alias(name) for name, c in both.items()))


def _without_words(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(texts)
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    firsts = np.searchsorted(words.text, np.arange(len(texts)))
    out = []
    for k, (text, places) in enumerate(zip(texts.to_pylist(), hits.to_pylist())):
        if places:
            raw, at, pieces = text.encode(), 0, []
            places = np.sort(np.array(places)) + firsts[k]
            for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                pieces.append(raw[at:words.start[run[0]] - offsets[k]])
                at = int(words.end[run[-1]] - offsets[k])
            text = b"".join([*pieces, raw[at:]]).decode()
        out.append(text)
    return [pa.array(out, pa.string())]


def remove_leaks(docs: DataFrame, items: DataFrame, whole_documents: bool = True, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark window, or with only the hit passages cut out."""
    found = find_leaks(packed(docs, "text"), items, **options)
    if whole_documents:
        return found.where(F.size("hit_words") == 0).select("document.*")
    cut = add_columns(found, ["text", "hit_words"], "text string", _without_words, keep=["document"])
    return cut.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")
