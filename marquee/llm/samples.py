"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """(text, label) of up to ``per_label`` whole documents of each label, the same ones each time.

    labels has doc_id and label; null labels and null or empty texts are left
    out, and of repeated rows one counts, before any are picked. The ids are
    picked first, by a hash, so only the chosen texts are moved.
    """
    filled = docs.where("text != ''").select("doc_id").distinct()
    labels = (labels.where("label is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("label").alias("label")).join(filled, "doc_id", "left_semi"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
              .select("doc_id", "label"))
    rows = (docs.select("doc_id", "text").where("text != ''").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).select("doc_id", "text", "label").collect())
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: r.doc_id)]


def one_per_family(texts: list[str], shingle: int = 5, hashes: int = 12) -> list[str]:
    """The texts without near-copies: none shares a least word-shingle hash with an earlier one.

    A passage that was copied often would else pass for typical of its label.
    """
    spread = np.random.default_rng(0).integers(0, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    seen: set[tuple[int, int]] = set()
    kept = []
    for text in texts:
        words = text.encode().lower().split()
        shingles = [xxhash.xxh3_64_intdigest(b" ".join(words[i:i + shingle]))
                    for i in range(max(1, len(words) - shingle + 1))]
        least = set(enumerate((np.array(shingles, np.uint64)[:, None] * spread).min(axis=0).tolist()))
        if seen.isdisjoint(least):
            kept.append(text)
        seen |= least
    return kept
