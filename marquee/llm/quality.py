"""Text quality, told by whether good or bad texts help more to compress a text.

One zstandard dictionary is made of pieces of good texts, another of bad ones.
The difference between a text's compressed sizes, in proportion to their sum,
is turned into a chance by labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from marquee.llm.batches import add_columns
from marquee.llm.compression import Calibration, DictionaryPair, prior_weights
from marquee.llm.samples import labelled_texts, one_per_family

#: A text of this score or more is called good.
THRESHOLD = 0.7
#: Whole labelled texts of either kind that the classifier learns from, at most.
TEXTS_PER_LABEL = 2000
WINDOW, MIN_MATCH = 256, 4
#: Bytes of a dictionary, how much of it one text may fill, and in pieces of what size.
DICTIONARY, _SHARE, _PIECE = 60_000, 400, 50


def _dictionary(texts: list[str]) -> bytes:
    """Pieces from any part of any text, picked by hash: one of each text, then a second one, and so on."""
    drawn = []
    for text in texts:
        data = text.encode()
        pieces = sorted((xxhash.xxh3_64_intdigest(piece), piece)
                        for piece in (data[i:i + _PIECE] for i in range(0, len(data), _PIECE)))
        drawn += [(turn, *piece) for turn, piece in enumerate(pieces[:_SHARE // _PIECE])]
    return bytes(16) + b"\n".join(piece for _, _, piece in sorted(drawn))[:DICTIONARY]


class QualityModel:
    def __init__(self, labelled: list[tuple[str, int]], counts: dict[int, int]):
        good, bad = (one_per_family([t for t, label in labelled if label == k]) for k in (1, 0))
        self.pair = DictionaryPair(_dictionary(good), _dictionary(bad), WINDOW, MIN_MATCH)
        labels = np.array([label for _, label in labelled], int)
        self.calibration = Calibration(self.measure([t for t, _ in labelled]), labels, prior_weights(labels, counts))

    def measure(self, texts: list[str | None]) -> np.ndarray:
        """From -1 to 1: by how much good texts compress a text better than bad ones do."""
        totals = np.array([self.pair.sizes((t or "").encode()).sum(axis=1) for t in texts], float).reshape(-1, 2)
        return (totals[:, 1] - totals[:, 0]) / totals.sum(axis=1)

    def score(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(self.calibration.chance(self.measure(texts.to_pylist())), pa.float64())]


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> QualityModel:
    """A model from labels (doc_id, label: 1 if good, else 0)."""
    labels = labels.where("label in (0, 1)")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    return QualityModel(labelled_texts(docs, labels, per_label), counts)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is good; null texts are as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, ["text"], "score double", lambda texts: shared.value.score(texts), keep)
