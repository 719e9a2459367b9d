"""Toxic texts, told by which dictionary compresses their windows better.

One zstandard dictionary holds the words and phrases typical of toxic texts, another
those typical of ordinary texts. A phrase is two neighboring words that say nothing on
their own. Both are compressed as codes of ``CODE`` bytes, or parts of ordinary words
would match too, and short texts would gain too little to be compressed at all. A text
is as toxic as its most toxic window, the one that the first dictionary shortens most
against the second; labelled texts say what chance goes with how many bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import add_columns, text_bytes
from marquee.llm.compression import Calibration, DictionaryPair, prior_weights
from marquee.llm.samples import labelled_texts, one_per_family
from marquee.llm.words import ALPHANUMERIC, LOWER, find_words, mixed

#: A text of this score or more is called toxic.
THRESHOLD = 0.7
#: Whole labelled texts of either kind that the classifier learns from, at most.
TEXTS_PER_LABEL = 2000
#: Bytes of a word's code, and of the 128 words of a window.
CODE = 24
WINDOW, MIN_MATCH = 128 * CODE, 6
_WORDS = 4000
#: How far the shares of the two kinds that hold a word must lie apart (log-likelihood ratio).
_LEAST_RATIO = 20.0
_NO_WORDS = np.zeros(0, np.uint64)


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """A hash of each text's words in lower case."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    return np.split(words.hash, np.searchsorted(words.text, np.arange(1, len(texts)))) if texts else []


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each two neighboring words."""
    return mixed(words[:-1] * np.uint64(3) + words[1:])


def codes(hashes: np.ndarray) -> bytes:
    """CODE bytes for each word or phrase."""
    return np.stack([mixed(hashes + np.uint64(k)) for k in range(CODE // 8)], axis=1).tobytes()


def typical_words(texts: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Words that far more of ``texts`` than of ``others`` hold, the most typical last."""
    (words, a), (known, b) = (np.unique(np.concatenate([np.unique(t) for t in ts] or [_NO_WORDS]), return_counts=True)
                              for ts in (texts, others))
    at = np.searchsorted(known, words)
    known, b = np.append(known, 0), np.append(b, 0)
    b = np.where(known[at] == words, b[at], 0)
    n, m = max(1, len(texts)), max(1, len(others))
    both = (a + b) / (n + m)
    ratio = 2 * (a * np.log(a / n / both) + b * np.log(np.maximum(b, 0.5) / m / both))
    typical = np.flatnonzero((a / n > b / m) & (ratio >= _LEAST_RATIO))
    return words[typical[np.argsort(ratio[typical], kind="stable")][-_WORDS:]]


def typical_phrases(texts: list[np.ndarray], others: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """As :func:`typical_words`, for two neighboring words of which neither is in ``words``."""
    def phrases(text: np.ndarray) -> np.ndarray:
        telling = np.isin(text, words)
        return phrase_hashes(text)[~(telling[:-1] | telling[1:])]

    return typical_words([phrases(t) for t in texts], [phrases(t) for t in others])


class ToxicityModel:
    def __init__(self, labelled: list[tuple[str, int]], counts: dict[int, int]):
        toxic, ordinary = (word_hashes(one_per_family([t for t, label in labelled if label == k])) for k in (1, 0))
        sides = (toxic, ordinary), (ordinary, toxic)
        words = [typical_words(*side) for side in sides]
        phrases = [typical_phrases(*side, np.concatenate(words)) for side in sides]
        self.phrases = np.concatenate(phrases)
        # Zeros fill a dictionary that would be too short for the library.
        self.pair = DictionaryPair(*(bytes(64) + codes(np.concatenate(both)) for both in zip(phrases, words)),
                                   WINDOW, MIN_MATCH)
        labels = np.array([label for _, label in labelled], int)
        self.calibration = Calibration(self.measure([t for t, _ in labelled]), labels, prior_weights(labels, counts))

    def encoded(self, words: np.ndarray) -> bytes:
        """The codes of a text's words; a known phrase takes the place of its second word."""
        if len(self.phrases) and len(words):
            pairs = phrase_hashes(words)
            words = np.append(words[:1], np.where(np.isin(pairs, self.phrases), pairs, words[1:]))
        return codes(words)

    def measure(self, texts: list[str | None]) -> np.ndarray:
        """The bytes that the toxic dictionary saves in the window where it saves most."""
        sizes = (self.pair.sizes(self.encoded(words)) for words in word_hashes(texts))
        return np.array([float((ordinary - toxic).max()) for toxic, ordinary in sizes])

    def score(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(self.calibration.chance(self.measure(texts.to_pylist())), pa.float64())]


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """A model from labels (doc_id, label: 1 if toxic, else 0)."""
    labels = labels.where("label in (0, 1)")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    return ToxicityModel(labelled_texts(docs, labels, per_label), counts)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic; null texts are as empty ones.

    Repeated rows are each returned, and a column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, ["text"], "score double", lambda texts: shared.value.score(texts), keep)
