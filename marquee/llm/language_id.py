"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of up to ``ORDER`` bytes holds how
often each byte followed. A context that never saw a byte escapes to the next
shorter one, over the bytes still possible, so each context is an exact
probability distribution. The trees are frozen after training; the language
whose tree gives a text the shortest code wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, packed, text_bytes
from marquee.llm.samples import labelled_texts
from marquee.llm.words import LOWER

ORDER = 3
#: Whole documents of each language that the trees are grown from, at most.
TEXTS_PER_LANGUAGE = 400
#: Contexts seen less often are left to the shorter ones.
_LEAST_SEEN = 8
#: Bytes rarer than this in the sample share one symbol.
_LEAST_SHARE = 1e-6
UNDETERMINED = "und"
_FIELDS = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """The code length of each symbol after each context, for one language."""

    def __init__(self, symbols: np.ndarray, size: int):
        counts = np.bincount(symbols, minlength=size)
        table = [self._escaped(counts[None, :], np.full((1, size), 1 / size))]
        row_of = np.zeros((size,) * ORDER, np.int32)
        context = np.zeros(len(symbols), np.int64)
        for order in range(1, ORDER + 1):
            if len(symbols) <= order:
                break
            context = symbols[:len(symbols) - order] * size ** (order - 1) + context[1:]
            pairs, seen = np.unique(context * size + symbols[order:], return_counts=True)
            found, at = np.unique(pairs // size, return_inverse=True)
            counts = np.zeros((len(found), size))
            counts[at, pairs % size] = seen
            often = counts.sum(axis=1) >= _LEAST_SEEN
            found, counts = found[often], counts[often]
            places = np.unravel_index(found, (size,) * order)
            shorter = row_of[(0,) * (ORDER - order + 1) + places[1:]] if order > 1 else np.zeros(len(found), int)
            rows = sum(map(len, table)) + np.arange(len(found))
            table.append(self._escaped(counts, np.concatenate(table)[shorter]))
            row_of[(slice(None),) * (ORDER - order) + places] = rows
        self.row_of = row_of.reshape(-1)
        self.bits = -np.log2(np.concatenate(table)).astype(np.float32)

    @staticmethod
    def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Seen symbols by their counts; as many escapes as there are distinct ones, shared by the unseen."""
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        unseen = np.where(counts > 0, 0, shorter)
        left = unseen.sum(axis=1, keepdims=True)
        escape = np.where(left > 0, kinds, 0)
        whole = np.maximum(total + escape, 1)
        rest = np.where(total > 0, escape / whole, 1.0)
        return counts / whole + unseen * rest / np.where(left > 0, left, 1)


class LanguageModel:
    """A context tree for each language."""

    def __init__(self, labelled: list[tuple[str, str]]):
        texts: dict[str, list[str]] = {}
        for text, language in labelled:
            texts.setdefault(language, []).append(text)
        raw = {name: LOWER[np.frombuffer("\n".join(["", *texts[name], ""]).encode(), np.uint8)]
               for name in sorted(texts)}
        counts = sum((np.bincount(x, minlength=256) for x in raw.values()), np.zeros(256, int))
        common = counts > _LEAST_SHARE * counts.sum()
        self.symbol = np.where(common, np.cumsum(common), 0)
        self.trees = {name: ContextTree(self.symbol[x], int(common.sum()) + 1) for name, x in raw.items()}

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits for each text in each language, each text as if it followed a line break."""
        size, symbols = int(self.symbol.max()) + 1, self.symbol[LOWER[data]]
        filled = np.flatnonzero(np.diff(offsets))
        starts, context, before = offsets[filled], np.zeros(len(data), np.int64), symbols
        for k in range(ORDER):
            before = np.concatenate((before[:1], before[:-1]))
            before[starts] = self.symbol[10]
            context += before * size ** k
        out = np.zeros((len(self.trees), len(offsets) - 1))
        for k, tree in enumerate(self.trees.values() if len(filled) else ()):
            bits = tree.bits[tree.row_of[context], symbols]
            out[k, filled] = np.add.reduceat(bits, starts, dtype=np.float64)
        return out

    def identify(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        names, length = [*self.trees], np.maximum(np.diff(offsets), 1)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not names:
            letters[:] = False
            names, bits = [UNDETERMINED], np.zeros((1, len(length)))
        else:
            bits = self.code_lengths(data, offsets)
        best = bits.argmin(axis=0)
        shares = np.exp2(np.maximum(bits.min(axis=0) - bits, -1000))
        score = np.where(letters, 1 / shares.sum(axis=0), 0.0)
        return [pa.array([names[b] if known else UNDETERMINED for b, known in zip(best, letters)], pa.string()),
                pa.array(score), pa.array(bits.min(axis=0) / length)]


def learn_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from documents with a language in ``lang``; the others are left out."""
    return LanguageModel(labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, score (the language's share of probability) and bits_per_byte.

    A text that is null or has no letter is ``und`` with score 0. Of equally
    short codes the first language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, ["text"], _FIELDS, lambda texts: shared.value.identify(texts), keep)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those whose language is ``und``."""
    known = F.col("lang_pred") != UNDETERMINED
    return identify(packed(docs, "text"), model, ["document"]).where(known).select("document.*")
