"""How much shorter a text gets with one zstandard dictionary than with another."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import zstandard

#: Bytes that one window repeats from the next, so that no phrase is cut in both.
_OVERLAP = 12


class DictionaryPair:
    """Two dictionaries, and the compressed sizes of a text's windows under each.

    Windows are compressed one by one, with tables of their own size, so long
    and short texts are measured alike and a text takes one pass.
    """

    def __init__(self, first: bytes, second: bytes, window: int, min_match: int):
        self.contents, self.window, self.min_match = (first, second), window, min_match

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.contents:
            reach = (self.window + _OVERLAP + len(content)).bit_length()
            table = min(15, max(12, reach))
            parameters = zstandard.ZstdCompressionParameters(
                window_log=max(10, reach), hash_log=table, chain_log=table, search_log=4, min_match=self.min_match,
                target_length=8, strategy=zstandard.STRATEGY_LAZY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
        return made

    def sizes(self, text: bytes) -> np.ndarray:
        """A row per dictionary, a column per window; an empty text is one window."""
        size = self.window
        windows = [text[i:i + size + _OVERLAP] for i in range(0, max(1, len(text)), size)]
        return np.array([[len(c.compress(w)) for w in windows] for c in self._compressors])


class Calibration:
    """Turns a measurement into a probability, by logistic regression on labelled ones."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.center, self.spread = (values.mean(), values.std() or 1.0) if len(values) else (0.0, 1.0)
        x = np.stack([np.ones(len(values)), (values - self.center) / self.spread], axis=1)
        self.weights = np.zeros(2)
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (weights * (labels - chance)) - 1e-3 * self.weights
            bend = (x * (weights * chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
            step = np.linalg.solve(bend, slope)
            self.weights += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break

    def chance(self, values: np.ndarray) -> np.ndarray:
        line = self.weights[0] + self.weights[1] * (values - self.center) / self.spread
        return 1 / (1 + np.exp(-np.clip(line, -30, 30)))


def prior_weights(labels: np.ndarray, counts: dict[int, int]) -> np.ndarray:
    """Weights that give each label its share in ``counts`` back, after a sample with as many of each."""
    sampled = np.bincount(labels, minlength=2)
    share = np.array([counts.get(k, 0) for k in (0, 1)]) / np.maximum(sampled, 1)
    return (share / max(share.max(), 1e-9))[labels]
