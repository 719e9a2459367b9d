"""Counting overtaken requests against all pairs, on made-up arrivals."""

import random

import numpy as np
import pytest

from marquee.operators import overtaking


def test_later_places_with_smaller_values():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 64, 97):
        group = np.sort(rng.integers(0, 4, size))
        value, counts = rng.integers(0, 20, size), rng.random(size) < 0.7
        want = [sum(group[j] == group[i] and value[j] < value[i] and counts[j] for j in range(i + 1, size))
                for i in range(size)]
        assert overtaking.smaller_later(group, value, counts).tolist() == want


@pytest.mark.parametrize("chunk_rows", [1_000_000, 60])
def test_a_busy_sender_is_split(spark, chunk_rows):
    rng = random.Random(4)
    seqs = rng.sample(range(100_000), 900)
    rows = [(s, "busy" if k < 600 else f"s{k % 40}", s + (rng.randint(0, 60_000) if rng.random() < 0.1 else 0))
            for k, s in enumerate(seqs)]
    found = overtaking.overtaken(spark.createDataFrame(rows, "seq long, sender string, t long"), 100, chunk_rows)
    want = {}
    for s, name, t in rows:
        earlier = [u for r, other, u in rows if other == name and r > s and u < t]
        if earlier:
            want[s] = (len(earlier), min(earlier))
    assert {r.seq: (r.overtaken_by, r.lo) for r in found.collect()} == want
