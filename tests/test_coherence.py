"""Topic coherence against counts of every single window, on made-up texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.operators import coherence


def every_window(texts, window):
    for t in texts:
        for i in range(max(1, len(t) - window + 1) if window else 1):
            yield set(t[i:i + window] if window else t)


@pytest.mark.parametrize("window", [None, 1, 4, 10])
def test_window_counts(spark, monkeypatch, window):
    monkeypatch.setattr(coherence, "_CELLS", 12)
    draw, words = random.Random(1), list("abcd")
    texts = [[draw.choice("abcdefgh") for _ in range(draw.randint(0, 25))] for _ in range(40)] + [[], ["a"] * 12]
    frame = spark.createDataFrame([(t,) for t in texts], "words array<string>").repartition(3)
    total, counts = coherence.window_counts(frame, words, window)
    windows = list(every_window(texts, window))
    assert total == len(windows)
    assert counts.tolist() == [[sum(a in w and b in w for w in windows) for b in words] for a in words]


def test_coherence_by_hand():
    counts = np.array([[8, 4, 0], [4, 6, 1], [0, 1, 5]], dtype=float)
    assert coherence.umass([0, 1, 2], counts) == pytest.approx(math.log(5 / 8) + math.log(1 / 8) + math.log(2 / 6))
    npmi = lambda i, j: math.log((counts[i, j] / 20 + 1e-12) / (counts[i, i] * counts[j, j] / 400)) / -math.log(counts[i, j] / 20 + 1e-12)
    v = np.array([[npmi(i, j) for j in range(3)] for i in range(3)])
    whole = v.sum(axis=0)
    assert coherence.c_v([0, 1, 2], 20, counts) == pytest.approx(np.mean([r @ whole / np.linalg.norm(r) / np.linalg.norm(whole) for r in v]))


def test_words_that_occur_together_are_more_coherent():
    together = np.array([[10, 9, 1], [9, 10, 1], [1, 1, 10]], dtype=float)
    assert coherence.c_v([0, 1], 100, together) > coherence.c_v([0, 2], 100, together)
