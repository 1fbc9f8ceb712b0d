"""Word space and word mover search on texts made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import word_mover, word_space
from quarry.operators.word_space import learn_word_space


def corpus(number: int, seed: int = 1) -> list[list[str]]:
    """Texts on one of three subjects; words of a subject are used alike."""
    draw = random.Random(seed)
    subjects = [[f"{s}{i}" for i in range(15)] for s in "abc"]
    return [[draw.choice(draw.choice([own, own, own, ["the", "of", "and"]])) for _ in range(draw.randint(1, 25))]
            for own in (draw.choice(subjects) for _ in range(number))]


def frame(spark, texts, name="doc_id"):
    return spark.createDataFrame(list(enumerate(texts)), f"{name} long, tokens array<string>")


def plain_search(vectors, queries, docs, k):
    def cost(a, b):
        return sum(n / sum(a.values()) * min(0 if w == v else np.sqrt(max(0, 2 - 2 * vectors[w] @ vectors[v])) for v in b) for w, n in a.items())
    bags = [[Counter(w for w in t if w in vectors) for t in texts] for texts in (queries, docs)]
    return {(q, r + 1): d for q, a in enumerate(bags[0]) if a for r, d in enumerate(
        sorted((round(max(cost(a, b), cost(b, a)), 9), i) for i, b in enumerate(bags[1]) if b)[:k])}


@pytest.fixture(scope="module")
def space(spark):
    return learn_word_space(frame(spark, corpus(400)).select("tokens"), dim=20).persist()


def test_words_used_alike_are_near(space):
    vectors = {r.word: np.array(r.vector) for r in space.collect()}
    assert len(vectors) == 48 and all(len(v) == 20 and np.linalg.norm(v) == pytest.approx(1, abs=1e-5) for v in vectors.values())
    near = lambda w: max((v @ vectors[w], o) for o, v in vectors.items() if o != w)[1]
    assert sum(near(w)[0] == w[0] for w in vectors if w[0] in "abc") >= 44


def test_vectors_do_not_depend_on_parts(spark, space):
    again = learn_word_space(frame(spark, corpus(400)).repartition(7).select("tokens"), dim=20)
    pairs = space.join(again.withColumnRenamed("vector", "other"), "word").collect()
    assert len(pairs) == 48
    a, b = (np.array([r[c] for r in pairs]) for c in ("vector", "other"))
    assert a @ a.T == pytest.approx(b @ b.T, abs=1e-4)
    assert learn_word_space(frame(spark, []).select("tokens")).collect() == []


@pytest.mark.parametrize("block", [512, 3])
def test_search_matches_every_pair(spark, space, monkeypatch, block):
    monkeypatch.setattr(word_mover, "QUERIES", block)
    docs, queries = corpus(120, 2), corpus(8, 3) + [["unknown"], []]
    docs += [docs[5], docs[5][::-1], docs[5] * 3, ["unknown"], [], docs[7]]
    queries.append(docs[5])
    vectors = {r.word: np.array(r.vector, dtype=np.float64) for r in space.collect()}
    vectors = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    found = word_mover.word_mover_search(frame(spark, queries, "query_id"), frame(spark, docs).repartition(4), space, 5).collect()
    got = {(r.query_id, r.rank): (r.distance, r.doc_id) for r in found}
    expected = plain_search(vectors, queries, docs, 5)
    assert got.keys() == expected.keys()
    assert [got[k][0] for k in sorted(got)] == pytest.approx([expected[k][0] for k in sorted(got)], abs=1e-5)
    assert [got[10, r] for r in range(1, 5)] == [(0.0, 5), (0.0, 120), (0.0, 121), (0.0, 122)]


def test_far_documents_are_not_measured(space):
    words = word_mover.Words(space)
    docs = corpus(2000, 4)
    _, word, share = words.bags(pa.array([docs[0]], pa.list_(pa.string())))
    search = word_mover.Search(words, [(0, word, share)], 5)
    search.add(np.arange(len(docs)), pa.array(docs))
    assert len(search.best[0]) == 5 and search.measured < len(docs) / 4


def test_neighbours_of_many_texts_are_counted_in_parts():
    words = pa.array([f"w{i}" for i in range(50)])
    draw = np.random.default_rng(4).integers(0, 50, 2_000_000)
    texts = pa.ListArray.from_arrays(pa.array(np.arange(0, 2_000_001, 1000), pa.int32()), words.take(pa.array(draw)))
    tracemalloc.start()
    try:
        parts = list(word_space.neighbours_in(texts, words.to_pylist(), 5))
        assert tracemalloc.get_traced_memory()[1] < 96 << 20
    finally:
        tracemalloc.stop()
    got = sum(n for part in parts for w, c, n in zip(*(x.to_pylist() for x in part.columns)) if (w, c) == ("w7", 1))
    rows = draw.reshape(-1, 1000)
    assert got == sum(int(((rows[:, k:] == a) & (rows[:, :-k] == b)).sum()) for k in range(1, 6) for a, b in ((7, 1), (1, 7)))
