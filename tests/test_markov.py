"""Hidden Markov models against a plain sum over all state paths, on made-up sequences."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from quarry.operators import markov


def random_model(draw, states=3, values=2):
    return markov.MarkovModel(draw.dirichlet(np.ones(states)), draw.dirichlet(np.ones(states), states),
                              draw.normal(size=(states, values)) * 3, draw.uniform(.5, 2, (states, values)))


def play(draw, model, steps):
    state, out = draw.choice(len(model.start), p=model.start), []
    for _ in range(steps):
        out.append(draw.normal(model.mean[state], np.sqrt(model.variance[state])))
        state = draw.choice(len(model.start), p=model.moves[state])
    return np.array(out)


def path_weights(model, x):
    """Joint density of a sequence with every path of states."""
    for path in itertools.product(range(len(model.start)), repeat=len(x)):
        p = model.start[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
        yield path, p * math.prod(math.exp(-(v - m) ** 2 / (2 * s)) / math.sqrt(2 * math.pi * s)
                                  for row, k in zip(x, path) for v, m, s in zip(row, model.mean[k], model.variance[k]))


def test_likelihood_and_expectations_match_all_paths():
    draw = np.random.default_rng(1)
    model = random_model(draw)
    x = np.stack([play(draw, model, 5) for _ in range(3)])
    total, chances, moves = model.expected(x)
    plain_moves = np.zeros((3, 3))
    for i, row in enumerate(x):
        weights = list(path_weights(model, row))
        whole = sum(w for _, w in weights)
        assert model.log_likelihood(x)[i] == pytest.approx(math.log(whole))
        own = np.zeros((5, 3))
        for path, w in weights:
            own[np.arange(5), path] += w / whole
            np.add.at(plain_moves, (path[:-1], path[1:]), w / whole)
        assert chances[i] == pytest.approx(own)
    assert total == pytest.approx(model.log_likelihood(x).sum()) and moves == pytest.approx(plain_moves)


def test_rounds_never_lower_the_likelihood():
    draw = np.random.default_rng(2)
    x, before = np.stack([play(draw, random_model(draw), 30) for _ in range(20)]), -np.inf
    found = markov.first_guess(x, 3)
    for _ in range(25):
        found = markov.model_from(markov.sufficient(x, found), 3).expected(x)
        assert found[0] >= before - 1e-6
        before = found[0]


def test_classes_are_told_apart(spark):
    draw = np.random.default_rng(3)
    kinds = {"rest": random_model(draw), "walk": random_model(draw)}
    rows = [(i, name, play(draw, kinds[name], 20).ravel().tolist()) for i in range(80) for name in kinds]
    data = spark.createDataFrame(rows, "id long, label string, series array<double>").repartition(5)
    models = markov.fit_models(data.where("id < 60"), 20, 3)
    scored = markov.score_models(data.where("id >= 60"), models, 20).collect()
    right = [max(r.scores, key=lambda s: s.log_likelihood).candidate == r.label for r in scored]
    assert len(right) == 40 and sum(right) >= 38
    assert markov.fit_models(data.where("false"), 20) == {} and markov.score_models(data, {}, 20).first().scores == []
