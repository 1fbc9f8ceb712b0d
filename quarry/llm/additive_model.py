"""A generalised additive model with pairwise interactions.

Every feature is cut into bins and owns a lookup table with one number per
bin; some pairs of features own a table over both their bins.  The log odds of
a row are the intercept plus one number from each table.

The tables are learned by cyclic boosting: features take turns, and in its
turn a feature adds a small step of a shallow tree that sees only its own
bins.  When the single features are done, the pairs that explain most of what
is left do the same with trees that see two features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

RIDGE = 1.0  # added to the curvature of a leaf, so that leaves with few rows stay near zero


@dataclass(frozen=True)
class AdditiveModel:
    cuts: list[np.ndarray]                           # per feature: ascending bin borders
    intercept: float
    tables: list[np.ndarray]                         # per feature: log odds by bin
    pairs: list[tuple[int, int, np.ndarray]]         # two features and their log odds by both bins

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(self.cuts)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        bins = self.bins(x)
        odds = self.intercept + sum(t[b] for t, b in zip(self.tables, bins)) + sum(t[bins[i], bins[j]] for i, j, t in self.pairs)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + RIDGE)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and position of the best cut of a row of bins into left and right."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    at = int(gains.argmax())
    return float(gains[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Step per bin of a tree with up to ``leaves`` leaves over one row of bins."""
    spans = [(0, len(g))]
    while len(spans) < leaves:
        gain, at, k = max((*_best_cut(g[a:b], h[a:b]), k) for k, (a, b) in enumerate(spans))
        if gain <= 1e-9:
            break
        a, b = spans[k]
        spans[k:k + 1] = [(a, a + at), (a + at, b)]
    step = np.empty(len(g))
    for a, b in spans:
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + RIDGE)
    return step


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts one feature and then, on each
    side by itself, the other."""
    best, step = 0.0, np.zeros_like(g)
    whole = _gain(g.sum(), h.sum())
    for turned in (False, True):
        gg, hh = (g.T, h.T) if turned else (g, h)
        for at in range(1, len(gg)):
            halves = [(slice(0, at), gg[:at].sum(0), hh[:at].sum(0)), (slice(at, None), gg[at:].sum(0), hh[at:].sum(0))]
            gain = sum(_best_cut(a, b)[0] + _gain(a.sum(), b.sum()) for _, a, b in halves) - whole
            if gain > best:
                best, new = gain, np.empty_like(gg)
                for rows, a, b in halves:
                    new[rows] = _tree(a, b, 2)
                step = new.T if turned else new
    return best, step


def fit_additive(x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 150, rate: float = 0.15,
                 leaves: int = 3, n_pairs: int = 6, pair_bins: int = 8, pair_rounds: int = 10) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1).

    Without rows, or with one label only, the tables stay zero and the
    intercept gives the smoothed share of label 1.  The result depends on the
    rows alone, not on chance."""
    n, d = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    intercept = float(np.log(share / (1 - share)))
    inner = np.linspace(0, 1, max_bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(x[:, i], inner)) if n else np.empty(0) for i in range(d)]
    model = AdditiveModel(cuts, intercept, [np.zeros(len(c) + 1) for c in cuts], [])
    if not n or y.min() == y.max():
        return model
    bins, odds = model.bins(x), np.full(n, intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(bins[i], g, len(table)), np.bincount(bins[i], h, len(table)), leaves)
            table += step
            odds += step[bins[i]]

    # pairs see coarser bins; their tables are spread over the fine ones at the end
    fine = [np.arange(len(t)) * min(pair_bins, len(t)) // len(t) for t in model.tables]
    coarse = [f[b] for f, b in zip(fine, bins)]
    size = [int(f[-1]) + 1 for f in fine]

    def pair_slopes(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell, shape = coarse[i] * size[j] + coarse[j], (size[i], size[j])
        return tuple(np.bincount(cell, v, size[i] * size[j]).reshape(shape) for v in slopes())

    ranked = sorted(((_pair_tree(*pair_slopes(i, j))[0], i, j) for i, j in combinations(range(d), 2)), reverse=True)
    chosen = [(i, j, np.zeros((size[i], size[j]))) for gain, i, j in ranked[:n_pairs] if gain > 0]
    for _ in range(pair_rounds):
        for i, j, table in chosen:
            step = rate * _pair_tree(*pair_slopes(i, j))[1]
            table += step
            odds += step[coarse[i], coarse[j]]
    model.pairs.extend((i, j, t[np.ix_(fine[i], fine[j])]) for i, j, t in chosen)
    return model
