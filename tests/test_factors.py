"""Best unseen items by factors, against scoring pair by pair."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from quarry.operators.factors import best_in_cell, top_dot_products


def made_up(users, items, rank=4):
    draw = np.random.default_rng(5)
    u = pd.DataFrame({"user_id": np.arange(users), "v": list(draw.integers(-2, 3, (users, rank)).astype(float)), "b": draw.integers(0, 3, users) / 2,
                      "seen": [None if i % 5 == 0 else draw.choice(items + 3, min(items, i % 9), replace=False) for i in range(users)]})
    return u, pd.DataFrame({"item_id": draw.permutation(items), "w": list(draw.integers(-2, 3, (items, rank)).astype(float)), "c": draw.integers(0, 3, items) / 2})


def pair_by_pair(u, items, n):
    out = {}
    for r in u.itertuples():
        scores = [(-(float(r.v @ i.w) + 1.5 + r.b + i.c), i.item_id) for i in items.itertuples() if r.seen is None or i.item_id not in r.seen]
        out[r.user_id] = [(i, -s) for s, i in sorted(scores)[:n]]
    return out


def test_best_items_with_ties_and_few_left(monkeypatch):
    monkeypatch.setattr("quarry.operators.factors.SCORES_AT_ONCE", 50)
    for items in (1, 6, 30):
        u, i = made_up(40, items)
        got = best_in_cell(u, i, 1.5, 5)
        expected = [(user, *best) for user, own in pair_by_pair(u, i, 5).items() for best in own]
        assert list(got.itertuples(index=False, name=None)) == expected


def test_a_full_cell_needs_little_memory():
    u, i = made_up(4096, 4096)
    tracemalloc.start()
    try:
        assert len(best_in_cell(u, i, 0.0, 10)) == 40960
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_cells_together_give_the_best(spark):
    u, i = made_up(30, 20)
    seen = [(int(r.user_id), int(s)) for r in u.itertuples() if r.seen is not None for s in r.seen]
    users = spark.createDataFrame([(int(r.user_id), r.v.tolist(), float(r.b)) for r in u.itertuples()], "user_id long, uf array<double>, bu double")
    items = spark.createDataFrame([(int(r.item_id), r.w.tolist(), float(r.c)) for r in i.itertuples()], "item_id long, if array<double>, bi double")
    got = top_dot_products(users, items, spark.createDataFrame(seen, "user_id long, item_id long"), 1.5, 4, target_cell_rows=8).collect()
    expected = {(user, rank): best for user, own in pair_by_pair(u, i, 4).items() for rank, best in enumerate(own, 1)}
    assert {(r.user_id, r.rank): (r.item_id, r.score) for r in got} == expected
