"""Operators on small rows built here, against brute-force Python versions.

Each input includes awkward rows: nulls, repeated keys, ties, zero vectors,
empty groups.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import boxes as B
from quarry.operators import series as S
from quarry.operators.common import global_row_number, ranked_within
from quarry.operators.stats import grouped_auc
from quarry.sources.ingest import current_ratings_view, merge_ratings


def _brute_rules(baskets, min_support, min_conf):
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    count = {}
    for size in range(1, len(items) + 1):
        for s in itertools.combinations(items, size):
            c = sum(1 for b in baskets if set(s) <= b)
            if c / n >= min_support:
                count[s] = c
    rules = {}
    for s, c in count.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                conf = c / count[a]
                if conf > min_conf:
                    cons = tuple(x for x in s if x not in a)
                    rules[(a, cons)] = (c / n, conf, conf / (count[cons] / n))
    return count, rules


def test_grouped_auc_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(rng.integers(0, 40)) / 8, int(rng.random() < 0.4)) for g in ("a", "b") for _ in range(150)]
    rows += [("a", 1.0, i % 2) for i in range(200)] + [("one class", 0.5, 1), ("a", None, 1)]
    got = {r["g"]: r["auc"] for r in grouped_auc(spark.createDataFrame(rows, "g string, s double, y int"), "g", "s", "y").collect()}
    for g in ("a", "b"):
        pos, neg = ([s for k, s, y in rows if k == g and y == want and s is not None] for want in (1, 0))
        assert math.isclose(got[g], sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg))
    assert got["one class"] is None


def _nms(boxes, thr):
    def iou(a, b):
        iw = max(min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1]), 0)
        ih = max(min(a[2] + a[4], b[2] + b[4]) - max(a[2], b[2]), 0)
        inter = iw * ih
        union = a[3] * a[4] + b[3] * b[4] - inter
        return inter / union if union > 0 else 0.0
    kept = []
    for b in sorted(boxes, key=lambda b: (-b[5], b[0])):
        if all(iou(k, b) <= thr for k in kept):
            kept.append(b)
    return {k[0] for k in kept}


def test_suppression_matches_greedy_nms(spark):
    rng = np.random.default_rng(3)
    rows = []
    want = set()
    for frame in range(20):
        boxes = []
        for b in range(int(rng.integers(1, 9))):
            x, y = int(rng.integers(0, 50)), int(rng.integers(0, 50))
            w, h = int(rng.integers(0, 30)), int(rng.integers(1, 30))   # zero-width boxes included
            score = float(rng.choice([0.6, 0.7, 0.9]))                   # ties on score
            boxes.append((b, x, y, w, h, score))
            rows.append((frame, b, 0, score, x, y, w, h))
        want |= {(frame, b) for b in _nms(boxes, 0.4)}
    df = spark.createDataFrame(rows, "frame_id long, box_id int, class int, score double, x long, y long, "
                                     "w long, h long")
    got = {(r["frame_id"], r["box_id"]) for r in B.suppress(df, 0.4).collect()}
    assert got == want


def test_peaks_match_definition(spark):
    x = [0, 1, 0, 2, 2, 2, 0, 0.6, 0.7, 0.7, 0.1, 3, 0, 0.55, 0, 1]
    df = spark.createDataFrame([(1, [float(v) for v in x])], "id long, values array<double>")
    got = [(p["t"], p["value"]) for p in S.find_peaks(df, 0.5, 3).first()["peaks"]]
    # maxima: 1 (1), 4 (flat 3..5), 8 (flat 8..9, lower middle), 11 (3), 13 (0.55); the end is not interior
    # by height then spacing 3: 11, 4, 1, 8 (|8-11|=3 ok), 13 too close to 11
    assert got == [(1, 1.0), (4, 2.0), (8, 0.7), (11, 3.0)]


def test_wavelet_round_trip_is_exact():
    rng = np.random.default_rng(1)
    x = rng.normal(size=128)
    coeffs = S.wavedec(x, 3)
    assert [len(c) for c in coeffs] == [22, 22, 37, 67]   # floor((n + 7) / 2) per level
    assert np.allclose(S.waverec(coeffs, len(x)), x, atol=1e-10)


def test_global_row_number_equals_single_window(spark):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate([3, 1, 2, 2, 5, None, 1, 4, 2, 0] * 7)]
    df = spark.createDataFrame(rows, "id long, v double")
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    got = {r["id"]: r["rn"] for r in global_row_number(
        df, order, F.coalesce(-F.col("v"), F.lit(1e9)), buckets=4).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_ranked_within_equals_window(spark):
    rows = [(k, i) for k in ("a", "b") for i in range(50)] + [("c", 0)]
    df = spark.createDataFrame(rows, "k string, s long")
    got = {(r["k"], r["s"]): r["rn"] for r in ranked_within(df, ["k"], [F.col("s")],
                                                            F.floor(F.col("s") / 7).cast("long")).collect()}
    assert got == {(k, s): s + 1 for k, s in rows}


def test_ratings_merge_ignores_batching(spark):
    rows = [(1, 10, 100, 3.0, "2025-01-01"), (2, 10, 100, 4.0, "2025-02-01"), (3, 10, 100, 5.0, "2025-02-01"),
            (3, 10, 100, 5.0, "2025-02-01"),                 # resent event
            (4, 11, 100, None, "2025-03-01"),                # no rating
            (5, 11, 101, 2.5, "2025-01-05")]
    df = spark.createDataFrame(rows, "rating_id long, user_id long, item_id long, rating double, rated_at string") \
        .withColumn("rated_at", F.to_timestamp_ntz("rated_at"))
    one = {tuple(r) for r in current_ratings_view(merge_ratings(None, df)).collect()}
    parts = [df.where(F.col("rating_id") == 3), df.where(F.col("rating_id") != 3)]
    t = merge_ratings(None, parts[0])
    t = merge_ratings(t, parts[1])
    t = merge_ratings(t, df.where(F.col("rating_id") == 3))   # the resent event arrives again later
    assert {tuple(r) for r in current_ratings_view(t).collect()} == one
    by_pair = {(r[0], r[1]): r for r in one}
    assert by_pair[(10, 100)][4] == 3 and by_pair[(10, 100)][5] == 3
    assert (11, 100) not in by_pair


def test_prefix_sums_and_weighted_draws(spark):
    from quarry.operators.common import prefix_sums, weighted_draws

    rows = [(i, float(w)) for i, w in enumerate([5, 0, 1, 3, 0, 2, 9, 1, 4, 7] * 30)]
    rows += [(1000, None), (1001, -2.0)]        # never drawn
    df = spark.createDataFrame(rows, "id long, w double")
    pos = df.where(F.col("w") > 0)
    got = {r["id"]: (r["cum_lo"], r["cum_hi"]) for r in prefix_sums(pos, "id", "w", buckets=5).collect()}
    acc = 0.0
    for i, w in rows:
        if w is not None and w > 0:
            assert got[i] == pytest.approx((acc, acc + w))
            acc += w
    draws = weighted_draws(df, "id", "w", 20000, seed=1, rows_per_bucket=8).collect()
    assert len(draws) == 20000 and len({d["draw"] for d in draws}) == 20000
    counts = {}
    for d in draws:
        counts[d["id"]] = counts.get(d["id"], 0) + 1
    assert 1000 not in counts and 1001 not in counts and all(rows[i][1] > 0 for i in counts)
    # share drawn by weight class is close to its weight share
    share9 = sum(c for i, c in counts.items() if rows[i][1] == 9.0) / 20000
    assert abs(share9 - 9 / 32) < 0.02


def test_prominence_filter(spark):
    x = [0, 5, 4, 4.5, 1, 3, 2, 6, 0]
    # peaks at 1 (5), 3 (4.5), 5 (3), 7 (6); prominences 5 - max(0, 1), 0.5, 1, 6
    assert [S.prominence(np.array(x, dtype=float), p) for p in (1, 3, 5, 7)] == [4.0, 0.5, 1.0, 6.0]
    df = spark.createDataFrame([(1, [float(v) for v in x])], "id long, values array<double>")
    got = [p["t"] for p in S.find_peaks(df, 0.0, 1, min_prominence=1.0).first()["peaks"]]
    assert got == [1, 5, 7]
