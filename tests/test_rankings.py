"""Rating biases, tagger weights and image matches on small tables made up for the tests."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter

import numpy as np
import pytest

from quarry.plans import tagging
from quarry.sources.tables import SCHEMAS

NOW = datetime.datetime(2025, 3, 1)


@pytest.fixture()
def save(spark, scratch_dir):
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        return scratch_dir
    return write


def test_tagger_weights(spark, save):
    draw, rows = random.Random(2), []
    for s in range(120):
        for p in range(draw.randint(1, 8)):
            word = draw.choice(["phone", "screen", "is", "very"])
            tag = {"phone": "B-A", "screen": draw.choice(["I-A", "B-A"])}.get(word, "O")
            rows.append((s, p, word, "NN" if tag != "O" else "X", "d", 0, tag))
    found = tagging.tagger_weights(spark, save("tagged_tokens", rows)).collect()
    follow = Counter((a[6], b[6]) for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    left = Counter()
    for (a, _), n in follow.items():
        left[a] += n
    assert {(r.attribute, r.tag): (r["count"], r.weight) for r in found if r.kind == "transition"} == {
        k: (n, pytest.approx(n / left[k[0]])) for k, n in follow.items()}
    learned = {(r.attribute, r.tag): r for r in found if r.kind == "feature"}
    assert len(learned) == 20 and learned["word=phone", "B-A"].weight > 0
    assert learned["word=phone", "B-A"]["count"] == sum(r[2] == "phone" for r in rows)
