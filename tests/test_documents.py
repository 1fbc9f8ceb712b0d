"""Links, profiles, sentiment and training pairs on small tables made up for the tests."""

from __future__ import annotations

import datetime
import os
import re

import pytest

from quarry.plans import reviews
from quarry.sources.tables import SCHEMAS

NOW = datetime.datetime(2025, 3, 1)


@pytest.fixture()
def tables(spark, scratch_dir):
    def save(**rows):
        for name, own in rows.items():
            spark.createDataFrame(own, SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        return scratch_dir
    return save


def test_scores_that_cancel_out_are_neutral(spark, tables):
    root = tables(lexicon=[("good", 0.1, None), ("fine", 0.2, None), ("bad", -0.3, None)],
                  reviews=[(1, 1, 1, 3, "en", "t", "good fine bad", NOW), (2, 1, 1, 5, "en", "t", "bad bad fine", NOW), (3, 1, 1, 5, "en", "t", "plain words", NOW)])
    got = {r.review_id: (r.score, r.matched, r.polarity) for r in reviews.lexicon_sentiment(spark, root).collect()}
    assert got == {1: (0.0, 3, "neutral"), 2: (pytest.approx(-0.4), 3, "negative"), 3: (0.0, 0, "neutral")}
