"""Diagnosis models and single trees of forests, on rows made up for the tests."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.operators.forests import running_votes, stored_trees
from quarry.plans import diagnosis
from quarry.sources.tables import SCHEMAS

NOW = datetime.datetime(2026, 1, 5)


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    """Screenings in which glucose and age raise the risk; a seventh has no diagnosis yet."""
    draw, rows, results = np.random.default_rng(1), [], []
    for i in range(700):
        glucose, age = int(draw.integers(70, 200)), int(draw.integers(20, 80))
        ill = int(draw.random() < 1 / (1 + np.exp(-(glucose - 140) / 12 - (age - 50) / 20)))
        rows.append((i, "a", int(draw.integers(0, 9)), 0 if i % 10 == 3 else glucose, int(draw.integers(50, 90)), 20, int(draw.integers(1, 99)), 25.0, .5, age, 0, NOW))
        results += [(i, ill, NOW)] if i % 7 else [(i, None, NOW)] if i % 2 else []
    rows.append((9999, *rows[0][1:]))
    root = str(tmp_path_factory.mktemp("clinic"))
    for name, own in (("screenings", rows + rows[:5]), ("diagnoses", results)):
        spark.createDataFrame(own, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_risk_scores(spark, clinic, tmp_path):
    for _ in range(2):  # a rerun replaces what the folder holds
        scores = diagnosis.diagnosis_risk_scores(spark, clinic, str(tmp_path)).orderBy("rank").collect()
    assert sorted(r.screening_id for r in scores) == [*range(0, 700, 7), 9999]
    assert [r.rank for r in scores] == list(range(1, 102)) and [(-r.risk, r.screening_id) for r in scores] == sorted((-r.risk, r.screening_id) for r in scores)
    risk = {r.screening_id: r.risk for r in scores}
    assert risk[0] == risk[9999] and all(0 <= v <= 1 for v in risk.values())
    assert spark.read.parquet(str(tmp_path / "report")).first().auc > 0.8


def test_trees_vote_as_in_the_fitted_model(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 4))
    rows = [(float(a[0] * a[1] + a[2] > draw.normal() / 3), a.tolist()) for a in x]
    data = spark.createDataFrame(rows, "label double, x array<double>").withColumn("features", array_to_vector("x"))
    model = RandomForestClassifier(numTrees=9, seed=3).fit(data)
    trees = stored_trees(spark, model)
    vectors = [r.features for r in data.collect()]
    single = np.array([[t.predict(v) for t in model.trees] for v in vectors])
    assert (trees.votes(x) == single).all()
    assert (np.array([r.v for r in data.select(running_votes(trees, "x").alias("v")).collect()]) == single.cumsum(axis=1)).all()


def test_forest_errors(spark, clinic, monkeypatch):
    monkeypatch.setattr(diagnosis, "FOREST_TREES", 20)
    found = diagnosis.forest_size_error(spark, clinic).collect()
    test = diagnosis.labelled_screenings(spark, clinic).where("split = 'test'").count()
    assert {(r.tried, r.trees) for r in found} == {(t, n) for t in ("sqrt", "log2", "all") for n in range(15, 21)}
    assert all(r.rows == test and r.error < 0.4 and abs(r.error * test - round(r.error * test)) < 1e-6 for r in found)
    again = {(r.tried, r.trees): r.error for r in diagnosis.forest_size_error(spark, clinic).collect()}
    assert again == {(r.tried, r.trees): r.error for r in found}


def test_elimination_matches_fitting_every_model(spark, clinic):
    sides = {s: diagnosis.labelled_screenings(spark, clinic).where(F.col("split") == s).collect() for s in ("train", "test")}
    x, y = ({s: np.array([f(r) for r in rows]) for s, rows in sides.items()} for f in (lambda r: [1.0, *r.x], lambda r: r.label))

    def error(kept):
        own = [0, *(k + 1 for k in kept)]
        w = np.linalg.lstsq(x["train"][:, own], y["train"], rcond=None)[0]
        return ((x["test"][:, own] @ w - y["test"]) ** 2).mean()

    kept = list(range(8))
    steps = diagnosis.backward_elimination(spark, clinic).orderBy("step").collect()
    assert len(steps) == 7 and {"glucose", "age"} >= {diagnosis.FEATURES[i] for i in range(8)} - {r.dropped for r in steps}
    for r in steps:
        gone = diagnosis.FEATURES.index(r.dropped)
        before, after = error(kept), {k: error([i for i in kept if i != k]) for k in kept}
        assert after[gone] == pytest.approx(min(after.values()), abs=1e-7)
        assert (r.error, r.error_rise) == (pytest.approx(after[gone], abs=1e-7), pytest.approx(after[gone] - before, abs=1e-7))
        kept.remove(gone)
