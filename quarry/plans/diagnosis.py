"""Models of a later diagnosis, learned from screenings whose outcome is known by now.

A screening is labelled if a diagnosis with a known result exists for it.  ``outcome``, which
was noted at the screening itself, is never used.
"""

from __future__ import annotations

import os
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.common import global_row_number
from quarry.operators.forests import running_votes, stored_trees
from quarry.operators.stats import grouped_auc
from quarry.plans.screening import FEATURES, SEED, clean_screenings, complete, with_split
from quarry.session import scratch_path
from quarry.sources.tables import read_table

FOREST_TREES, FIRST_TREES = 175, 15
TRIED_FEATURES = ("sqrt", "log2", "all")


def diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """``screening_id`` and ``diagnosed`` where the result is known."""
    return read_table(spark, root, "diagnoses").where(F.col("diagnosed").isNotNull()).select("screening_id", "diagnosed").dropDuplicates(
        ["screening_id"])


def labelled_screenings(spark: SparkSession, root: str) -> DataFrame:
    """Complete clean screenings with a known diagnosis, split into train and test."""
    rows = with_split(complete(clean_screenings(spark, root))).join(diagnoses(spark, root), "screening_id")
    values = F.array(*(F.col(f).cast("double") for f in FEATURES))
    return rows.select("screening_id", "split", F.col("diagnosed").cast("double").alias("label"), values.alias("x"))


def diagnosis_risk_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Risk of a later diagnosis for every screening without one, highest first.

    A missing measurement is replaced by the median of the labelled screenings, and the
    model also sees that it was missing.  The folder ``out`` receives the model, its ROC area
    on labelled screenings kept out of training, and the scores."""
    base = out or scratch_path(spark, "diagnosis-risk")
    measured = [F.col(f).cast("double").alias(f) for f in FEATURES]
    gaps = [F.col(f).isNull().cast("double").alias(f"no_{f}") for f in FEATURES]
    rows = with_split(clean_screenings(spark, root)).select("screening_id", "split", *measured, *gaps).join(
        diagnoses(spark, root), "screening_id", "left").persist()
    known = rows.where("diagnosed is not null").withColumn("label", F.col("diagnosed").cast("double"))
    train = known.where("split = 'train'")
    usable = [r for r in FEATURES if train.where(F.col(r).isNotNull()).limit(1).count()]
    if train.select("label").distinct().count() < 2:  # nothing to tell apart: the share of diagnosed ones is all there is to know
        share = F.lit(train.agg(F.avg("label")).first()[0]).cast("double")
        scores = rows.where("diagnosed is null").select("screening_id", share.alias("risk"))
    else:
        model = Pipeline(stages=[
            Imputer(strategy="median", inputCols=usable, outputCols=[f"full_{f}" for f in usable]),
            VectorAssembler(inputCols=[f"full_{f}" for f in usable] + [f"no_{f}" for f in FEATURES], outputCol="features"),
            LogisticRegression(regParam=1e-3)]).fit(train)
        model.write().overwrite().save(os.path.join(base, "model"))
        risk = vector_to_array("probability")[1]
        held = model.transform(known.where("split = 'test'")).select(F.lit("kept out").alias("rows"), risk.alias("risk"), "label")
        grouped_auc(held, "rows", "risk", "label").write.mode("overwrite").parquet(os.path.join(base, "report"))
        scores = model.transform(rows.where("diagnosed is null")).select("screening_id", risk.alias("risk"))
    ranked = global_row_number(scores, [F.col("risk").desc(), F.col("screening_id")], -F.col("risk"), name="rank")
    ranked.write.mode("overwrite").parquet(os.path.join(base, "scores"))
    rows.unpersist()
    return spark.read.parquet(os.path.join(base, "scores")).select("screening_id", "risk", "rank")


def forest_size_error(spark: SparkSession, root: str) -> DataFrame:
    """Test error of random forests by their number of trees, for three numbers of
    features tried per split.

    One forest per number is fitted.  Its trees score every test row once; the votes of
    the first trees give the error of each smaller forest."""
    data = labelled_screenings(spark, root).withColumn("features", array_to_vector("x")).persist()
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    result = spark.createDataFrame([], "tried string, trees int, rows long, error double")
    if train.isEmpty():
        return result
    for tried in TRIED_FEATURES:
        forest = RandomForestClassifier(numTrees=FOREST_TREES, featureSubsetStrategy=tried, seed=SEED)
        votes = running_votes(stored_trees(spark, forest.fit(train)), "x")
        each = test.select("label", F.posexplode(votes).alias("i", "ones")).select("label", "ones", (F.col("i") + 1).alias("trees"))
        wrong = (2 * F.col("ones") > F.col("trees")).cast("double") != F.col("label")  # a draw counts as no diagnosis
        errors = each.where(F.col("trees") >= FIRST_TREES).groupBy("trees").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(wrong.cast("double")).alias("error"))
        result = result.unionAll(errors.select(F.lit(tried).alias("tried"), F.col("trees").cast("int"), "rows", "error"))
    return result


def backward_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Features in the order in which a linear model of the diagnosis can spare them.

    Each step drops the feature whose loss raises the mean squared error on test rows
    least, until one is left.  One pass adds up the products of all columns; every model
    and every error of every subset follows from those sums."""
    names = ["one", *FEATURES, "label"]
    data = labelled_screenings(spark, root).select("split", F.lit(1.0).alias("one"), "label", *(F.get("x", F.lit(i)).alias(f) for i, f in enumerate(FEATURES)))
    pairs = list(combinations_with_replacement(names, 2))
    sums = {r["split"]: r for r in data.groupBy("split").agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs)).collect()}
    schema = "step int, dropped string, features_left int, error double, error_rise double"
    if set(sums) != {"train", "test"}:
        return spark.createDataFrame([], schema)

    def products(split: str) -> np.ndarray:
        m = np.zeros((len(names), len(names)))
        for a, b in pairs:
            i, j = names.index(a), names.index(b)
            m[i, j] = m[j, i] = sums[split][f"{a}*{b}"]
        return m

    return spark.createDataFrame(elimination_order(products("train"), products("test"), FEATURES), schema)


def elimination_order(train: np.ndarray, test: np.ndarray, features: list[str]) -> list[tuple]:
    """Steps of backward elimination from the products of a constant, the features and
    the label."""
    def error(kept: list[int]) -> float:
        own = [0, *(i + 1 for i in kept)]
        scale = np.sqrt(np.diag(train)[own])
        scale[scale == 0] = 1
        inner = train[np.ix_(own, own)] / np.outer(scale, scale)
        weights = np.linalg.lstsq(inner, train[own, -1] / scale, rcond=None)[0] / scale
        return (test[-1, -1] - 2 * weights @ test[own, -1] + weights @ test[np.ix_(own, own)] @ weights) / test[0, 0]

    kept, steps = list(range(len(features))), []
    before = error(kept)
    while len(kept) > 1:
        after, gone = min((error([k for k in kept if k != i]), i) for i in kept)
        kept.remove(gone)
        steps.append((len(steps) + 1, features[gone], len(kept), float(after), float(after - before)))
        before = after
    return steps
