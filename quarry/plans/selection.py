"""Feature selection on the screenings: dropping correlated features,
recursive elimination by linear-model weights, and tree-ensemble feature
importances.

Rows and preparation as in ``quarry.plans.models`` (train-median imputation,
train-moment standardisation); only train rows are used for selection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import linalg as LA
from quarry.plans.models import TRAIN, preparation, screening_rows
from quarry.plans.screening import FEATURES, SEED



def standardized_train(spark: SparkSession, root: str, cols: list[str] = FEATURES) -> DataFrame:
    """Train rows with each feature imputed and standardised as its own column."""
    rows = screening_rows(spark, root).where(F.col("split") == TRAIN)
    z = Pipeline(stages=preparation(cols)).fit(rows).transform(rows)
    return z.select("screening_id", "label",
                    *[F.element_at(vector_to_array("features"), i + 1).alias(c) for i, c in enumerate(cols)])


def drop_correlated(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Walk the features in order and drop one whose absolute Pearson
    correlation with an earlier kept feature exceeds ``threshold``.  One row
    per feature: kept or dropped, and the kept feature it duplicates.

    The correlation matrix is one distributed aggregate of moment sums; the
    walk runs over the d x d matrix.
    """
    _, _, scatter = LA.scatter_matrix(standardized_train(spark, root), FEATURES)[None]
    m = LA.correlation_from_scatter(scatter)
    idx = {c: i for i, c in enumerate(FEATURES)}
    kept: list[str] = []
    rows = []
    for c in FEATURES:
        hit = next((k for k in kept if abs(m[idx[k], idx[c]]) > threshold), None)
        if hit is None:
            kept.append(c)
        rows.append((c, hit is None, hit, float(m[idx[hit], idx[c]]) if hit else None))
    return spark.createDataFrame(rows, "feature string, kept boolean, correlated_with string, correlation double")


def recursive_eliminate(spark: SparkSession, root: str, keep: int = 1) -> DataFrame:
    """Recursive feature elimination: fit an L2 logistic regression on the
    remaining standardised features, drop the one with the smallest absolute
    weight, repeat.  The rank is 1 for the last survivor and grows with
    earlier elimination.

    A linear model's weights are what the elimination needs; logistic
    regression converges in a few L-BFGS passes where the hinge-loss SVM's
    OWL-QN line searches take many more jobs for the same ordering.
    """
    data = standardized_train(spark, root).persist()
    remaining = list(FEATURES)
    out = []
    step = 0
    while len(remaining) > keep:
        model = Pipeline(stages=[VectorAssembler(inputCols=remaining, outputCol="features"),
                                 LogisticRegression(maxIter=100, regParam=0.01)]).fit(data)
        weights = model.stages[-1].coefficients.toArray()
        weakest = min(range(len(remaining)), key=lambda i: (abs(weights[i]), remaining[i]))
        name = remaining.pop(weakest)
        out.append((name, step, float(weights[weakest])))
        step += 1
    for name in remaining:
        out.append((name, step, None))
    n = len(FEATURES)
    return spark.createDataFrame([(f, n - s if w is not None else 1, s, w) for f, s, w in out],
                                 "feature string, rank int, eliminated_at int, weight_when_dropped double")


def feature_importance(spark: SparkSession, root: str, trees: int = 100) -> DataFrame:
    """Impurity-based importances of a random forest on the train rows,
    highest first."""
    data = standardized_train(spark, root)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             RandomForestClassifier(numTrees=trees, maxDepth=6, seed=SEED)]).fit(data)
    imp = model.stages[-1].featureImportances.toArray()
    ranked = sorted(zip(FEATURES, imp), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")
