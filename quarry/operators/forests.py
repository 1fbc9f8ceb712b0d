"""Reads the single trees of fitted forests and counts their votes."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path


class Trees:
    """The trees of a forest as arrays over (tree, node); a leaf is its own child."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, right: np.ndarray, vote: np.ndarray):
        self.feature, self.threshold, self.left, self.right, self.vote = feature, threshold, left, right, vote

    def votes(self, x: np.ndarray) -> np.ndarray:
        """The class that each tree votes for, per row of ``x``."""
        trees, node = np.arange(len(self.left)), np.zeros((len(x), len(self.left)), dtype=np.int64)
        while True:
            value = np.take_along_axis(x, self.feature[trees, node], axis=1)
            ahead = np.where(value <= self.threshold[trees, node], self.left[trees, node], self.right[trees, node])
            if (ahead == node).all():
                return self.vote[trees, node]
            node = ahead


def stored_trees(spark: SparkSession, model: RandomForestClassificationModel) -> Trees:
    """The trees of ``model``, in order.  Their size is bounded by number and depth."""
    folder = scratch_path(spark, "forest")
    model.write().save(folder)
    rows = spark.read.parquet(os.path.join(folder, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()
    shape = (int(rows["treeID"].max()) + 1, int(rows["id"].max()) + 1)
    at = rows["treeID"].to_numpy(), rows["id"].to_numpy()
    leaf = rows["leftChild"].to_numpy() < 0

    def table(column: str, kind, at_leaf) -> np.ndarray:
        out = np.zeros(shape, dtype=kind)
        out[at] = np.where(leaf, at_leaf, rows[column].to_numpy())
        return out

    return Trees(table("feature", np.int64, 0), table("threshold", np.float64, 0.0), table("leftChild", np.int64, at[1]),
                 table("rightChild", np.int64, at[1]), table("prediction", np.int64, rows["prediction"].to_numpy()))


def running_votes(trees: Trees, features: str) -> Column:
    """For an array column of features: how many of the first 1, 2, 3 ... trees vote for
    class 1.  Each tree looks at a row once, and forests of all sizes are read from it."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def votes(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        found = np.cumsum(trees.votes(x), axis=1).astype(np.int32) if len(x) else np.zeros((0, 1), np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    return votes(F.col(features))
