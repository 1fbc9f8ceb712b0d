"""Text quality: an additive model over surface features of a text.

``fit_quality`` learns from a bounded sample of labelled documents; the model
is a few small lookup tables.  ``quality_column`` scores whole texts in place,
without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.additive_model import AdditiveModel, fit_additive
from quarry.llm.samples import choose_labels, with_texts
from quarry.llm.text_features import NAMES, surface_features
from quarry.session import ship_package

SAMPLE_ROWS = 20_000  # most labelled documents that the model is fitted on
KEEP_SCORE = 0.3      # documents below it are rejected


def _features_column() -> Column:
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([surface_features(t.as_py()) for t in texts], type=pa.list_(pa.float64()))

    return features("text")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn what separates documents labelled 1 from those labelled 0.

    At most ``limit`` labelled documents are read, as feature rows; null
    labels are left out.  Without labelled rows the model scores all alike."""
    ship_package(docs.sparkSession)
    rows = with_texts(docs, choose_labels(labels, label, limit)).select(_features_column().alias("x"), "label").collect()
    rows.sort(key=lambda r: (r.x, r.label))  # the same tables whatever the order of arrival
    x = np.array([r.x for r in rows], dtype=float).reshape(len(rows), len(NAMES))
    return fit_additive(x, np.array([r.label for r in rows], dtype=float))


def quality_column(model: AdditiveModel, text_col: str = "text") -> Column:
    """Score from 0 to 1 of the text column, higher for better texts.  Null
    and empty texts get the score of a text whose features are all zero."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([surface_features(t.as_py()) for t in texts], dtype=float).reshape(len(texts), len(NAMES))
        return pa.array(model.probability(x), type=pa.float64())

    return score(F.col(text_col).cast("string"))


def keep_good(docs: DataFrame, model: AdditiveModel, at_least: float = KEEP_SCORE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``at_least`` that much."""
    ship_package(docs.sparkSession)
    return docs.where(quality_column(model, text_col) >= at_least)
