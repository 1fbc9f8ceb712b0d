"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The row's fold from 0 to ``folds - 1``: crc32 of the id as text.  Rows
    without an id are in no fold (null)."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def choose_labels(labels: DataFrame, label: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """(id, label) of at most ``limit`` labelled documents: those with the
    smallest hash of their id, so the sample does not depend on partitioning.

    Null labels and ids are left out; repeated labels of one document count
    once (the smallest)."""
    return (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("__id")).agg(F.min(label).alias("label"))
            .orderBy(F.xxhash64("__id", F.lit(11)), "__id").limit(limit))


def choose_of_each_label(labels: DataFrame, label: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """(id, label) of at most ``limit`` documents of every label: those with the
    smallest hash of their id.  Nulls and repeated labels as in ``choose_labels``.

    Labels with many documents are first thinned by hash to about twice the limit,
    so only few rows are put in order, however frequent a label is."""
    rows = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("__id")).agg(F.min(label).alias("label"))
            .withColumn("draw", F.shiftrightunsigned(F.xxhash64("__id", F.lit(11)), 11) / F.lit(2.0 ** 53)))
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    few = rows.join(F.broadcast(sizes), "label").where(F.col("draw") * F.col("n") <= 2 * limit + 50)
    order = Window.partitionBy("label").orderBy("draw", "__id")
    return few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit).select("__id", "label")


def with_texts(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of chosen labels; labels without a document add nothing.
    The chosen ids are sent to every task: their number is bounded."""
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).cast("string").alias("text"))
    return rows.join(F.broadcast(chosen), "__id").select("text", "label")
