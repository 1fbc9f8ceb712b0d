"""Prepare the documents for training, stage by stage.

Each stage takes the documents that the stage before it kept, and what it decides
takes effect: rejected documents are gone, the mix repeats and leaves out
documents, and the last stage places each one in a shard.  Between stages the
documents are written to the shared folder and read again, so a lost executor
costs one stage's part at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontaminate, hash_tree, mixing, quality, simhash
from quarry.llm.jobs import held_out
from quarry.session import scratch_path, ship_package
from quarry.sources.tables import read_table

SHARDS = 16


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a quality model, learned from the labels, does not reject."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out(5, 0)))
    return quality.keep_good(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"), n=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; some occur more than
    once."""
    return mixing.take_mix(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return hash_tree.assign_shards(docs, hash_tree.even_tree(SHARDS))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents under ``sf_dir`` to documents with shards."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
