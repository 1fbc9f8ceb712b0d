"""Named jobs over the corpus tables: each reads its tables under ``root``,
applies one operator with production parameters, and returns its result with
one row per document (or per query, for the searches)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (conversation_repair, decontaminate, fuzzy_passages, hamming_search, hash_tree, language, mixing, page_template,
                        periodic_runs, quality, simhash, token_store, toxicity)
from quarry.llm.samples import fold
from quarry.session import scratch_path, ship_package
from quarry.sources.tables import read_table


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles
    are connected over steps of at most three bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(folds: int, kept_back: int):
    """True for documents whose labels no model may see."""
    return F.coalesce(fold("doc_id", folds) == kept_back, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality(docs, read_table(spark, root, "labels").where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality.quality_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in ten-word windows of benchmark items."""
    found = decontaminate.find_contamination(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"), n=10)
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select("doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def tree_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 16 shards, and its shard with one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = hash_tree.even_tree(16)
    rows = hash_tree.assign_shards(docs, tree)
    rows = hash_tree.assign_shards(rows, hash_tree.with_new_region(tree), name="grown_shard")
    return hash_tree.number_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources takes from every document, sources
    weighted 1, 2, 3 and so on in turn."""
    mixed = mixing.mix_to_weights(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_from_documents(docs, read_table(spark, root, "labels").where(~held_out(3, 1)))
    score = toxicity.toxicity_column(spark.sparkContext.broadcast(model))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token ids in grammar-compressed blocks, reads the
    store back and returns the place and checksum of every document's ids.
    The tokenizer's file is found in the folder that TOKENIZER_DIR names."""
    store = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(read_table(spark, root, "documents"), store, tokenizer)
    read = token_store.read_documents(spark, store)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled
    documents."""
    docs = read_table(spark, root, "documents")
    net = language.fit_language(docs.where(~held_out(4, 2)))
    found = language.language_column(net)
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return fuzzy_passages.shared_passages(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors whose sign codes differ in the fewest bits, for every
    vector whose id is divisible by 20."""
    codes = read_table(spark, root, "embeddings").select("vec_id", hamming_search.sign_code(F.col("embedding")).alias("code"))
    found = hamming_search.nearest_codes(codes, codes.where("vec_id % 20 = 0"), k=10, id_col="vec_id")
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbour_id"), "distance")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    found = page_template.extract_articles(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations``, which
    may hold ids that have no turns left in ``turns``."""
    found = conversation_repair.report_repairs(conversation_repair.repair_conversations(turns))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one that repeats most
    often, and checksums of all runs and of the text without the repetitions."""
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    # runs are in order of start and period, so an earlier one wins a tie
    most = F.expr("aggregate(runs, get(runs, 0), (best, r) -> "
                  "if(r.length * best.period > best.length * r.period, r, best))")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
