"""Jobs over what language tools deliver: names and relations found in sentences,
a taxonomy of concepts, word senses and word forms.

All of it stands in one table, ``language_records``, told apart by ``kind``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.common import dedupe, global_row_number
from quarry.plans.reviews import corpus
from quarry.session import ensure_checkpoint_dir, scratch_path
from quarry.sources.tables import read_table

NODE_LABELS = ["PERSON", "GPE", "ORG"]
LEAST_CONFIDENCE = 0.8
PART_ROOT = "product_part"


def records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The records of one kind, each once."""
    return dedupe(read_table(spark, root, "language_records").where(F.col("kind") == kind), "record_id")


def graph_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the knowledge graph.

    A node is a name with the label of its first mention.  An edge needs a
    confident relation between two names mentioned in the same sentence."""
    mentions = records(spark, root, "mention").where(F.col("label").isin(NODE_LABELS))
    first = F.min(F.struct("group_id", "pos", "record_id", "label"))
    nodes = mentions.groupBy("name").agg(first.alias("first")).select("name", F.col("first.label").alias("label"))
    named = mentions.select("group_id", "name").distinct()
    relations = records(spark, root, "relation").where((F.col("confidence") > LEAST_CONFIDENCE) & (F.col("name") != F.col("target")))
    found = relations.join(named, ["group_id", "name"], "left_semi").join(
        named.withColumnRenamed("name", "target"), ["group_id", "target"], "left_semi")
    edges = found.groupBy(F.col("name").alias("source"), F.replace("label", F.lit(" "), F.lit("_")).alias("relation"), "target").agg(
        F.max("confidence").alias("confidence"))
    edges = edges.join(nodes.select(F.col("name").alias("source"), F.col("label").alias("source_label")), "source").join(
        nodes.select(F.col("name").alias("target"), F.col("label").alias("target_label")), "target")
    return nodes, edges.select("source", "relation", "target", "source_label", "target_label", "confidence")


def build_knowledge_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the node table and the edge table and return the edges.  A rerun
    into the same folder replaces both."""
    base = out or scratch_path(spark, "knowledge_graph")
    nodes, edges = graph_tables(spark, root)
    nodes.write.mode("overwrite").parquet(os.path.join(base, "nodes"))
    edges.write.mode("overwrite").parquet(os.path.join(base, "edges"))
    return spark.read.parquet(os.path.join(base, "edges"))


def correction_log(spark: SparkSession, root: str) -> DataFrame:
    """Edits of the graph in order: doubtful relations stand in for those made by hand.
    Each has a number, an action, a name, a relation and a target."""
    doubtful = records(spark, root, "relation").where(F.coalesce(F.col("confidence") <= LEAST_CONFIDENCE, F.lit(True)))
    kind = F.col("record_id") % 4
    action = (F.when(F.col("record_id") % 20 == 0, "delete node").when(kind == 1, "delete relation").when(kind == 2, "delete pair")
              .otherwise("add"))
    return doubtful.select(F.col("record_id").alias("edit"), action.alias("action"), "name",
                           F.replace("label", F.lit(" "), F.lit("_")).alias("relation"), "target")


def apply_edits(nodes: DataFrame, edges: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph after all edits of ``log``, in order of their numbers.

    Nothing is replayed.  A deleted node never returns, so no edge at one survives.
    Between the remaining nodes, an edge exists in the end if it was last added, or was
    there from the start, after the last edit that deletes it.  ``edges`` keep the value of
    ``added``; those that the log adds have it true."""
    gone = log.where("action = 'delete node'").select("name").distinct()
    kept = nodes.join(gone, "name", "left_anti")
    adds = log.where("action = 'add' and name <> target").groupBy(F.col("name").alias("source"), "relation", "target").agg(F.max("edit").alias("last"))
    both = edges.select("source", "relation", "target", "added", F.lit(None).cast("long").alias("last")).unionByName(
        adds.select("source", "relation", "target", F.lit(True).alias("added"), "last"))
    every = both.groupBy("source", "relation", "target").agg(F.min("added").alias("added"), F.max("last").alias("last"))
    leaving = log.where("action = 'delete relation'").groupBy(F.col("name").alias("source"), "relation").agg(F.max("edit").alias("left"))
    between = log.where("action = 'delete pair'").groupBy(F.col("name").alias("source"), "target").agg(F.max("edit").alias("parted"))
    deleted = F.greatest("left", "parted")  # ignores missing values
    final = every.join(leaving, ["source", "relation"], "left").join(between, ["source", "target"], "left").where(
        deleted.isNull() | F.coalesce(F.col("last") > deleted, F.lit(False)))
    names = kept.select("name").distinct()
    for end in ("source", "target"):
        final = final.join(names.withColumnRenamed("name", end), end, "left_semi")
    return kept, final.select("source", "relation", "target", "added")


def edit_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the corrected graph's node and edge tables as a new version and return its
    edges."""
    base = out or scratch_path(spark, "knowledge_graph_edited")
    nodes, edges = graph_tables(spark, root)
    nodes, edges = apply_edits(nodes, edges.withColumn("added", F.lit(False)), correction_log(spark, root))
    nodes.write.mode("overwrite").parquet(os.path.join(base, "nodes"))
    edges.write.mode("overwrite").parquet(os.path.join(base, "edges"))
    return spark.read.parquet(os.path.join(base, "edges"))


def infer_relations(spark: SparkSession, root: str) -> DataFrame:
    """The graph with relatives and home places that follow from two steps.

    No rule reads an edge that an earlier rule adds, so all start from the same
    edges: through the father to his children, his spouse and his father, and
    from a home to the place where it stands."""
    edges = build_knowledge_graph(spark, root)

    def two_steps(one: str, two: str, labels: tuple[str, str, str]) -> DataFrame:
        a, b, c = labels
        first = edges.where((F.col("relation") == one) & (F.col("source_label") == a) & (F.col("target_label") == b))
        second = edges.where((F.col("relation") == two) & (F.col("source_label") == b) & (F.col("target_label") == c))
        return first.select(F.col("source").alias("a"), F.col("target").alias("b")).join(
            second.select(F.col("source").alias("b"), F.col("target").alias("c")), "b").select("a", "c")

    def added(pairs: DataFrame, there: str, back: str | None = None) -> DataFrame:
        out = pairs.select(F.col("a").alias("source"), F.lit(there).alias("relation"), F.col("c").alias("target"))
        return out.unionByName(pairs.select(F.col("c").alias("source"), F.lit(back).alias("relation"), F.col("a").alias("target"))) if back else out

    people = ("PERSON", "PERSON", "PERSON")
    inferred = (added(two_steps("father", "child", people).where("a != c"), "sibling", "sibling")
                .unionByName(added(two_steps("father", "spouse", people), "mother", "child"))
                .unionByName(added(two_steps("father", "father", people), "grandfather", "grandchild"))
                .unionByName(added(two_steps("lives_in", "is_located_in", ("PERSON", "ORG", "GPE")), "belongs_to")))
    every = edges.select("source", "relation", "target", F.lit(False).alias("inferred")).unionByName(
        inferred.withColumn("inferred", F.lit(True)))
    return every.groupBy("source", "relation", "target").agg(F.min("inferred").alias("inferred"))


def find_friends(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of people who talk to each other and share a home."""
    edges = build_knowledge_graph(spark, root)
    talked = edges.where((F.col("relation") == "talked") & (F.col("source_label") == "PERSON") & (F.col("target_label") == "PERSON"))
    there = talked.where("source < target").select(F.col("source").alias("person_a"), F.col("target").alias("person_b"))
    back = talked.where("source > target").select(F.col("target").alias("person_a"), F.col("source").alias("person_b"))
    homes = edges.where((F.col("relation") == "lives_in") & (F.col("target_label") == "ORG"))
    home_of = lambda person: homes.select(F.col("source").alias(person), F.col("target").alias("home"))
    shared = there.join(back, ["person_a", "person_b"]).join(home_of("person_a"), "person_a").join(
        home_of("person_b"), ["person_b", "home"])
    return shared.groupBy("person_a", "person_b").agg(F.array_sort(F.collect_set("home")).alias("homes")).select(
        "person_a", "person_b", F.size("homes").alias("shared"), "homes")


def _below(steps: DataFrame, start: DataFrame) -> DataFrame:
    """(ancestor_id, descendant_id, depth) of everything below the pairs in
    ``start``, which are one step apart.  Each round goes one step down and keeps
    only pairs not met before, so cycles end."""
    ensure_checkpoint_dir(steps.sparkSession)
    met = start.select("ancestor_id", "descendant_id", F.lit(1).alias("depth")).checkpoint()
    edge, depth = met, 1
    while not edge.isEmpty():
        depth += 1
        down = edge.select("ancestor_id", F.col("descendant_id").alias("parent")).join(steps, "parent").select(
            "ancestor_id", F.col("child").alias("descendant_id")).distinct()
        edge = down.join(met, ["ancestor_id", "descendant_id"], "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        met = met.unionByName(edge).checkpoint()
    return met


def _steps(spark: SparkSession, root: str) -> DataFrame:
    return records(spark, root, "step").select(F.col("group_id").alias("parent"), F.col("child_id").alias("child")).distinct()


def taxonomy_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every concept with everything below it: fewest steps and words."""
    steps = _steps(spark, root)
    below = _below(steps, steps.select(F.col("parent").alias("ancestor_id"), F.col("child").alias("descendant_id")))
    words = records(spark, root, "lemma").groupBy(F.col("group_id").alias("descendant_id")).agg(
        F.array_sort(F.collect_set("name")).alias("lemmas"))
    return below.join(words, "descendant_id", "left").select(
        "ancestor_id", "descendant_id", "depth", F.coalesce("lemmas", F.array().cast("array<string>")).alias("lemmas"))


def concept_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Product parts by the number of parsed sentences that mention them.  The
    parts are the single words below the taxonomy's concept of that name."""
    lemmas = records(spark, root, "lemma").select(F.col("group_id").alias("descendant_id"), F.lower("name").alias("word")).distinct()
    tops = lemmas.where(F.col("word") == PART_ROOT).select(F.col("descendant_id").alias("parent")).distinct()
    steps = _steps(spark, root)
    start = steps.join(tops, "parent", "left_semi").select(F.lit(0).cast("long").alias("ancestor_id"), F.col("child").alias("descendant_id")).distinct()
    words = lemmas.join(_below(steps, start), "descendant_id", "left_semi").where(~F.col("word").contains("_")).select("word").distinct()
    nouns = read_table(spark, root, "tagged_tokens").where(F.col("pos_tag").startswith("NN")).select(F.lower("token").alias("word"), "sentence_id")
    counted = nouns.distinct().join(words, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("sentences"))
    ranked = global_row_number(counted, [F.col("sentences").desc(), F.col("word")], -F.col("sentences"), name="rank")
    return ranked.select("word", "sentences", F.col("rank").cast("int"))


def sense_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Polarity of each review from the mean scores of its words' senses, one
    neutral sense added to each word."""
    share = lambda score: F.sum(score) / (F.count(F.lit(1)) + 1)
    senses = records(spark, root, "sense").groupBy(F.lower("name").alias("token")).agg(
        share("pos_score").alias("word_pos"), share("neg_score").alias("word_neg"))
    docs = corpus(spark, root).select("review_id", "tokens")
    scored = docs.select("review_id", F.explode("tokens").alias("token")).join(senses, "token").groupBy("review_id").agg(
        F.sum("word_pos").alias("positive"), F.sum("word_neg").alias("negative"))
    out = docs.select("review_id").join(scored, "review_id", "left").na.fill(0.0, ["positive", "negative"])
    return out.withColumn("polarity", F.when(F.col("positive") - F.col("negative") > 1e-9, "positive").otherwise("negative"))


def canonical_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lemma and stem of every content word of the parsed sentences; words that
    are not listed with their tag stand for themselves."""
    tokens = dedupe(read_table(spark, root, "tagged_tokens"), "sentence_id", "pos").where(F.substring("pos_tag", 1, 1).isin("N", "V", "J", "R"))
    forms = records(spark, root, "form").groupBy(F.col("name").alias("word"), F.col("label").alias("pos_tag")).agg(
        F.min(F.struct("record_id", "target", "stem")).alias("form"))
    return tokens.withColumn("word", F.lower("token")).join(forms, ["word", "pos_tag"], "left").select(
        "sentence_id", "pos", "word", F.coalesce("form.target", "word").alias("lemma"), F.coalesce("form.stem", "word").alias("stem"))


def pool_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """One vector per image and way of pooling its local descriptors: mean, sum,
    and all of them one after the other.  An image has a few dozen at most."""
    points = dedupe(read_table(spark, root, "visual_records").where(F.col("kind") == "point"), "media_id", "pos").where("descriptor is not null")
    own = points.groupBy(F.col("media_id").alias("image_id")).agg(
        F.array_sort(F.collect_list(F.struct("pos", F.col("descriptor").cast("array<double>").alias("values")))).alias("points"))
    rows = F.transform("points", lambda p: p["values"])
    total = F.aggregate(F.slice("rows", 2, F.size("rows")), F.col("rows")[0], lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    summed = own.select("image_id", rows.alias("rows")).withColumn("total", total)
    modes = F.create_map(F.lit("mean"), F.transform("total", lambda x: x / F.size("rows")), F.lit("sum"), F.col("total"),
                         F.lit("concat"), F.flatten("rows"))
    return summed.select("image_id", F.explode(modes).alias("mode", "vector"))
