"""Jobs over parsed review sentences (``tagged_tokens``): candidate aspects,
dependency triples, labelled spans, tagger features and a token tagger.

Rows equal in (sentence_id, pos) are copies and count once.  A sentence is
its tokens ordered by ``pos``; sentences are small, so per-sentence windows
are cheap and spread across tasks by ``sentence_id``.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, FeatureHasher, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import holdout_flag
from quarry.operators import stats as ST
from quarry.operators.common import dedupe
from quarry.sources.tables import read_table

SEED = 42
# Words never taken as aspects.
ASPECT_STOP_WORDS = ["the", "a", "an", "it", "i", "my"]
IOB_TAGS = ["B-A", "I-A", "O"]


def tokens(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(read_table(spark, root, "tagged_tokens"), "sentence_id", "pos")


def frequent_aspects(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    """Lower-cased alphabetic nouns (not stop words) seen at least ``min_count`` times."""
    t = tokens(spark, root).where(F.col("pos_tag").startswith("NN")).withColumn("aspect", F.lower("token"))
    stop = F.array(*[F.lit(w) for w in ASPECT_STOP_WORDS])
    t = t.where(F.col("aspect").rlike(r"^\p{L}{2,}$") & ~F.array_contains(stop, F.col("aspect")))
    out = t.groupBy("aspect").agg(F.count(F.lit(1)).alias("count"), F.count_distinct("sentence_id").alias("sentences"))
    return out.where(F.col("count") >= min_count)


def dependency_triples(spark: SparkSession, root: str) -> DataFrame:
    """First subject, the root and the first object of each sentence."""
    t = tokens(spark, root)

    def first(cond):
        return F.min(F.when(cond, F.struct("pos", "token")))["token"]

    out = t.groupBy("sentence_id").agg(
        first(F.col("dep").contains("subj")).alias("subject"), first(F.col("dep") == "ROOT").alias("root"),
        first(F.col("dep").contains("obj") | (F.col("dep") == "acomp")).alias("object"))
    return out.where(F.col("subject").isNotNull() & F.col("root").isNotNull() & F.col("object").isNotNull())


def chunk_spans(spark: SparkSession, root: str) -> DataFrame:
    """ASPECT spans (B-A then I-A), proper-noun runs and determiner-noun pairs."""
    t = tokens(spark, root).withColumn("iob", F.when(F.col("tag").isin("B-A", "I-A"), F.col("tag")).otherwise("O"))
    w = Window.partitionBy("sentence_id").orderBy("pos")
    run = Window.partitionBy("sentence_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("a_grp", F.sum((F.col("iob") != "I-A").cast("int")).over(run))
    is_nnp = F.col("pos_tag") == "NNP"
    starts_run = is_nnp != F.coalesce(F.lag(is_nnp).over(w), F.lit(False))
    t = t.withColumn("p_grp", F.sum(F.when(starts_run, 1).otherwise(0)).over(run))
    t = t.persist()

    def spans(df: DataFrame, grp: str, label: str) -> DataFrame:
        g = df.groupBy("sentence_id", grp).agg(
            F.min("pos").alias("start"), F.max("pos").alias("end"),
            F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("toks"))
        return g.select("sentence_id", F.lit(label).alias("label"), F.col("start").cast("int"),
                        F.col("end").cast("int"), F.array_join(F.transform("toks", lambda x: x["token"]), " ").alias("text"))

    aspect_heads = t.where(F.col("iob") == "B-A").select("sentence_id", "a_grp")
    aspect = spans(t.join(aspect_heads, ["sentence_id", "a_grp"], "left_semi"), "a_grp", "ASPECT")
    propn = spans(t.where(is_nnp), "p_grp", "PROPN")
    nxt = t.withColumn("next_tag", F.lead("pos_tag").over(w)).withColumn("next_tok", F.lead("token").over(w)) \
        .withColumn("next_pos", F.lead("pos").over(w))
    det = nxt.where((F.col("pos_tag") == "DT") & (F.col("next_tag") == "NN") & (F.col("next_pos") == F.col("pos") + 1)) \
        .select("sentence_id", F.lit("DET_NOUN").alias("label"), F.col("pos").cast("int").alias("start"),
                F.col("next_pos").cast("int").alias("end"), F.concat_ws(" ", "token", "next_tok").alias("text"))
    return aspect.unionByName(propn).unionByName(det)


def token_features(spark: SparkSession, root: str) -> DataFrame:
    """Bias, word, POS with its neighbours (BOS/EOS at the edges), title flag, tag."""
    t = tokens(spark, root)
    w = Window.partitionBy("sentence_id").orderBy("pos")
    return t.select("sentence_id", "pos", F.lit(1.0).alias("bias"), F.lower("token").alias("word"), "pos_tag",
                    F.coalesce(F.lag("pos_tag").over(w), F.lit("BOS")).alias("prev_pos"),
                    F.coalesce(F.lead("pos_tag").over(w), F.lit("EOS")).alias("next_pos"),
                    F.col("token").rlike(r"^\p{Lu}").alias("is_title"), "tag")


def aspect_tagger(spark: SparkSession, root: str) -> DataFrame:
    """IOB aspect tagger as a token classifier (multinomial logistic regression
    over hashed word and POS-context features), trained on hashed train
    sentences; returns the token-level report on test sentences excluding O,
    one row per tag with precision, recall, F1 and support."""
    f = token_features(spark, root).withColumn("label_tag", F.when(F.col("tag").isin(*IOB_TAGS), F.col("tag"))
                                               .otherwise("O"))
    f = f.withColumn("is_test", holdout_flag(SEED, 5, 1, "sentence_id"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="label_tag", outputCol="label", stringOrderType="alphabetAsc"),
        FeatureHasher(inputCols=["word", "pos_tag", "prev_pos", "next_pos", "is_title"], outputCol="features",
                      numFeatures=1 << 16),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")])
    model = pipe.fit(f.where(~F.col("is_test")))
    labels = model.stages[0].labels
    pred = model.transform(f.where(F.col("is_test")))
    lab = F.array(*[F.lit(x) for x in labels])
    pred = pred.select(F.element_at(lab, F.col("label").cast("int") + 1).alias("actual"),
                       F.element_at(lab, F.col("prediction").cast("int") + 1).alias("predicted"))
    rep = ST.multiclass_report(pred, "actual", "predicted", labels)
    return rep.where((F.col("actual") == F.col("predicted")) & (F.col("actual") != "O")).select(
        F.col("actual").alias("tag"), "precision", "recall", "f1", "support")


FEATURE_NAMES = ["bias", "word", "pos_tag", "prev_pos", "next_pos", "is_title"]


def tagger_weights(spark: SparkSession, root: str, strongest: int = 20) -> DataFrame:
    """What an aspect tagger goes by: how often each tag follows each other one, and the
    ``strongest`` weights that a linear tagger gives to features of a token."""
    features = token_features(spark, root).persist()
    w = Window.partitionBy("sentence_id").orderBy("pos")
    steps = features.select(F.col("tag").alias("attribute"), F.lead("tag").over(w).alias("tag")).where("tag is not null")
    steps = steps.groupBy("attribute", "tag").agg(F.count(F.lit(1)).alias("count"))
    leaving = F.sum("count").over(Window.partitionBy("attribute"))  # one row per pair of tags
    steps = steps.select(F.lit("transition").alias("kind"), "attribute", "tag", "count", (F.col("count") / leaving).alias("weight"))

    named = features.select("tag", F.array(*(F.concat(F.lit(f"{n}="), F.col(n).cast("string")) for n in FEATURE_NAMES)).alias("names")).persist()
    tags = sorted(r.tag for r in named.select("tag").distinct().collect())  # a short list
    if len(tags) < 2:
        return steps
    counts = CountVectorizer(inputCol="names", outputCol="features", binary=True).fit(named)
    label = (F.array_position(F.array(*map(F.lit, tags)), F.col("tag")) - 1).cast("double")
    model = LogisticRegression(maxIter=50, regParam=0.01, family="multinomial").fit(counts.transform(named).withColumn("label", label))
    weights = model.coefficientMatrix.toArray()
    top = np.argsort(-weights, axis=None, kind="stable")[:strongest]
    rows = [(counts.vocabulary[i % weights.shape[1]], tags[i // weights.shape[1]], float(weights.flat[i])) for i in top.tolist()]
    best = spark.createDataFrame(rows, "attribute string, tag string, weight double")
    held = named.select("tag", F.explode("names").alias("attribute")).join(F.broadcast(best), ["attribute", "tag"]).groupBy("attribute", "tag").agg(
        F.count(F.lit(1)).alias("count"))
    learned = best.join(held, ["attribute", "tag"], "left").select(
        F.lit("feature").alias("kind"), "attribute", "tag", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "weight")
    return steps.unionByName(learned)


# Reference SQL (DuckDB) of the frequent candidate aspects over the raw table.
FREQUENT_ASPECTS_SQL = """
WITH n AS (SELECT lower(token) AS aspect, sentence_id FROM tagged_tokens WHERE pos_tag LIKE 'NN%'),
k AS (SELECT * FROM n WHERE regexp_full_match(aspect, '[a-z]+') AND length(aspect) >= 2
      AND aspect NOT IN ('the', 'a', 'an', 'it', 'i', 'my'))
SELECT aspect, count(*) AS count, count(DISTINCT sentence_id) AS sentences FROM k
GROUP BY aspect HAVING count(*) >= 2
"""

TOKEN_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tagged_tokens)
SELECT sentence_id, pos, 1.0 AS bias, lower(token) AS word, pos_tag,
       coalesce(lag(pos_tag) OVER (PARTITION BY sentence_id ORDER BY pos), 'BOS') AS prev_pos,
       coalesce(lead(pos_tag) OVER (PARTITION BY sentence_id ORDER BY pos), 'EOS') AS next_pos,
       regexp_matches(token, '^\\p{Lu}') AS is_title, tag
FROM t
"""

DEPENDENCY_TRIPLES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tagged_tokens),
s AS (SELECT sentence_id,
             arg_min(token, pos) FILTER (WHERE dep LIKE '%subj%') AS subject,
             arg_min(token, pos) FILTER (WHERE dep = 'ROOT') AS root,
             arg_min(token, pos) FILTER (WHERE dep LIKE '%obj%' OR dep = 'acomp') AS object
      FROM t GROUP BY sentence_id)
SELECT * FROM s WHERE subject IS NOT NULL AND root IS NOT NULL AND object IS NOT NULL
"""
