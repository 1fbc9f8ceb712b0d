"""Implicit-feedback jobs over ``content_events``: cleaning, interaction
strength, popularity baselines with hold-out metrics, and confidence-weighted
factorisation.

Events: resent rows (same ``event_id``) count once; event types are
compared after trimming and upper-casing.  Each known type has a weight
(view 1, like 2, bookmark 3, follow 4, comment 5) and counts once per
(user, item).  Pairs go to the hold-out side when the first 8 hex digits of
``md5('42:' || user_id || ':' || item_id)`` are 0 modulo 5.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import holdout_flag
from quarry.operators import pairwise as PW
from quarry.operators.common import dedupe, global_row_number, join_single_rows
from quarry.operators.factors import top_dot_products
from quarry.session import scratch_path
from quarry.sources.tables import read_table

SEED = 42
# Interaction weight of each event type.
EVENT_WEIGHTS = {"VIEW": 1.0, "LIKE": 2.0, "BOOKMARK": 3.0, "FOLLOW": 4.0, "COMMENT CREATED": 5.0}


def strip_ws(c: Column) -> Column:
    """Trim white space of any kind (tabs, newlines, Unicode spaces) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def events(spark: SparkSession, root: str) -> DataFrame:
    ev = dedupe(read_table(spark, root, "content_events"), "event_id")
    return ev.withColumn("event_type", F.upper(strip_ws(F.col("event_type"))))


def _weight(col: Column) -> Column:
    m = F.create_map(*[x for k, v in EVENT_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col)


def content_events_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean events with canonical types and arrival lateness; unknown types
    are written to a quarantine table beside the clean one."""
    ev = events(spark, root).withColumn("__w", _weight(F.col("event_type")))
    lateness = (F.unix_micros(F.col("received_at").cast("timestamp")) -
                F.unix_micros(F.col("event_ts").cast("timestamp"))) / F.lit(1e6)
    clean = ev.where(F.col("__w").isNotNull()).select(
        "event_id", "user_id", "item_id", "event_type", "session_id", "event_ts", lateness.alias("lateness_s"))
    bad = ev.where(F.col("__w").isNull()).drop("__w").withColumn("reason", F.lit("unknown_event_type"))
    base = out or scratch_path(spark, "content_events")
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    clean.write.mode("overwrite").parquet(base + "/clean")
    return spark.read.parquet(base + "/clean")


def strengths(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root).withColumn("w", _weight(F.col("event_type"))).where(F.col("w").isNotNull())
    types = ev.select("user_id", "item_id", "event_type", "w").dropDuplicates(["user_id", "item_id", "event_type"])
    s = types.groupBy("user_id", "item_id").agg(F.sum("w").alias("strength"))
    other = ev.groupBy("user_id", "item_id").agg(F.count_distinct("event_id").alias("n_events"),
                                                 F.max("event_ts").alias("last_event_ts"))
    return s.join(other, ["user_id", "item_id"])


def implicit_strength(spark: SparkSession, root: str) -> DataFrame:
    """Strength per (user, item): the summed weights of its distinct event types."""
    return strengths(spark, root).select("user_id", "item_id", "strength", "n_events", "last_event_ts")


def _split(spark: SparkSession, root: str) -> DataFrame:
    return strengths(spark, root).withColumn("is_test", holdout_flag(SEED, 5, 1, "user_id", "item_id")).persist()


def _item_ranking(pairs: DataFrame) -> DataFrame:
    """Every item with any pair, ranked by train popularity (distinct train
    users) descending, then item id; ``g`` from 1."""
    items = pairs.select("item_id").distinct()
    pop = pairs.where(~F.col("is_test")).groupBy("item_id").agg(F.count_distinct("user_id").alias("pop"))
    items = items.join(pop, "item_id", "left").fillna(0, ["pop"])
    return global_row_number(items, [F.col("pop").desc(), F.col("item_id")], -F.col("pop"), name="g")


def percentile_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of each held-out item among the user's unseen items,
    ordered by popularity."""
    pairs = _split(spark, root)
    ranking = _item_ranking(pairs).persist()
    n_items = ranking.count()
    marked = pairs.join(ranking.select("item_id", "g"), "item_id").select("user_id", "item_id", "g", "is_test")
    # Train items of a user ahead of each of its test items: a running count
    # over the user's items in popularity order (bounded by the catalogue).
    w = Window.partitionBy("user_id").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    run = marked.withColumn("train_before", F.coalesce(F.sum((~F.col("is_test")).cast("long")).over(w), F.lit(0)))
    n_train = marked.groupBy("user_id").agg(F.sum((~F.col("is_test")).cast("long")).alias("n_train"))
    test = run.where(F.col("is_test")).join(n_train, "user_id")
    cand = F.lit(n_items) - F.col("n_train")
    rank = F.col("g") - F.col("train_before")
    return test.select("user_id", "item_id", rank.cast("long").alias("rank"), cand.cast("long").alias("candidates"),
                       (F.lit(100.0) * rank / cand).alias("pct_rank"))


def _popular_lists(pairs: DataFrame, n: int) -> tuple[DataFrame, DataFrame, int]:
    ranking = _item_ranking(pairs).persist()
    n_items = ranking.count()
    users = pairs.where(F.col("is_test")).select("user_id").distinct()
    train = pairs.where(~F.col("is_test")).select("user_id", "item_id")
    n_train = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    u = users.join(n_train, "user_id", "left").fillna(0, ["n_train"])
    # At most n_train items are excluded, so the first n + n_train positions suffice.
    slots = u.select("user_id", "n_train", F.explode(F.sequence(F.lit(1), F.least(F.lit(n) + F.col("n_train"),
                                                                                  F.lit(n_items)))).alias("g"))
    lists = slots.join(ranking.select("g", "item_id"), "g").join(train, ["user_id", "item_id"], "left_anti")
    lists = lists.withColumn("pos", F.row_number().over(Window.partitionBy("user_id").orderBy("g"))) \
        .where(F.col("pos") <= n)
    return lists.select("user_id", "item_id", "pos"), u, n_items


def recommendation_lift(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Hits of top-n popularity lists on held-out items against the expected
    hits of as many random unseen items."""
    pairs = _split(spark, root)
    lists, users, n_items = _popular_lists(pairs, n)
    test = pairs.where(F.col("is_test")).select("user_id", "item_id")
    hits = lists.join(test, ["user_id", "item_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    size = lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("list_size"))
    n_test = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_test"))
    per = users.join(n_test, "user_id").join(hits, "user_id", "left").join(size, "user_id", "left") \
        .fillna(0, ["hits", "list_size"]).withColumn("cand", F.lit(n_items) - F.col("n_train"))
    per = per.withColumn("random_hits", F.try_divide(F.lit(float(n)) * F.col("n_test"), F.col("cand")))
    out = per.agg(F.count(F.lit(1)).alias("users"), F.sum("hits").cast("long").alias("hits"),
                  F.sum("random_hits").alias("random_hits"), F.avg("list_size").alias("mean_list"),
                  F.avg("cand").alias("mean_candidates"))
    return out.select("users", "hits", "random_hits",
                      F.try_divide(F.col("hits").cast("double"), F.col("random_hits")).alias("lift"),
                      "mean_list", "mean_candidates")


def ranking_metrics(spark: SparkSession, root: str, k: int = 10, threshold: float = 2.0) -> DataFrame:
    """Precision, recall, MAP and NDCG at k of popularity lists against
    held-out items of strength >= threshold."""
    pairs = _split(spark, root)
    lists, _, _ = _popular_lists(pairs, k)
    rel = pairs.where(F.col("is_test") & (F.col("strength") >= threshold)).select("user_id", "item_id")
    n_rel = rel.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    hits = lists.join(rel, ["user_id", "item_id"])
    w = Window.partitionBy("user_id").orderBy("pos")
    hits = hits.withColumn("hit_no", F.row_number().over(w))
    per_hit = hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(F.col("hit_no") / F.col("pos")).alias("ap_sum"),
        F.sum(F.lit(1.0) / F.log2(F.col("pos") + 1)).alias("dcg"))
    ideal_terms = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_rel"))), F.lit(0.0),
                              lambda acc, r: acc + F.lit(1.0) / F.log2(r + 1))
    per = n_rel.join(per_hit, "user_id", "left").fillna(0, ["hits", "ap_sum", "dcg"])
    per = per.select("user_id", (F.col("hits") / F.lit(float(k))).alias("p"), (F.col("hits") / F.col("n_rel")).alias("r"),
                     (F.col("ap_sum") / F.least(F.lit(k), F.col("n_rel"))).alias("ap"),
                     (F.col("dcg") / ideal_terms).alias("ndcg"))
    return per.agg(F.count(F.lit(1)).alias("users"), F.avg("p").alias("precision_at_10"),
                   F.avg("r").alias("recall_at_10"), F.avg("ap").alias("map_at_10"),
                   F.avg("ndcg").alias("ndcg_at_10"))


def _dense(df: DataFrame, col: str, name: str) -> DataFrame:
    ids = df.select(col).distinct()
    return global_row_number(ids, [F.col(col)], F.col(col), name=name).withColumn(name, (F.col(name) - 1).cast("int"))


def implicit_factors(spark: SparkSession, root: str, rank: int = 20, reg: float = 0.1, iters: int = 15,
                     alpha: float = 15.0):
    """Confidence-weighted ALS (confidence 1 + alpha * strength) on all pairs."""
    s = strengths(spark, root).persist()
    users, items = _dense(s, "user_id", "u"), _dense(s, "item_id", "i")
    data = s.join(users, "user_id").join(items, "item_id").select("u", "i", "strength")
    model = ALS(rank=rank, maxIter=iters, regParam=reg, alpha=alpha, implicitPrefs=True, userCol="u", itemCol="i",
                ratingCol="strength", seed=SEED, checkpointInterval=5).fit(data)
    uf = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("uf")).join(users, "u")
    itf = model.itemFactors.select(F.col("id").alias("i"), F.col("features").alias("if")).join(items, "i")
    return s, uf, itf


def implicit_als_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` unseen items per user by factor dot product."""
    s, uf, itf = implicit_factors(spark, root)
    return top_dot_products(uf.select("user_id", "uf", F.lit(0.0).alias("bu")),
                            itf.select("item_id", "if", F.lit(0.0).alias("bi")),
                            s.select("user_id", "item_id"), 0.0, n)


def similar_items_by_factors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Cosine neighbours of every item's factor vector, the item itself included."""
    _, _, itf = implicit_factors(spark, root)
    v = itf.select("item_id", F.col("if").cast("array<double>").alias("vec"))
    nn = PW.knn(v, v, "item_id", "item_id", "vec", n, metric="cosine")
    return nn.select("item_id", "rank", F.col("neighbour").alias("similar_item_id"), F.col("score").alias("cosine"))


# Reference SQL (DuckDB) of interaction strength over the raw table.
IMPLICIT_STRENGTH_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, upper(trim(event_type)) AS t, event_ts FROM content_events),
k AS (SELECT *, CASE t WHEN 'VIEW' THEN 1.0 WHEN 'LIKE' THEN 2.0 WHEN 'BOOKMARK' THEN 3.0
                       WHEN 'FOLLOW' THEN 4.0 WHEN 'COMMENT CREATED' THEN 5.0 END AS w FROM e),
types AS (SELECT DISTINCT user_id, item_id, t, w FROM k WHERE w IS NOT NULL),
s AS (SELECT user_id, item_id, sum(w) AS strength FROM types GROUP BY user_id, item_id),
n AS (SELECT user_id, item_id, count(DISTINCT event_id) AS n_events, max(event_ts) AS last_event_ts
      FROM k WHERE w IS NOT NULL GROUP BY user_id, item_id)
SELECT user_id, item_id, strength, n_events, last_event_ts FROM s JOIN n USING (user_id, item_id)
"""

CONTENT_EVENTS_INGEST_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, upper(trim(event_type)) AS event_type, session_id, event_ts,
                           received_at FROM content_events)
SELECT event_id, user_id, item_id, event_type, session_id, event_ts,
       (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS lateness_s
FROM e WHERE event_type IN ('VIEW', 'LIKE', 'BOOKMARK', 'FOLLOW', 'COMMENT CREATED')
"""
