"""Review text jobs: cleaning, tokens and sentences, vocabulary and term
matrices, TF-IDF, chi-square ranking, n-grams and collocations, lexicon and
learned sentiment, aspects, sequence encoding and training pairs.

Corpus: resent reviews (same ``review_id``) count once; null or blank bodies
are dropped.  Tokens are the maximal runs of Unicode letters, digits and
apostrophes of the lower-cased body, in order.  Everything is long-form
(one row per token, term or pair) so work spreads by review and by term.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as TX
from quarry.functions.hashing import holdout_flag
from quarry.operators import stats as ST
from quarry.operators.common import bounded_broadcast, dedupe, global_row_number, top_n_per_group
from quarry.session import scratch_path
from quarry.sources.tables import read_table

SEED = 42
# Stop words flagged in the token table.
TOKEN_STOP_WORDS = ["the", "a", "an", "and", "or", "but", "is", "was", "it", "i", "my", "to", "of", "for", "in",
                    "on", "at", "be", "this", "that", "with", "after", "about"]
# Aspect keywords looked for in review sentences.
ASPECT_KEYWORDS = ["battery", "screen", "service", "staff", "delivery", "price", "quality"]
POLARITY_LABELS = ["positive", "negative", "neutral"]


def raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(read_table(spark, root, "reviews"), "review_id")


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with a usable body and their token arrays."""
    r = raw_reviews(spark, root).where(~TX.is_blank("body"))
    return r.withColumn("tokens", TX.tokens("body"))


def token_rows(docs: DataFrame, keys=("review_id",)) -> DataFrame:
    return docs.select(*keys, F.posexplode("tokens").alias("pos", "token"))


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return token_rows(corpus(spark, root)).groupBy(F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("freq"))


def reviews_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean corpus: personal data masked, empty and copied bodies dropped.  It is
    written to ``out`` (a fresh folder by default) and read back."""
    r = raw_reviews(spark, root).where(~TX.is_blank("body")).withColumn("text", TX.mask_personal_data("body"))
    r = r.where(F.length("text") > 0)
    first = r.groupBy("text").agg(F.min("review_id").alias("review_id"))
    clean = r.join(first, ["text", "review_id"], "left_semi").select(
        "review_id", "item_id", "user_id", "stars", "lang", "text", F.length("text").cast("long").alias("n_chars"), "posted_at")
    path = out or scratch_path(spark, "reviews")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights n / (classes x count) of the star labels."""
    r = raw_reviews(spark, root).where(F.col("stars").isNotNull())
    counts = r.groupBy("stars").agg(F.count(F.lit(1)).alias("count")).persist()
    tot = counts.agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("k")).first()
    return counts.select("stars", "count", (F.lit(float(tot["n"])) / (F.lit(tot["k"]) * F.col("count"))).alias("weight"))


def normalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Lower case, no accents, URLs and e-mails removed, punctuation spaced."""
    return corpus(spark, root).select("review_id", TX.normalize("body").alias("text"))


def expand_contractions(spark: SparkSession, root: str) -> DataFrame:
    """English contractions rewritten to full forms, with a rewrite count."""
    e = corpus(spark, root).select("review_id", TX.expand_contractions("body").alias("e"))
    return e.select("review_id", "e.text", F.col("e.n_rewrites").cast("int").alias("n_rewrites"))


def mark_negation(spark: SparkSession, root: str) -> DataFrame:
    """NEG_ marks on words between a negation cue and the next clause mark."""
    m = corpus(spark, root).select("review_id", TX.mark_negation("body").alias("m"))
    return m.select("review_id", "m.text", F.col("m.n_marked").cast("int").alias("n_marked"))


def review_sentences(spark: SparkSession, root: str) -> DataFrame:
    """One row per sentence with at least one token."""
    s = corpus(spark, root).select("review_id", F.posexplode(TX.sentences("body")).alias("sent_id", "sentence"))
    s = s.withColumn("n_tokens", F.size(TX.tokens("sentence")))
    return s.where(F.col("n_tokens") >= 1).select("review_id", F.col("sent_id").cast("int"), "sentence",
                                                  F.col("n_tokens").cast("int"))


def sentence_tokens(spark: SparkSession, root: str) -> DataFrame:
    return review_sentences(spark, root).withColumn("tokens", TX.tokens("sentence"))


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token table with position, kind flags and a keep flag for content words."""
    t = token_rows(corpus(spark, root))
    is_alpha = F.col("token").rlike(r"^\p{L}+$")
    stop = F.array(*[F.lit(w) for w in TOKEN_STOP_WORDS])
    return t.select("review_id", F.col("pos").cast("int"), "token", is_alpha.alias("is_alpha"),
                    F.col("token").rlike(r"^\p{N}+$").alias("is_number"),
                    (is_alpha & (F.length("token") >= 3) & ~F.array_contains(stop, F.col("token"))).alias("keep"))


def trim_by_frequency(spark: SparkSession, root: str, top: int = 10, rare: int = 10) -> DataFrame:
    """Tokens without the corpus's most frequent and rarest terms, order kept."""
    freq = term_frequencies(spark, root).persist()
    hi = [r[0] for r in freq.orderBy(F.col("freq").desc(), "term").limit(top).collect()]
    lo = [r[0] for r in freq.orderBy(F.col("freq").asc(), "term").limit(rare).collect()]
    drop = F.array(*[F.lit(w) for w in hi + lo]) if hi + lo else F.array().cast("array<string>")
    return corpus(spark, root).select("review_id", F.filter("tokens", lambda t: ~F.array_contains(drop, t)).alias("tokens"))


def corpus_profile(spark: SparkSession, root: str) -> DataFrame:
    """Token counts, vocabulary size and document-length spread per language."""
    docs = corpus(spark, root).select("review_id", "lang", F.size("tokens").alias("len"), "tokens").persist()
    lang_key = F.coalesce(F.col("lang"), F.lit("\u0000"))
    base = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"), F.sum("len").alias("tokens"),
                                    F.min("len").alias("min_len"), F.max("len").alias("max_len"))
    distinct = docs.select("lang", F.explode("tokens").alias("t")).groupBy("lang").agg(
        F.count_distinct("t").alias("distinct_tokens"))
    med = ST.exact_quantiles(docs.withColumn("lk", lang_key), "lk", "len", [0.5], method="lower")
    out = base.withColumn("lk", lang_key).join(med, "lk", "left") \
        .join(distinct.withColumn("lk", lang_key).drop("lang"), "lk", "left").fillna(0, ["distinct_tokens"])
    return out.select("lang", "docs", F.col("tokens").cast("long"), F.col("distinct_tokens").cast("long"),
                      F.try_divide(F.col("distinct_tokens").cast("double"), F.col("tokens")).alias("ratio"),
                      F.col("min_len").cast("long"), F.col("q0").cast("long").alias("median_len"),
                      F.col("max_len").cast("long"))


def _ngrams(tokens: Column, n: int) -> Column:
    """Consecutive n-token strings joined by one space, within one array."""
    return F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                       lambda i: F.array_join(F.slice(tokens, i + 1, n), " ")) if n > 1 else tokens


def _ngram_rows(docs: DataFrame, n: int, keys=()) -> DataFrame:
    d = docs.where(F.size("tokens") >= n)
    return d.select(*keys, F.explode(_ngrams(F.col("tokens"), n)).alias("ngram"))


def ngram_counts(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Word, bigram and trigram counts per star class, within documents."""
    docs = corpus(spark, root).select("stars", "tokens").persist()
    parts = [_ngram_rows(docs, n, ["stars"]).groupBy("stars", "ngram").agg(F.count(F.lit(1)).alias("count"))
             .withColumn("n", F.lit(n)) for n in (1, 2, 3)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("count") >= min_count).select("stars", "n", "ngram", "count")


def collocations(spark: SparkSession, root: str, top: int = 10, min_count: int = 5) -> DataFrame:
    """Best bigrams and trigrams by pointwise mutual information."""
    docs = corpus(spark, root).select("tokens").persist()
    words = docs.select(F.explode("tokens").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("cw")).persist()
    total = words.agg(F.sum("cw")).first()[0] or 0
    outs = []
    for n in (2, 3):
        g = _ngram_rows(docs, n).groupBy("ngram").agg(F.count(F.lit(1)).alias("count")) \
            .where(F.col("count") >= min_count)
        parts = g.select("ngram", "count", F.posexplode(F.split("ngram", " ")).alias("k", "w"))
        logs = parts.join(words, "w").groupBy("ngram", "count").agg(F.sum(F.log2("cw")).alias("sum_log_cw"))
        pmi = F.log2("count") + F.lit((n - 1) * math.log2(total) if total else 0.0) - F.col("sum_log_cw")
        ranked = top_n_per_group(logs.withColumn("pmi", pmi).withColumn("n", F.lit(n)), ["n"],
                                 [F.col("pmi").desc(), F.col("ngram")], top)
        outs.append(ranked.select(F.col("n").cast("int"), F.col("rank").cast("int"), "ngram", "count", "pmi"))
    return outs[0].unionByName(outs[1])


def vocabulary(spark: SparkSession, root: str, min_df: int = 5, max_df: float = 0.5,
               max_terms: int = 5000) -> DataFrame:
    docs = corpus(spark, root).select("review_id", "tokens").persist()
    n = docs.count()
    df = docs.select("review_id", F.explode(F.array_distinct("tokens")).alias("term")) \
        .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    kept = df.where((F.col("df") >= min_df) & (F.col("df") / F.lit(float(max(n, 1))) <= max_df))
    top = kept.orderBy(F.col("df").desc(), F.col("term")).limit(max_terms)
    # At most max_terms rows: numbering runs over the bounded vocabulary.
    w = Window.orderBy(F.col("df").desc(), F.col("term"))
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_id"), "df")


def review_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms kept by document frequency (5 <= df <= half the reviews), top 5,000, dense ids."""
    return vocabulary(spark, root)


def _doc_term_counts(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    vocab = F.broadcast(vocabulary(spark, root))
    docs = docs if docs is not None else corpus(spark, root)
    return token_rows(docs).join(vocab.select(F.col("term").alias("token"), "term_id", "df"), "token") \
        .groupBy("review_id", "term_id", "df").agg(F.count(F.lit(1)).alias("count"))


def document_terms(spark: SparkSession, root: str) -> DataFrame:
    """Sparse count matrix over the vocabulary (unknown terms ignored)."""
    c = _doc_term_counts(spark, root)
    return c.select("review_id", F.col("term_id").cast("int"), "count", F.lit(1).alias("present"))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed TF-IDF, ``tf x (ln((1+N)/(1+df)) + 1)``, rows L2-normalised."""
    n = corpus(spark, root).count()
    c = _doc_term_counts(spark, root)
    raw = c.withColumn("raw", F.col("count") * (F.log((F.lit(1.0 + n)) / (F.col("df") + 1)) + 1))
    norm = raw.groupBy("review_id").agg(F.sqrt(F.sum(F.col("raw") ** 2)).alias("norm"))
    return raw.join(norm, "review_id").select("review_id", F.col("term_id").cast("int"),
                                              (F.col("raw") / F.col("norm")).alias("weight"))


def polarity_class(stars: Column) -> Column:
    return F.when(stars >= 4, F.lit("pos")).when(stars <= 2, F.lit("neg"))


def chi2_terms(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary terms ranked by chi-square of summed counts against polarity."""
    docs = corpus(spark, root).withColumn("cls", polarity_class(F.col("stars"))).where(F.col("cls").isNotNull())
    docs = docs.persist()
    shares = {r["cls"]: r["n"] for r in docs.groupBy("cls").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(shares.values())
    counts = _doc_term_counts(spark, root, docs.select("review_id", "tokens")).join(
        docs.select("review_id", "cls"), "review_id")
    o = counts.groupBy("term_id").agg(*[F.sum(F.when(F.col("cls") == c, F.col("count")).otherwise(0)).alias(c)
                                        for c in ("pos", "neg")])
    tot = F.col("pos") + F.col("neg")
    chi = F.lit(0.0)
    for c in ("pos", "neg"):
        p = shares.get(c, 0) / total if total else 0.0
        e = F.lit(p) * tot
        chi = chi + F.when(e > 0, (F.col(c) - e) ** 2 / e).otherwise(F.lit(0.0))
    vocab = vocabulary(spark, root)
    scored = o.where(tot > 0).select("term_id", chi.alias("chi2")).join(vocab, "term_id")
    w = Window.orderBy(F.col("chi2").desc(), F.col("term"))
    return scored.select("term", "chi2", F.row_number().over(w).cast("long").alias("rank"))


def lexicon_table(spark: SparkSession, root: str) -> DataFrame:
    lex = read_table(spark, root, "lexicon").select(F.lower(F.trim("term")).alias("token"), "score", "emotion")
    return bounded_broadcast(lex)


def lexicon_scores(spark: SparkSession, root: str) -> DataFrame:
    docs = corpus(spark, root).select("review_id", "stars", "tokens")
    hits = token_rows(docs).join(lexicon_table(spark, root), "token").groupBy("review_id").agg(
        F.round(F.sum("score"), 12).alias("score"), F.count(F.lit(1)).alias("matched"))  # scores that cancel out give 0
    out = docs.select("review_id", "stars").join(hits, "review_id", "left").fillna({"score": 0.0, "matched": 0})
    pol = F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative").otherwise("neutral")
    return out.withColumn("polarity", pol)


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Summed lexicon score of each review and its polarity."""
    s = lexicon_scores(spark, root)
    return s.select("review_id", F.col("score").cast("double"), F.col("matched").cast("int"), "polarity")


def lexicon_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon polarity against star polarity: confusion counts and per-class metrics."""
    s = lexicon_scores(spark, root).where(F.col("stars").isNotNull())
    actual = F.when(F.col("stars") >= 4, "positive").when(F.col("stars") <= 2, "negative").otherwise("neutral")
    s = s.select(actual.alias("actual"), F.col("polarity").alias("predicted"))
    return ST.multiclass_report(s, "actual", "predicted", POLARITY_LABELS)


def emotion_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each emotion among a review's emotion-bearing lexicon matches."""
    lex = lexicon_table(spark, root).where(F.col("emotion").isNotNull())
    hits = token_rows(corpus(spark, root)).join(lex, "token")
    per = hits.groupBy("review_id", "emotion").agg(F.count(F.lit(1)).alias("count"))
    tot = per.groupBy("review_id").agg(F.sum("count").alias("tot"))
    return per.join(tot, "review_id").select("review_id", "emotion", F.col("count").cast("int"),
                                             (F.col("count") / F.col("tot")).alias("share"))


def learned_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Word polarity from smoothed counts on training reviews, applied to test reviews."""
    docs = corpus(spark, root).where(F.col("stars").isNotNull() & (F.col("stars") != 3))
    docs = docs.withColumn("is_test", holdout_flag(SEED, 5, 1, "review_id")) \
        .withColumn("positive", F.col("stars") >= 4).persist()
    train = token_rows(docs.where(~F.col("is_test")), ["review_id", "positive"])
    lex = train.groupBy("token").agg((F.sum(F.col("positive").cast("long")) + 1).alias("a"),
                                     (F.sum((~F.col("positive")).cast("long")) + 1).alias("b"))
    test = docs.where(F.col("is_test"))
    sc = token_rows(test).join(lex, "token").groupBy("review_id").agg(
        F.sum(F.col("a") / (F.col("a") + F.col("b"))).alias("pos_score"),
        F.sum(F.col("b") / (F.col("a") + F.col("b"))).alias("neg_score"))
    out = test.select("review_id", "positive").join(sc, "review_id", "left").fillna(0.0, ["pos_score", "neg_score"])
    return out.select("review_id", "pos_score", "neg_score",
                      F.when(F.col("pos_score") >= F.col("neg_score"), "positive").otherwise("negative").alias("predicted"),
                      F.when(F.col("positive"), "positive").otherwise("negative").alias("actual"))


def aspect_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative mentions per aspect keyword with a net score."""
    s = sentence_tokens(spark, root).select("review_id", "sent_id", "tokens")
    tok = s.select("review_id", "sent_id", F.explode("tokens").alias("token"))
    score = tok.join(lexicon_table(spark, root), "token").groupBy("review_id", "sent_id").agg(
        F.sum("score").alias("score"))
    kw = F.array(*[F.lit(k) for k in ASPECT_KEYWORDS])
    ment = s.withColumn("aspects", F.array_intersect(kw, F.array_distinct("tokens"))) \
        .withColumn("aspects", F.when(F.size("aspects") == 0, F.array(F.lit("overall"))).otherwise(F.col("aspects")))
    ment = ment.join(score, ["review_id", "sent_id"], "left").fillna(0.0, ["score"])
    m = ment.select(F.explode("aspects").alias("aspect"), (F.col("score") >= 0).alias("is_pos"))
    agg = m.groupBy("aspect").agg(F.sum(F.col("is_pos").cast("long")).alias("pos"),
                                  F.sum((~F.col("is_pos")).cast("long")).alias("neg"))
    return agg.select("aspect", "pos", "neg",
                      F.round((F.col("pos") - F.col("neg")) / (F.col("pos") + F.col("neg")), 2).alias("net"))


def context_windows(spark: SparkSession, root: str, window: int = 2) -> DataFrame:
    """(context, target) rows over sentence tokens, padded with <pad>."""
    s = sentence_tokens(spark, root).select("review_id", "sent_id", "tokens")
    offsets = [o for o in range(-window, window + 1) if o != 0]

    def ctx(t, i):
        return F.array(*[F.when((i + o >= 0) & (i + o < F.size(F.col("tokens"))),
                                F.element_at(F.col("tokens"), i + o + 1)).otherwise(F.lit("<pad>")) for o in offsets])

    rows = s.select("review_id", "sent_id", F.inline(F.transform("tokens", lambda t, i: F.struct(
        i.alias("pos"), t.alias("target"), ctx(t, i).alias("context")))))
    return rows.select("review_id", "sent_id", F.col("pos").cast("int"), "target", "context")


def encode_sequences(spark: SparkSession, root: str, max_len: int = 50, min_freq: int = 2) -> DataFrame:
    """Token ids by descending corpus frequency (from 2; 1 unknown, 0 padding),
    first ``max_len`` tokens, padded at the end, with a mask."""
    freq = term_frequencies(spark, root).where(F.col("freq") >= min_freq)
    ids = global_row_number(freq, [F.col("freq").desc(), F.col("term")], -F.col("freq"), name="rn") \
        .select(F.col("term").alias("token"), (F.col("rn") + 1).cast("int").alias("id"))
    docs = corpus(spark, root).select("review_id", F.slice("tokens", 1, max_len).alias("tokens"))
    toks = docs.select("review_id", F.posexplode("tokens").alias("pos", "token"))
    mapped = toks.join(ids, "token", "left").select("review_id", "pos", F.coalesce("id", F.lit(1)).alias("id"))
    seqs = mapped.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("s"))
    out = docs.select("review_id").join(seqs, "review_id", "left")
    real = F.coalesce(F.transform("s", lambda x: x["id"]), F.array().cast("array<int>"))
    length = F.size(real)
    pad = F.array_repeat(F.lit(0), F.lit(max_len) - length)
    return out.select("review_id", F.concat(real, pad).alias("ids"),
                      F.concat(F.array_repeat(F.lit(1), length), pad).alias("mask"), length.cast("int").alias("length"))


# Reference SQL (DuckDB) of the balanced class weights over the raw table.
CLASS_WEIGHTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews WHERE stars IS NOT NULL),
c AS (SELECT stars, count(*) AS count FROM r GROUP BY stars)
SELECT stars, count, (SELECT count(*) FROM r) / ((SELECT count(*) FROM c) * count)::DOUBLE AS weight FROM c
"""

_CORPUS_CTE = r"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, stars, lang, body FROM reviews ORDER BY review_id),
d AS (SELECT review_id, stars, lang, regexp_extract_all(lower(body), '[\p{L}\p{N}'']+') AS toks FROM r
      WHERE body IS NOT NULL AND regexp_matches(body, '[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
"""

CORPUS_PROFILE_SQL = _CORPUS_CTE + """,
t AS (SELECT lang, unnest(toks) AS tok FROM d)
SELECT p.lang, p.docs, coalesce(k.tokens, 0) AS tokens, coalesce(k.distinct_tokens, 0) AS distinct_tokens,
       k.distinct_tokens / k.tokens::DOUBLE AS ratio, p.min_len, p.median_len, p.max_len
FROM (SELECT lang, count(*) AS docs, min(len(toks)) AS min_len, quantile_disc(len(toks), 0.5) AS median_len,
             max(len(toks)) AS max_len FROM d GROUP BY lang) p
LEFT JOIN (SELECT lang, count(*) AS tokens, count(DISTINCT tok) AS distinct_tokens FROM t GROUP BY lang) k
ON p.lang IS NOT DISTINCT FROM k.lang
"""

NGRAM_COUNTS_SQL = _CORPUS_CTE + """,
g AS (SELECT stars, n, array_to_string(list_slice(toks, i, i + n - 1), ' ') AS ngram
      FROM d, (VALUES (1), (2), (3)) v(n), LATERAL (SELECT unnest(range(1, len(toks) - n + 2)) AS i))
SELECT stars, CAST(n AS INTEGER) AS n, ngram, count(*) AS count FROM g GROUP BY stars, n, ngram HAVING count(*) >= 5
"""
