"""Clinical screening jobs: cleaning, splits, profiles, correlations,
feature selection, discriminant and Bayes models, neighbour methods, PCA,
and rule evaluation.

Cleaning: resent rows (same ``screening_id``) count once, and a 0 in
glucose, blood pressure, skin thickness, insulin or BMI means "not
measured" and becomes null.  "Complete" rows have no null feature.  The
hold-out split sends a row to test when the first 8 hex digits of
``md5('42:' || screening_id)`` are below 3 modulo 10.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_md5, split_label
from quarry.operators import linalg as LA
from quarry.operators import pairwise as PW
from quarry.operators import stats as ST
from quarry.operators.common import dedupe, global_row_number, ranked_within
from quarry.sources.tables import read_table

SEED = 42
FEATURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]
ZERO_IS_MISSING = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi"]
GLUCOSE_RULE = 126


def screenings(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(read_table(spark, root, "screenings"), "screening_id")


def clean(df: DataFrame) -> DataFrame:
    """Zero measurements become null; ``n_missing`` counts nulls among them."""
    for c in ZERO_IS_MISSING:
        df = df.withColumn(c, F.when(F.col(c) == 0, F.lit(None)).otherwise(F.col(c)))
    missing = sum((F.col(c).isNull().cast("int") for c in ZERO_IS_MISSING), F.lit(0))
    return df.withColumn("n_missing", missing.cast("int"))


def clean_screenings(spark: SparkSession, root: str) -> DataFrame:
    return clean(screenings(spark, root))


def complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_label(SEED, 10, 3, "screening_id"))


def screenings_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean screening table with ``n_missing``."""
    return clean_screenings(spark, root).select(
        "screening_id", "clinic", "pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
        "pedigree", "age", "outcome", "n_missing")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded-hash train/test assignment (30% test), independent of partitioning."""
    return with_split(screenings(spark, root)).select("screening_id", "split")


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.3) -> DataFrame:
    """Exactly ``round(test_size * class size)`` test rows per outcome class,
    chosen in seeded-hash order."""
    df = screenings(spark, root).withColumn("__h", seeded_md5(SEED, "screening_id"))
    sizes = df.groupBy("outcome").agg(F.count(F.lit(1)).alias("__size"))
    ranked = ranked_within(df, ["outcome"], [F.col("__h"), F.col("screening_id")],
                           F.conv(F.substring("__h", 1, 3), 16, 10).cast("int"))
    ranked = ranked.join(F.broadcast(sizes), "outcome")
    n_test = F.round(F.lit(test_size) * F.col("__size"), 0)
    return ranked.select("screening_id", "outcome",
                         F.when(F.col("rn") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def group_split(spark: SparkSession, root: str, train: float = 0.8) -> DataFrame:
    """Whole clinics go to one side: the first ``floor(train * clinics)`` in
    seeded-hash order are train."""
    df = screenings(spark, root)
    clinics = df.select("clinic").distinct().withColumn("__h", seeded_md5(SEED, "clinic"))
    # One row per clinic: the ordered pass runs over the clinic list only.
    w = Window.orderBy("__h", "clinic")
    clinics = clinics.withColumn("__r", F.row_number().over(w)).withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy()))
    clinics = clinics.select("clinic", F.when(F.col("__r") <= F.floor(F.lit(train) * F.col("__n")), F.lit("train"))
                             .otherwise(F.lit("test")).alias("split"))
    return df.join(F.broadcast(clinics), "clinic").select("screening_id", "clinic", "split")


def screening_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, missing values, moments and exact quartiles of every feature."""
    return ST.describe_columns(clean_screenings(spark, root), FEATURES, "screening_id")


def glucose_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width glucose histogram per outcome over the overall range."""
    h = ST.equal_width_histogram(clean_screenings(spark, root), "glucose", bins, by="outcome")
    return h.select("outcome", "bin", "lo", "hi", "count")


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every ordered pair of features and outcome."""
    return ST.pairwise_correlations(clean_screenings(spark, root), FEATURES + ["outcome"])


def outcome_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Outcome by clinic with row, column and grand totals."""
    return ST.crosstab_margins(screenings(spark, root), "clinic", "outcome")


def _fit_standardizer(train: DataFrame, cols=FEATURES) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    return train.agg(*aggs)


def _apply_standardizer(df: DataFrame, stats: DataFrame, cols=FEATURES) -> DataFrame:
    out = df.withColumn("__k", F.lit(1)).join(F.broadcast(stats.withColumn("__k", F.lit(1))), "__k")
    for c in cols:
        z = F.when(F.col(f"s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"))
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(z))
    return out.drop("__k", *[f"m_{c}" for c in cols], *[f"s_{c}" for c in cols])


def standardized(spark: SparkSession, root: str) -> DataFrame:
    df = with_split(clean_screenings(spark, root))
    return _apply_standardizer(df, _fit_standardizer(df.where(F.col("split") == "train")))


def standardized_screenings(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores fitted on training rows (population deviation), applied to all."""
    return standardized(spark, root).select("screening_id", "split", *FEATURES, "outcome")


def minmax_screenings(spark: SparkSession, root: str) -> DataFrame:
    """Features rescaled to [0, 1] by their observed range; constants give 0."""
    df = clean_screenings(spark, root)
    rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in FEATURES],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in FEATURES]).withColumn("__k", F.lit(1))
    out = df.withColumn("__k", F.lit(1)).join(F.broadcast(rng), "__k")
    cols = []
    for c in FEATURES:
        lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
        v = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)) \
            .otherwise((F.col(c) - lo) / (hi - lo))
        cols.append(v.alias(c))
    return out.select("screening_id", *cols, "outcome")


def _fmt_number(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def threshold_label(col: Column, name: str, thresholds: list[float]) -> Column:
    """``{name}{prev}-{t}`` for the first threshold t with value <= t (prev
    starting at 0), ``{name}>={last}`` above the last; null stays null."""
    expr = F.lit(f"{name}>={_fmt_number(thresholds[-1])}")
    prev = [0] + thresholds[:-1]
    for p, t in reversed(list(zip(prev, thresholds))):
        expr = F.when(col <= F.lit(t), F.lit(f"{name}{_fmt_number(p)}-{_fmt_number(t)}")).otherwise(expr)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr)


def age_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Age and BMI bucket labels usable as basket items."""
    df = clean_screenings(spark, root)
    return df.select("screening_id", threshold_label(F.col("age"), "age:", [30, 40, 50, 60]).alias("age_bucket"),
                     threshold_label(F.col("bmi"), "bmi:", [25, 30, 35]).alias("bmi_bucket"))


def clinic_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Long indicator columns ``clinic_<level>`` for every level but the last."""
    df = screenings(spark, root)
    # The level list of a categorical column is a fitted, model-sized value.
    levels = sorted(r[0] for r in df.select("clinic").distinct().collect() if r[0] is not None)[:-1]
    if not levels:
        return spark.createDataFrame([], "screening_id bigint, column_name string, value int")
    lv = F.explode(F.array(*[F.lit(x) for x in levels])).alias("level")
    out = df.select("screening_id", "clinic", lv)
    return out.select("screening_id", F.concat(F.lit("clinic_"), F.col("level")).alias("column_name"),
                      (F.col("clinic") == F.col("level")).cast("int").alias("value"))


def variance_filter(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Population variance per feature and whether it exceeds the threshold."""
    long = ST.unpivot(clean_screenings(spark, root), ["screening_id"], FEATURES)
    v = long.groupBy("feature").agg(F.var_pop("value").alias("variance"))
    return v.select("feature", "variance", (F.col("variance") > threshold).alias("keep"))


def anova_select(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """One-way ANOVA F of each feature against outcome; the best ``k`` selected."""
    long = ST.unpivot(complete(clean_screenings(spark, root)), ["outcome"], FEATURES)
    g = long.groupBy("feature", "outcome").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"),
                                               F.var_pop("value").alias("v"))
    tot = g.groupBy("feature").agg(F.sum("n").alias("NN"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand_mean"),
                                   F.count(F.lit(1)).alias("K"))
    j = g.join(tot, "feature")
    f = j.groupBy("feature").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("grand_mean")) ** 2).alias("ssb"), F.sum(F.col("n") * F.col("v")).alias("ssw"),
        F.first("NN").alias("NN"), F.first("K").alias("K"))
    f = f.select("feature", F.try_divide(F.col("ssb") / (F.col("K") - 1), F.col("ssw") / (F.col("NN") - F.col("K")))
                 .alias("f_stat"))
    # One row per feature: the ranking runs over the feature list.
    w = Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("feature"))
    return f.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("selected", F.col("rank") <= k)


def factorability_tests(spark: SparkSession, root: str) -> DataFrame:
    """Bartlett's sphericity test and the KMO measure of the feature correlations."""
    data = complete(clean_screenings(spark, root))
    n, _, s = LA.scatter_matrix(data, FEATURES)[None]
    r = LA.correlation_from_scatter(s)
    p = len(FEATURES)
    chi2 = -(n - 1 - (2 * p + 5) / 6.0) * math.log(np.linalg.det(r))
    dof = p * (p - 1) // 2
    pval = LA.chi2_sf(chi2, dof)
    inv = np.linalg.inv(r)
    partial = -inv / np.sqrt(np.outer(np.diag(inv), np.diag(inv)))
    off = ~np.eye(p, dtype=bool)
    r2, a2 = (r[off] ** 2).sum(), (partial[off] ** 2).sum()
    kmo = r2 / (r2 + a2)
    return spark.createDataFrame([(int(n), float(chi2), int(dof), float(pval), bool(pval < 0.05), float(kmo),
                                   bool(kmo > 0.5))],
                                 "n bigint, chi2 double, df int, p_value double, bartlett_pass boolean, kmo double, "
                                 "kmo_pass boolean")


def pca_report(spark: SparkSession, root: str, communality_components: int = 3) -> DataFrame:
    """Eigenvalues, explained variance and loadings of the feature correlations."""
    data = complete(clean_screenings(spark, root))
    _, _, s = LA.scatter_matrix(data, FEATURES)[None]
    vals, vecs = LA.sign_fixed_eigh(LA.correlation_from_scatter(s))
    p = len(FEATURES)
    loadings = vecs * np.sqrt(np.maximum(vals, 0.0))[None, :]
    comm = (loadings[:, :communality_components] ** 2).sum(1)
    cum = np.cumsum(vals / p)
    rows = [(j + 1, FEATURES[i], float(vals[j]), float(vals[j] / p), float(cum[j]), float(loadings[i, j]),
             float(comm[i])) for j in range(p) for i in range(p)]
    return spark.createDataFrame(rows, "component int, feature string, eigenvalue double, explained double, "
                                       "cumulative double, loading double, communality double")


def _dot(vec: np.ndarray, cols=FEATURES) -> Column:
    return sum((F.lit(float(w)) * F.col(c).cast("double") for w, c in zip(vec, cols)), F.lit(0.0))


def linear_discriminant(spark: SparkSession, root: str) -> DataFrame:
    """Fisher discriminant with pooled covariance fitted on train rows; scores
    and class for every complete row."""
    data = with_split(complete(clean_screenings(spark, root)))
    sc = LA.scatter_matrix(data.where(F.col("split") == "train"), FEATURES, by="outcome")
    n = sum(v[0] for v in sc.values())
    scores = {0: F.lit(None).cast("double"), 1: F.lit(None).cast("double")}
    if n > len(sc):
        # A class absent from the train rows has prior 0: its score stays null.
        pooled = sum(v[2] for v in sc.values()) / (n - len(sc))
        inv = np.linalg.pinv(pooled)
        for c in (0, 1):
            if c in sc:
                nc, mc, _ = sc[c]
                w = inv @ mc
                scores[c] = _dot(w) + F.lit(float(-0.5 * mc @ w + math.log(nc / n)))
    return data.select("screening_id", "split", scores[0].alias("score_0"), scores[1].alias("score_1")) \
        .withColumn("predicted", F.when(F.col("score_1").isNull() & F.col("score_0").isNull(), F.lit(None))
                    .when(F.col("score_0").isNull() | (F.col("score_1") > F.col("score_0")), F.lit(1))
                    .otherwise(F.lit(0)).cast("long"))


def gaussian_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes fitted on complete train rows; posterior of outcome 1."""
    data = with_split(complete(clean_screenings(spark, root)))
    train = data.where(F.col("split") == "train")
    long = ST.unpivot(train, ["outcome"], FEATURES)
    per = long.groupBy("outcome", "feature").agg(F.avg("value").alias("m"), F.var_pop("value").alias("v"),
                                                 F.count(F.lit(1)).alias("n")).collect()
    eps = 1e-9 * max([r["v"] or 0.0 for r in long.groupBy("feature").agg(F.var_pop("value").alias("v")).collect()]
                     or [0.0])
    stats = {(r["outcome"], r["feature"]): (r["m"], r["v"] + eps, r["n"]) for r in per}
    present = [c for c in (0, 1) if (c, FEATURES[0]) in stats]
    if len(present) < 2:
        # One class in the train rows: its posterior is 1, the other's prior 0.
        p1 = F.lit(None).cast("double") if not present else F.lit(float(present[0]))
        return data.select("screening_id", "split", p1.alias("p_1")) \
            .withColumn("predicted", F.col("p_1").cast("long"))
    total = sum(stats[(c, FEATURES[0])][2] for c in (0, 1))
    logj = {}
    for c in (0, 1):
        e = F.lit(math.log(stats[(c, FEATURES[0])][2] / total))
        for f in FEATURES:
            m, v, _ = stats[(c, f)]
            e = e - F.lit(0.5 * math.log(2 * math.pi * v)) - (F.col(f).cast("double") - F.lit(m)) ** 2 / F.lit(2 * v)
        logj[c] = e
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(logj[0] - logj[1]))
    return data.select("screening_id", "split", p1.alias("p_1")) \
        .withColumn("predicted", F.when(F.col("p_1") > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("long"))


def _vector(cols=FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def knn_outcome(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k-nearest-neighbour vote of outcome for complete test rows."""
    z = complete(standardized(spark, root)).withColumn("vec", _vector())
    train = z.where(F.col("split") == "train").select("screening_id", "vec", "outcome")
    test = z.where(F.col("split") == "test").select("screening_id", "vec")
    nn = PW.knn(test, train.select("screening_id", "vec"), "screening_id", "screening_id", "vec", k)
    nn = nn.join(train.select(F.col("screening_id").alias("neighbour"), F.col("outcome").alias("y")), "neighbour")
    has_zero = F.max((F.col("score") == 0).cast("int")) == 1
    zero_share = F.avg(F.when(F.col("score") == 0, (F.col("y") == 1).cast("double")))
    inv = F.when(F.col("score") > 0, 1.0 / F.col("score"))
    weighted = F.sum(inv * (F.col("y") == 1).cast("double")) / F.sum(inv)
    out = nn.groupBy("screening_id").agg(F.sum((F.col("y") == 1).cast("int")).alias("votes_1"),
                                         F.when(has_zero, zero_share).otherwise(weighted).alias("weighted_p1"))
    return out.select("screening_id", F.col("votes_1").cast("int"),
                      F.when(F.col("votes_1") >= (k // 2 + 1), 1).otherwise(0).cast("long").alias("predicted"),
                      "weighted_p1")


def kernel_regression(spark: SparkSession, root: str, sigma: float = 0.3) -> DataFrame:
    """Gaussian-kernel regression of BMI from the other features (min-max
    scaled by train ranges) for complete test rows."""
    inputs = [c for c in FEATURES if c != "bmi"]
    data = with_split(complete(clean_screenings(spark, root)))
    train = data.where(F.col("split") == "train")
    rng = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in inputs],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in inputs]).withColumn("__k", F.lit(1))
    scaled = data.withColumn("__k", F.lit(1)).join(F.broadcast(rng), "__k")
    vec = F.array(*[F.when(F.col(f"hi_{c}") == F.col(f"lo_{c}"), F.lit(0.0)).otherwise(
        (F.col(c) - F.col(f"lo_{c}")) / (F.col(f"hi_{c}") - F.col(f"lo_{c}"))) for c in inputs])
    scaled = scaled.select("screening_id", "split", "bmi", vec.alias("vec"))
    tr = scaled.where(F.col("split") == "train")
    te = scaled.where(F.col("split") == "test")
    sums = PW.kernel_sums(te, tr, "screening_id", "screening_id", "vec", "bmi", sigma)
    return te.select("screening_id", F.col("bmi").alias("actual")).join(sums, "screening_id", "left").select(
        "screening_id", "actual", F.when(F.col("sum_w") > 0, F.col("sum_wy") / F.col("sum_w")).alias("prediction"))


def _standardized_all_complete(spark: SparkSession, root: str) -> DataFrame:
    data = complete(clean_screenings(spark, root))
    return _apply_standardizer(data, _fit_standardizer(data))


def clinic_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of the clinic grouping over standardised complete rows."""
    z = _standardized_all_complete(spark, root).withColumn("vec", _vector()).select("screening_id", "clinic", "vec")
    sums = PW.group_distance_sums(z, z, "screening_id", "screening_id", "vec", "clinic")
    own = z.select("screening_id", F.col("clinic").alias("own"))
    j = sums.join(own, "screening_id").withColumn("mean_d", F.try_divide(F.col("sum_dist"), F.col("n")))
    per = j.groupBy("screening_id", "own").agg(
        F.max(F.when(F.col("clinic") == F.col("own"), F.col("mean_d"))).alias("a"),
        F.max(F.when(F.col("clinic") == F.col("own"), F.col("n"))).alias("n_own"),
        F.min(F.when(F.col("clinic") != F.col("own"), F.col("mean_d"))).alias("b"))
    s = F.when((F.col("n_own") == 0) | F.col("b").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    per = per.withColumn("s", s)
    out = per.rollup("own").agg(F.count(F.lit(1)).alias("rows"), F.avg("s").alias("silhouette"),
                                F.grouping("own").alias("g"))
    return out.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("own")).alias("clinic"),
                      F.col("rows").cast("long"), "silhouette")


def reconstruction_anomalies(spark: SparkSession, root: str, components: int = 3,
                             threshold: float = 3.0) -> DataFrame:
    """Rank complete test rows by their error of reconstruction from the top
    principal axes of the standardised train rows."""
    data = with_split(complete(clean_screenings(spark, root)))
    train = data.where(F.col("split") == "train")
    z = _apply_standardizer(data, _fit_standardizer(train))
    _, _, s = LA.scatter_matrix(z.where(F.col("split") == "train"), FEATURES)[None]
    _, vecs = LA.sign_fixed_eigh(s)
    axes = vecs[:, :components]
    proj = [_dot(axes[:, j]) for j in range(components)]
    resid = []
    for i, c in enumerate(FEATURES):
        rec = sum((F.lit(float(axes[i, j])) * proj[j] for j in range(components)), F.lit(0.0))
        resid.append((F.col(c) - rec) ** 2)
    err = F.sqrt(sum(resid, F.lit(0.0)))
    test = z.where(F.col("split") == "test").select("screening_id", err.alias("error"))
    ranked = global_row_number(test, [F.col("error").desc(), F.col("screening_id")], -F.col("error"), name="rank")
    return ranked.select("screening_id", "error", "rank", (F.col("error") > threshold).alias("anomaly"))


def _glucose_scored(spark: SparkSession, root: str) -> DataFrame:
    return clean_screenings(spark, root).where(F.col("glucose").isNotNull())


def glucose_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve and AUC of glucose as a score for outcome."""
    return ST.roc_curve(_glucose_scored(spark, root), "outcome", "glucose")


def glucose_gains(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative gains and lift by decile of the glucose ranking."""
    df = _glucose_scored(spark, root)
    ranked = global_row_number(df, [F.col("glucose").desc(), F.col("screening_id")], -F.col("glucose"))
    n = df.count()
    deciles = spark.createDataFrame([(d, int(math.ceil(d * n / 10))) for d in range(1, 11)], "decile int, rows long")
    pos = ranked.where(F.col("outcome") == 1).select("rn")
    total_pos = pos.count()
    hits = pos.join(F.broadcast(deciles), F.col("rn") <= F.col("rows")).groupBy("decile").agg(
        F.count(F.lit(1)).alias("hits"))
    out = deciles.join(hits, "decile", "left").fillna(0, ["hits"])
    captured = F.try_divide(F.col("hits").cast("double"), F.lit(float(total_pos)))
    return out.select("decile", "rows", captured.alias("captured"),
                      F.try_divide(captured, F.col("rows") / F.lit(float(n))).alias("lift"))


def glucose_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and per-class metrics of the rule glucose >= 126."""
    df = _glucose_scored(spark, root).withColumn(
        "prediction", F.when(F.col("glucose") >= GLUCOSE_RULE, 1).otherwise(0))
    return ST.binary_report(df, "outcome", "prediction", by="clinic")


# Reference SQL (DuckDB) of the exactly specified screening jobs, over the
# raw tables registered as views; tests compare the jobs with them.
SCREENINGS_CLEAN_SQL = """
WITH s AS (SELECT DISTINCT * FROM screenings),
c AS (SELECT screening_id, clinic, pregnancies, nullif(glucose, 0) AS glucose,
             nullif(blood_pressure, 0) AS blood_pressure, nullif(skin_thickness, 0) AS skin_thickness,
             nullif(insulin, 0) AS insulin, nullif(bmi, 0) AS bmi, pedigree, age, outcome FROM s)
SELECT *, CAST((glucose IS NULL)::INT + (blood_pressure IS NULL)::INT + (skin_thickness IS NULL)::INT
               + (insulin IS NULL)::INT + (bmi IS NULL)::INT AS INTEGER) AS n_missing
FROM c
"""

OUTCOME_CROSSTAB_SQL = """
WITH s AS (SELECT DISTINCT * FROM screenings)
SELECT clinic, outcome, grouping(clinic) + grouping(outcome) > 0 AS is_total, count(*) AS count
FROM s GROUP BY GROUPING SETS ((clinic, outcome), (clinic), (outcome), ())
"""


def screening_rules(spark: SparkSession, root: str, min_support: float = 0.02,
                    min_confidence: float = 0.5) -> DataFrame:
    """Association rules over screening attributes as basket items.

    Each screening becomes a basket of threshold labels (age, BMI, glucose,
    blood pressure, pregnancies) plus its outcome ("outcome:1"/"outcome:0");
    rules are mined as for purchases (FP-growth item sets, every split of a
    set, confidence strictly above the threshold).  Rules whose consequent
    holds an outcome label come first."""
    from quarry.operators import rules as R

    df = clean_screenings(spark, root)
    labels = F.array(
        threshold_label(F.col("age"), "age:", [30, 40, 50, 60]),
        threshold_label(F.col("bmi"), "bmi:", [25, 30, 35]),
        threshold_label(F.col("glucose"), "glucose:", [100, 126, 140]),
        threshold_label(F.col("blood_pressure"), "blood_pressure:", [60, 80, 90]),
        threshold_label(F.col("pregnancies"), "pregnancies:", [0, 2, 5]),
        F.concat(F.lit("outcome:"), F.col("outcome").cast("string")))
    baskets = df.select("screening_id", F.array_sort(F.array_compact(labels)).alias("items")) \
        .where(F.size("items") > 0)
    sets = R.frequent_itemsets(baskets, min_support)
    rules = R.association_rules(sets, min_confidence)
    about_outcome = F.exists("consequent", lambda x: x.startswith("outcome:"))
    return rules.withColumn("predicts_outcome", about_outcome)


# More reference SQL (DuckDB) of exactly specified screening jobs.
_CLEAN_SCREENINGS_CTE = """
WITH c AS (SELECT DISTINCT screening_id, clinic, pregnancies, nullif(glucose, 0) AS glucose,
                  nullif(blood_pressure, 0) AS blood_pressure, nullif(skin_thickness, 0) AS skin_thickness,
                  nullif(insulin, 0) AS insulin, nullif(bmi, 0) AS bmi, pedigree, age, outcome FROM screenings)
"""

HOLDOUT_SPLIT_SQL = """
SELECT DISTINCT screening_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(screening_id AS VARCHAR)), 1, 8))::UBIGINT % 10 < 3
            THEN 'test' ELSE 'train' END AS split
FROM screenings
"""

MINMAX_SCREENINGS_SQL = _CLEAN_SCREENINGS_CTE + """, r AS (SELECT """ + ", ".join(
    f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in FEATURES) + """ FROM c)
SELECT screening_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
    f"ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in FEATURES) + """, outcome
FROM c, r
"""

GLUCOSE_HISTOGRAM_SQL = _CLEAN_SCREENINGS_CTE + """,
v AS (SELECT outcome, glucose::DOUBLE AS g FROM c WHERE glucose IS NOT NULL),
r AS (SELECT min(g) AS mn, max(g) AS mx, (max(g) - min(g)) / 10.0 AS w FROM v),
b AS (SELECT v.outcome, (SELECT max(k) FROM range(10) t(k) WHERE r.mn + k * r.w <= v.g) AS bin, r.mn, r.w
      FROM v, r)
SELECT outcome, CAST(bin AS INTEGER) AS bin, mn + bin * w AS lo, mn + (bin + 1) * w AS hi, count(*) AS count
FROM b GROUP BY outcome, bin, mn, w
"""

VARIANCE_FILTER_SQL = _CLEAN_SCREENINGS_CTE + """
SELECT feature, variance, variance > 0.01 AS keep FROM (
""" + "\nUNION ALL\n".join(f"  SELECT '{c}' AS feature, var_pop({c}::DOUBLE) AS variance FROM c" for c in FEATURES) + """
)
"""

STRATIFIED_SPLIT_SQL = """
WITH s AS (SELECT DISTINCT screening_id, outcome FROM screenings),
r AS (SELECT *, row_number() OVER (PARTITION BY outcome ORDER BY md5('42:' || CAST(screening_id AS VARCHAR)),
                                   screening_id) AS rn,
             count(*) OVER (PARTITION BY outcome) AS n FROM s)
SELECT screening_id, outcome, CASE WHEN rn <= round(0.3 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

GROUP_SPLIT_SQL = """
WITH s AS (SELECT DISTINCT screening_id, clinic FROM screenings),
c AS (SELECT clinic, row_number() OVER (ORDER BY md5('42:' || clinic)) AS rn, count(*) OVER () AS n
      FROM (SELECT DISTINCT clinic FROM s))
SELECT s.screening_id, s.clinic, CASE WHEN c.rn <= floor(0.8 * c.n) THEN 'train' ELSE 'test' END AS split
FROM s JOIN c USING (clinic)
"""

AGE_BUCKETS_SQL = _CLEAN_SCREENINGS_CTE + """
SELECT screening_id,
       CASE WHEN age IS NULL THEN NULL WHEN age <= 30 THEN 'age:0-30' WHEN age <= 40 THEN 'age:30-40'
            WHEN age <= 50 THEN 'age:40-50' WHEN age <= 60 THEN 'age:50-60' ELSE 'age:>=60' END AS age_bucket,
       CASE WHEN bmi IS NULL THEN NULL WHEN bmi <= 25 THEN 'bmi:0-25' WHEN bmi <= 30 THEN 'bmi:25-30'
            WHEN bmi <= 35 THEN 'bmi:30-35' ELSE 'bmi:>=35' END AS bmi_bucket
FROM c
"""

CLINIC_ONE_HOT_SQL = """
WITH s AS (SELECT DISTINCT screening_id, clinic FROM screenings),
lv AS (SELECT clinic AS level FROM (SELECT DISTINCT clinic FROM s WHERE clinic IS NOT NULL)
       WHERE clinic < (SELECT max(clinic) FROM s))
SELECT screening_id, 'clinic_' || level AS column_name, CAST(clinic = level AS INTEGER) AS value FROM s, lv
"""


def _correlation_sql() -> str:
    """Every ordered feature pair (and outcome) as one UNION ALL branch."""
    cols = FEATURES + ["outcome"]
    branches = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            for x, y in ((a, b), (b, a)):
                branches.append(
                    f"SELECT '{x}' AS a, '{y}' AS b, count(*) AS n, "
                    f"CASE WHEN var_pop({x}::DOUBLE) > 0 AND var_pop({y}::DOUBLE) > 0 "
                    f"THEN corr({x}::DOUBLE, {y}::DOUBLE) END AS r FROM c WHERE {x} IS NOT NULL AND {y} IS NOT NULL")
    return _CLEAN_SCREENINGS_CTE + "\nUNION ALL\n".join(branches)


FEATURE_CORRELATIONS_SQL = _correlation_sql()

STANDARDIZED_SCREENINGS_SQL = _CLEAN_SCREENINGS_CTE + """,
s AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(screening_id AS VARCHAR)), 1, 8))::UBIGINT % 10 < 3
                     THEN 'test' ELSE 'train' END AS split FROM c),
m AS (SELECT """ + ", ".join(f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in FEATURES) + """
      FROM s WHERE split = 'train')
SELECT screening_id, split, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in FEATURES) + """, outcome
FROM s, m
"""
