"""Wearable sensor jobs: assembling recordings, sliding segments, resampling,
peaks and peak slices, baseline removal, wavelet bands and denoising, band
features, DTW search and activity classification.

Series: one per (record_id, channel), values ordered by sample position
``t``; resent samples count once; null and NaN values and missing positions
are gaps.  Jobs that need an unbroken signal use series with no gap.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import holdout_flag
from quarry.operators import markov
from quarry.operators import series as S
from quarry.session import scratch_path
from quarry.sources.tables import read_table

SEED = 42
KEYS = ["record_id", "channel"]
WINDOW = 128
CHANNELS = 9


def assembled(spark: SparkSession, root: str) -> DataFrame:
    return S.assemble(read_table(spark, root, "sensor_samples"), KEYS, WINDOW)


def complete(spark: SparkSession, root: str) -> DataFrame:
    return S.complete_series(assembled(spark, root)).select(*KEYS, "values")


def sensor_records_assemble(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per recording and channel with its 128 samples in order;
    incomplete recordings are also written to a side table."""
    rec = read_table(spark, root, "sensor_records").select("record_id", "activity").dropDuplicates(["record_id"])
    a = assembled(spark, root).join(rec, "record_id", "left")
    a = a.select(*KEYS, "activity", "samples", "n_valid", (F.col("n_valid") == WINDOW).alias("complete"))
    base = out or scratch_path(spark, "sensor_records")
    a.where(~F.col("complete")).write.mode("overwrite").parquet(base + "/incomplete")
    return a


def sensor_segments(spark: SparkSession, root: str, length: int = 32, step: int = 16) -> DataFrame:
    """Full windows of 32 samples every 16 positions, with their mean."""
    return S.sliding_segments(complete(spark, root), KEYS, length, step)


def resample_series(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    """Every series reduced to ``depth`` evenly spaced valid values."""
    return S.resample(assembled(spark, root), KEYS, depth)


def _peaks(spark: SparkSession, root: str, height: float = 0.5, distance: int = 10) -> DataFrame:
    return S.find_peaks(complete(spark, root), height, distance)


def find_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Local maxima >= 0.5 thinned to a spacing of 10, tallest first."""
    p = _peaks(spark, root).select(*KEYS, F.explode("peaks").alias("p"))
    return p.select(*KEYS, F.col("p.t").alias("t"), F.col("p.value").alias("value"))


def peak_segments(spark: SparkSession, root: str, offset: int = 15) -> DataFrame:
    """Slices between consecutive peaks, shifted back by ``offset``."""
    return S.peak_segments(_peaks(spark, root), KEYS, offset)


def remove_baseline(spark: SparkSession, root: str, lam: float = 100000.0, p: float = 0.05,
                    iters: int = 10) -> DataFrame:
    """Asymmetric least-squares baseline and the corrected signal per position."""
    b = S.remove_baseline(complete(spark, root), lam, p, iters)
    z = b.select(*KEYS, F.posexplode(F.arrays_zip("values", "baseline")).alias("t", "vb"))
    return z.select(*KEYS, F.col("t").cast("int"), F.col("vb.baseline").alias("baseline"),
                    (F.col("vb.values") - F.col("vb.baseline")).alias("corrected"))


def _bands(spark: SparkSession, root: str, level: int) -> DataFrame:
    b = S.wavelet_bands(complete(spark, root), level)
    return b.select(*KEYS, F.explode("bands").alias("b")).select(*KEYS, "b.band", "b.coeffs")


def wavelet_decompose(spark: SparkSession, root: str, level: int = 3) -> DataFrame:
    """db4 approximation and detail coefficients per level (symmetric edges)."""
    return _bands(spark, root, level)


def wavelet_denoise(spark: SparkSession, root: str, level: int = 2, fraction: float = 0.8) -> DataFrame:
    """Detail bands soft-thresholded at 0.8 x their maximum, then reconstructed."""
    d = S.wavelet_denoise(complete(spark, root), level, fraction)
    return d.select(*KEYS, F.posexplode("denoised").alias("t", "value")).withColumn("t", F.col("t").cast("int"))


def band_features(spark: SparkSession, root: str, level: int = 3) -> DataFrame:
    """Mean, median, deviation and variance per channel and wavelet band."""
    b = _bands(spark, root, level).withColumn("s", S.array_stats(F.col("coeffs")))
    return b.select(*KEYS, "band", "s.mean", "s.median", "s.std", "s.variance")


def dtw_search(spark: SparkSession, root: str, k: int = 5, channel: str = "body_acc_x") -> DataFrame:
    """Nearest segments by DTW cost to the first segment of the first
    recording of each activity."""
    seg = sensor_segments(spark, root).where(F.col("channel") == channel).persist()
    rec = read_table(spark, root, "sensor_records").where(F.col("activity").isNotNull())
    first = rec.groupBy("activity").agg(F.min("record_id").alias("record_id"))
    # One query per activity label: a list bounded by the label set.
    q = seg.where(F.col("start") == 0).join(first, "record_id").select("record_id", "start", "values").collect()
    queries = [(int(r["record_id"]), int(r["start"]), list(r["values"])) for r in q]
    if not queries:
        return spark.createDataFrame([], "query_record_id bigint, rank int, record_id bigint, start int, cost double")
    return S.dtw_search(queries, seg, k)


def gap_filled(spark: SparkSession, root: str) -> DataFrame:
    """Every series with at least one valid value, its gaps filled with the
    mean of its valid values (a model input, not a measurement)."""
    a = assembled(spark, root).where(F.col("n_valid") > 0)
    valid = F.filter("samples", lambda x: x.isNotNull())
    a = a.withColumn("__mean", S.mean_of(valid))
    return a.select(*KEYS, F.transform("samples", lambda x: F.coalesce(x, F.col("__mean"))).alias("values"))


def activity_classifier(spark: SparkSession, root: str, level: int = 3) -> DataFrame:
    """Multinomial logistic activity classifier on wavelet band features.

    Each recording's vector holds the mean, deviation and median of every
    (channel, band) of its gap-filled series, in a fixed slot order; a
    channel a recording lacks contributes zeros.  Trained on hashed train
    recordings; predictions and class probabilities for the held-out ones.
    """
    b = S.wavelet_bands(gap_filled(spark, root), level)
    b = b.select(*KEYS, F.explode("bands").alias("b")).select(*KEYS, "b.band", S.array_stats(F.col("b.coeffs")).alias("s"))
    feats = b.select("record_id", F.concat_ws("_", "channel", "band").alias("slot"),
                     F.array("s.mean", "s.std", "s.median").alias("v"))
    # The slot list is channels x bands: fixed by the sensor layout, not the data volume.
    slots = sorted(r[0] for r in feats.select("slot").distinct().collect())
    per = feats.groupBy("record_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("m"))
    zero = F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0))
    flat = F.flatten(F.array(*[F.coalesce(F.try_element_at("m", F.lit(sl)), zero) for sl in slots]))
    vec = per.select("record_id", array_to_vector(flat).alias("raw"))
    rec = read_table(spark, root, "sensor_records").where(F.col("activity").isNotNull()) \
        .select("record_id", "activity").dropDuplicates(["record_id"])
    data = vec.join(rec, "record_id").withColumn("is_test", holdout_flag(SEED, 10, 3, "record_id"))
    pipe = Pipeline(stages=[StringIndexer(inputCol="activity", outputCol="label", stringOrderType="alphabetAsc"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(maxIter=100, regParam=0.01, family="multinomial")])
    model = pipe.fit(data.where(~F.col("is_test")))
    labels = F.array(*[F.lit(x) for x in model.stages[0].labels])
    pred = model.transform(data.where(F.col("is_test")))
    return pred.select("record_id", F.col("activity").alias("actual"),
                       F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"),
                       vector_to_array("probability").alias("probabilities"))


# Reference SQL (DuckDB) of the sliding segments over gap-free series.
SENSOR_SEGMENTS_SQL = """
WITH s AS (SELECT DISTINCT record_id, channel, t, value FROM sensor_samples),
g AS (SELECT record_id, channel, count(*) AS n,
             count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS ok,
             min(t) AS t0, max(t) AS t1, list(value::DOUBLE ORDER BY t) AS vals
      FROM s GROUP BY record_id, channel),
whole AS (SELECT * FROM g WHERE n = 128 AND ok = 128 AND t0 = 0 AND t1 = 127),
w AS (SELECT record_id, channel, unnest(range(0, 97, 16)) AS start, vals FROM whole)
SELECT record_id, channel, CAST(start AS INTEGER) AS start, list_slice(vals, start + 1, start + 32) AS "values",
       list_avg(list_slice(vals, start + 1, start + 32)) AS mean
FROM w
"""

RESAMPLE_SERIES_SQL = """
WITH s AS (SELECT DISTINCT record_id, channel, t, value FROM sensor_samples),
g AS (SELECT record_id, channel,
             list(value::DOUBLE ORDER BY t) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS v
      FROM s GROUP BY record_id, channel),
k AS (SELECT record_id, channel, v, len(v) AS n FROM g WHERE v IS NOT NULL AND len(v) > 0)
SELECT record_id, channel, CAST(n AS INTEGER) AS n_valid,
       CASE WHEN n >= 10 THEN list_transform(range(10), lambda i: v[CAST(floor(i * n / 10) AS BIGINT) + 1])
            ELSE list_concat(v, list_transform(range(10 - n), lambda i: v[n])) END AS "values"
FROM k
"""


def recording_steps(spark: SparkSession, root: str) -> DataFrame:
    """Labelled recordings whose nine channels are complete, as one series of steps:
    the nine values of the first position, of the second and so on."""
    labels = read_table(spark, root, "sensor_records").where(F.col("activity").isNotNull()).select(
        "record_id", F.col("activity").alias("label")).dropDuplicates(["record_id"])
    channels = complete(spark, root).groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct("channel", "values"))).alias("c")).where(F.size("c") == CHANNELS)
    positions = F.sequence(F.lit(0), F.lit(WINDOW - 1))
    steps = F.flatten(F.transform(positions, lambda t: F.transform("c.values", lambda v: F.get(v, t))))
    return channels.join(labels, "record_id").select("record_id", "label", steps.alias("series"))


def activity_sequence_models(spark: SparkSession, root: str, states: int = 4) -> DataFrame:
    """Log likelihood of every test recording under one hidden-state sequence model per
    activity; the most likely one is the prediction."""
    data = recording_steps(spark, root).withColumn("is_test", holdout_flag(SEED, 5, 1, "record_id")).persist()
    models = markov.fit_models(data.where(~F.col("is_test")), WINDOW, states)
    scored = markov.score_models(data.where("is_test"), models, WINDOW)
    best = F.array_max(F.transform("scores.log_likelihood", lambda v: v))
    first = F.array_position("scores.log_likelihood", best) - 1  # the scores are in order of names
    return scored.select("record_id", F.col("label").alias("activity"), first.alias("first"), F.posexplode("scores").alias("i", "s")).select(
        "record_id", "activity", "s.candidate", "s.log_likelihood", (F.col("i") == F.col("first")).alias("predicted"))
