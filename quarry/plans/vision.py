"""Camera and video jobs: decoding detector output, suppressing overlapping
boxes, choosing plate-shaped regions, per-camera activity, and smoothing
per-frame class probabilities of video feeds.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_md5
from quarry.operators import boxes as B
from quarry.operators.common import dedupe, global_row_number, ranked_within
from quarry.operators.motion import BINS, BLOCK, motion_histograms
from quarry.session import scratch_path
from quarry.sources.tables import read_table

# Detector classes, in the order of the score vector.
CLASS_NAMES = ["person", "bicycle", "car", "dog"]
SCORE_THRESHOLD = 0.5
IOU_THRESHOLD = 0.4


def decoded(spark: SparkSession, root: str) -> DataFrame:
    raw = dedupe(read_table(spark, root, "detections"), "frame_id", "box_id")
    return B.decode(raw, CLASS_NAMES, SCORE_THRESHOLD)


def decode_detections(spark: SparkSession, root: str) -> DataFrame:
    """Pixel boxes with class and score above the threshold."""
    return decoded(spark, root).select("frame_id", "box_id", "class", "class_name", "score", "x", "y", "w", "h")


def kept_boxes(spark: SparkSession, root: str) -> DataFrame:
    d = decoded(spark, root).select("frame_id", "box_id", "class", "class_name", "score", "x", "y", "w", "h",
                                     "camera_id", "frame_ts")
    return B.suppress(d, IOU_THRESHOLD)


def suppress_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Boxes kept by greedy non-maximum suppression per frame, across classes."""
    return kept_boxes(spark, root).select("frame_id", "box_id", "class", "score", "x", "y", "w", "h")


def select_regions(spark: SparkSession, root: str, top: int = 5, lo: float = 4.0, hi: float = 5.0) -> DataFrame:
    """Per frame, of the ``top`` largest boxes, the largest with w/h in [lo, hi]."""
    d = decoded(spark, root).withColumn("area", F.col("w") * F.col("h"))
    w = Window.partitionBy("frame_id").orderBy(F.col("area").desc(), F.col("box_id"))
    d = d.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
    d = d.withColumn("ratio", F.when(F.col("h") != 0, F.col("w") / F.col("h")))
    d = d.where(F.col("ratio").between(lo, hi))
    d = d.withColumn("p", F.row_number().over(w)).where(F.col("p") == 1)
    return d.select("frame_id", "box_id", "area", "ratio")


def camera_detection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept boxes, frames and mean score per camera, class and day, most active first."""
    k = kept_boxes(spark, root).withColumn("day", F.to_date("frame_ts"))
    out = k.groupBy("camera_id", "class_name", "day").agg(
        F.count(F.lit(1)).alias("boxes"), F.count_distinct("frame_id").alias("frames"), F.avg("score").alias("mean_score"))
    return out.orderBy(F.col("boxes").desc(), "camera_id", "class_name", "day")


def frame_positions(spark: SparkSession, root: str) -> DataFrame:
    """Frames with usable probabilities, numbered per feed in ``seq`` order.
    Numbering is distributed (ranges of ``seq`` per feed), so one busy feed
    is not one task."""
    f = dedupe(read_table(spark, root, "frame_probs").where(F.col("probs").isNotNull()), "stream_id", "seq")
    return ranked_within(f, ["stream_id"], [F.col("seq")], F.floor(F.col("seq") / 4096).cast("long"), name="rn")


def trailing_smooth(frames: DataFrame, size: int) -> DataFrame:
    """Element-wise mean of each frame's probabilities and those of the
    ``size - 1`` frames before it (fewer at the start), then the arg-max.

    Each frame is joined to its predecessors by (feed, row number): an
    equi-join on unique keys with a fixed fan-out of ``size``, no window over
    a whole feed."""
    src = frames.select("stream_id", "rn", "probs").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(size - 1)))) \
        .withColumn("rn", F.col("rn") + F.col("k"))
    grp = src.groupBy("stream_id", "rn").agg(F.collect_list("probs").alias("ps"))
    width = F.size(F.element_at("ps", 1))
    mean = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.aggregate(
        "ps", F.lit(0.0), lambda acc, p: acc + F.element_at(p, i + 1)) / F.size("ps"))
    sm = frames.join(grp, ["stream_id", "rn"]).withColumn("smoothed", mean)
    return sm.withColumn("predicted", (F.array_position("smoothed", F.array_max("smoothed")) - 1).cast("int"))


def smooth_predictions(spark: SparkSession, root: str, size: int = 8) -> DataFrame:
    """Trailing-mean smoothing of class probabilities per feed, the predicted
    class, and whether it changed from the previous frame."""
    sm = trailing_smooth(frame_positions(spark, root), size).persist()
    prev = sm.select("stream_id", (F.col("rn") + 1).alias("rn"), F.col("predicted").alias("prev_pred"))
    out = sm.join(prev, ["stream_id", "rn"], "left")
    return out.select("stream_id", "seq", "smoothed", "predicted",
                      F.coalesce(F.col("predicted") != F.col("prev_pred"), F.lit(False)).alias("changed"))


# Reference SQL (DuckDB) of the decoded boxes and the region pick over the raw table.
DECODE_DETECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM detections),
s AS (SELECT *, list_max(class_scores) AS best FROM d),
c AS (SELECT *, CAST(list_position(class_scores, best) - 1 AS INTEGER) AS cls FROM s)
SELECT frame_id, box_id, cls AS class, ['person', 'bicycle', 'car', 'dog'][cls + 1] AS class_name,
       best * objectness AS score,
       CAST(trunc((cx - bw / 2) * image_width) AS BIGINT) AS x, CAST(trunc((cy - bh / 2) * image_height) AS BIGINT) AS y,
       CAST(trunc(bw * image_width) AS BIGINT) AS w, CAST(trunc(bh * image_height) AS BIGINT) AS h
FROM c WHERE best * objectness > 0.5
"""

SELECT_REGIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM detections),
s AS (SELECT *, list_max(class_scores) AS best FROM d),
b AS (SELECT frame_id, box_id, CAST(trunc(bw * image_width) AS BIGINT) AS w, CAST(trunc(bh * image_height) AS BIGINT) AS h
      FROM s WHERE best * objectness > 0.5),
top5 AS (SELECT *, w * h AS area, row_number() OVER (PARTITION BY frame_id ORDER BY w * h DESC, box_id) AS r FROM b),
ok AS (SELECT *, w / h::DOUBLE AS ratio FROM top5 WHERE r <= 5 AND h <> 0 AND w / h::DOUBLE BETWEEN 4 AND 5),
pick AS (SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY area DESC, box_id) AS p FROM ok)
SELECT frame_id, box_id, area, ratio FROM pick WHERE p = 1
"""

SMOOTH_PREDICTIONS_SQL = """
WITH f AS (SELECT DISTINCT stream_id, seq, probs FROM frame_probs WHERE probs IS NOT NULL),
w AS (SELECT stream_id, seq,
             list(probs) OVER (PARTITION BY stream_id ORDER BY seq ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS ps
      FROM f),
m AS (SELECT stream_id, seq,
             list_transform(range(len(ps[1])), lambda i: list_avg(list_transform(ps, lambda p: p[i + 1]))) AS smoothed
      FROM w),
p AS (SELECT *, CAST(list_position(smoothed, list_max(smoothed)) - 1 AS INTEGER) AS predicted FROM m)
SELECT stream_id, seq, smoothed, predicted,
       coalesce(predicted <> lag(predicted) OVER (PARTITION BY stream_id ORDER BY seq), false) AS changed
FROM p
"""


def visual_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Clips, frames, images or points, each once."""
    return dedupe(read_table(spark, root, "visual_records").where(F.col("kind") == kind), "media_id", "pos")


def orientation_histograms(spark: SparkSession, root: str) -> DataFrame:
    """How each clip moves: direction histograms per cell and block, averaged over its
    frames.  Frames without motion data, or with data of another size, are left out."""
    pixels = F.col("width") * F.col("height")
    frames = visual_records(spark, root, "frame").where((F.size("flow_x") == pixels) & (F.size("flow_y") == pixels) & (pixels > 0))
    values = frames.select("media_id", F.explode(motion_histograms("width", "height", "flow_x", "flow_y")).alias("v"))
    return values.groupBy(F.col("media_id").alias("clip_id"), "v.block_y", "v.block_x", "v.cell", "v.bin").agg(F.avg("v.value").alias("value"))


def _first_groups(groups: DataFrame, share: float) -> DataFrame:
    """The first ``share`` of the groups, rounded down, in the order of a seeded hash."""
    hashed = groups.withColumn("h", seeded_md5(42, "group_id"))
    ranked = global_row_number(hashed, [F.col("h"), F.col("group_id")], F.conv(F.substring("h", 1, 8), 16, 10).cast("double"), name="place").persist()
    return ranked.where(F.col("place") <= int(share * ranked.count() + 1e-9)).select("group_id")


def _dense(value_at: Column, size: int) -> Column:
    """A vector from a map of places to values; missing places are 0."""
    return array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.try_element_at(value_at, i), F.lit(0.0))))


def action_recognition(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted action of clips from groups that the classifier never saw.

    The folder ``out`` receives the predictions and their confusion matrix."""
    base = out or scratch_path(spark, "actions")
    clips = visual_records(spark, root, "clip").where("label is not null").select(F.col("media_id").alias("clip_id"), "group_id", "label")
    moves = orientation_histograms(spark, root).persist()
    far_y, far_x = moves.agg(F.max("block_y"), F.max("block_x")).first()
    schema = "clip_id long, action string, predicted string"
    if far_y is None:
        return spark.createDataFrame([], schema)
    place = ((F.col("block_y") * (far_x + 1) + F.col("block_x")) * BLOCK ** 2 + F.col("cell")) * BINS + F.col("bin")
    rows = moves.groupBy("clip_id").agg(F.map_from_entries(F.collect_list(F.struct(place.alias("i"), "value"))).alias("m")).join(clips, "clip_id")
    rows = rows.select("clip_id", "group_id", "label", _dense(F.col("m"), (far_y + 1) * (far_x + 1) * BLOCK ** 2 * BINS).alias("features")).persist()
    train_groups = _first_groups(rows.select("group_id").distinct(), 0.8)
    train = rows.join(train_groups, "group_id", "left_semi")
    actions = sorted(r.label for r in train.select("label").distinct().collect())  # the actions are a short list
    if not actions:
        return spark.createDataFrame([], schema)
    number = F.array_position(F.array(*map(F.lit, actions)), F.col("label")) - 1
    test = rows.join(train_groups, "group_id", "left_anti")
    if len(actions) == 1:
        found = test.withColumn("prediction", F.lit(0))
    else:
        found = LogisticRegression(regParam=0.01, labelCol="y", family="multinomial").fit(train.withColumn("y", number.cast("double"))).transform(test)
    predicted = F.element_at(F.array(*map(F.lit, actions)), F.col("prediction").cast("int") + 1)
    found.select("clip_id", F.col("label").alias("action"), predicted.alias("predicted")).write.mode("overwrite").parquet(os.path.join(base, "predictions"))
    result = spark.read.parquet(os.path.join(base, "predictions"))
    result.groupBy("action", "predicted").agg(F.count(F.lit(1)).alias("clips")).write.mode("overwrite").parquet(os.path.join(base, "confusion"))
    return result
