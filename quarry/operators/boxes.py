"""Detection post-processing: decoding raw detector rows into pixel boxes,
greedy non-maximum suppression and region selection.

Suppression is sequential within a frame, so each frame's boxes are
gathered (a frame holds at most the detector's per-image output) and
folded in score order with a native ``aggregate``; frames spread across
tasks by ``frame_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode(raw: DataFrame, class_names: Sequence[str], threshold: float) -> DataFrame:
    """Arg-max class (lowest index on ties), score = best class score x
    objectness, pixel box from relative centre and size truncated toward
    zero; keeps score > threshold."""
    best = F.array_max("class_scores")
    cls = (F.array_position("class_scores", best) - 1).cast("int")
    names = F.array(*[F.lit(n) for n in class_names])
    w, h = F.col("image_width").cast("double"), F.col("image_height").cast("double")
    out = raw.select(
        "frame_id", "box_id", "camera_id", "frame_ts", cls.alias("class"),
        (best * F.col("objectness")).alias("score"),
        ((F.col("cx") - F.col("bw") / 2) * w).cast("long").alias("x"),
        ((F.col("cy") - F.col("bh") / 2) * h).cast("long").alias("y"),
        (F.col("bw") * w).cast("long").alias("w"), (F.col("bh") * h).cast("long").alias("h"))
    out = out.withColumn("class_name", F.element_at(names, F.col("class") + 1))
    return out.where(F.col("score") > threshold)


def iou(a: Column, b: Column) -> Column:
    """Intersection over union of rectangles [x, x+w) x [y, y+h)."""
    iw = F.greatest(F.least(a["x"] + a["w"], b["x"] + b["w"]) - F.greatest(a["x"], b["x"]), F.lit(0))
    ih = F.greatest(F.least(a["y"] + a["h"], b["y"] + b["h"]) - F.greatest(a["y"], b["y"]), F.lit(0))
    inter = (iw * ih).cast("double")
    union = (a["w"] * a["h"] + b["w"] * b["h"]).cast("double") - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def suppress(boxes: DataFrame, threshold: float, key: str = "frame_id") -> DataFrame:
    """Greedy non-maximum suppression across classes: visit boxes by score
    descending (ties by box id); keep a box unless it overlaps a kept box
    with IoU > threshold."""
    cols = [c for c in boxes.columns if c != key]
    item = F.struct((-F.col("score")).alias("__neg"), F.col("box_id").alias("__bid"), *[F.col(c) for c in cols])
    g = boxes.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("bs"))
    empty = F.filter("bs", lambda b: F.lit(False))
    kept = F.aggregate("bs", empty, lambda acc, b: F.when(
        F.exists(acc, lambda k: iou(k, b) > threshold), acc).otherwise(F.concat(acc, F.array(b))))
    return g.select(key, F.explode(kept).alias("b")).select(key, *[F.col("b")[c].alias(c) for c in cols])
