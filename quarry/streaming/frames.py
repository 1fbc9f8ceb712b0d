"""Streaming smoothing of per-frame class probabilities.

The smoothed value of a frame is the element-wise mean of its probabilities
and those of the ``size - 1`` frames before it in its feed (by ``seq``).
Frames arrive out of order, days late, so a late frame changes the
smoothing of up to ``size - 1`` frames already emitted after it.

Each micro-batch (``foreachBatch``):

1. appends its new frames to the feed history table (the per-feed state,
   written under ``history/batch=<id>/block=<seq block>`` so a retried
   batch rewrites only its own folder) and records its per-feed seq bounds;
2. reads the history blocks next to its frames (whole feeds only where a
   long gap could hide a neighbour) and finds every frame whose window
   holds a new frame (the new frames and the ``size - 1`` frames after each);
3. recomputes those frames and appends them to the results table tagged
   with the batch id.

The current result is the latest emission per (feed, seq), which equals the
batch computation over every frame received so far, however late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import SCHEMAS

HISTORY_SCHEMA = "stream_id string, seq bigint, frame_ts timestamp_ntz, probs array<double>"
BOUNDS_SCHEMA = "stream_id string, lo bigint, hi bigint"
# Seq positions per history partition.
SEQ_BLOCK = 4096
RESULT_SCHEMA = ("stream_id string, seq bigint, frame_ts timestamp_ntz, smoothed array<double>, predicted int, "
                 "batch bigint")


def smooth_rows(frames: DataFrame, size: int) -> DataFrame:
    """Trailing mean over the frame and the ``size - 1`` frames before it in
    its feed, and the arg-max (lowest index on ties)."""
    w = Window.partitionBy("stream_id").orderBy("seq").rowsBetween(-(size - 1), 0)
    win = frames.withColumn("__ps", F.collect_list("probs").over(w))
    width = F.size(F.col("probs"))
    mean = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.aggregate(
        "__ps", F.lit(0.0), lambda acc, p: acc + F.element_at(p, i + 1)) / F.size("__ps"))
    sm = win.withColumn("smoothed", mean)
    return sm.withColumn("predicted", (F.array_position("smoothed", F.array_max("smoothed")) - 1).cast("int")) \
        .drop("__ps")


def _affected(feed: DataFrame, new: DataFrame, batch_id: int, size: int) -> DataFrame:
    """Smooth the loaded feed rows and keep the new frames and the size - 1
    frames after each, tagged with the batch id."""
    feed = feed.withColumn("__rn", F.row_number().over(Window.partitionBy("stream_id").orderBy("seq")))
    smoothed = smooth_rows(feed, size)
    hits = smoothed.join(new.select("stream_id", "seq").withColumn("__new", F.lit(True)), ["stream_id", "seq"], "left")
    last_new = F.max(F.when(F.col("__new"), F.col("__rn"))).over(
        Window.partitionBy("stream_id").orderBy("__rn").rowsBetween(Window.unboundedPreceding, 0))
    affected = hits.withColumn("__last_new", last_new).where(F.col("__rn") - F.col("__last_new") < size)
    return affected.select("stream_id", "seq", "frame_ts", "smoothed", "predicted",
                           F.lit(batch_id).cast("long").alias("batch"))


def _process_batch(batch: DataFrame, batch_id: int, base: str, size: int, block_len: int) -> None:
    """One micro-batch: store its frames, then recompute the frames whose
    windows it changes.

    History is partitioned by ``block = seq // block_len``.  A batch reads
    only the blocks next to its frames (b - 1 .. b + 1), which hold the
    size - 1 frames before and after each new frame unless the feed has a
    gap longer than a block there; the per-feed seq bounds (a small table,
    one row per feed) tell when that can happen, and only those feeds are
    read whole.  The result is the same as smoothing each touched feed over
    its entire history."""
    spark = batch.sparkSession
    new = (batch.where(F.col("probs").isNotNull()).dropDuplicates(["stream_id", "seq"])
           .select("stream_id", "seq", "frame_ts", "probs")
           .withColumn("block", F.floor(F.col("seq") / block_len).cast("long"))).persist()
    new.write.mode("overwrite").partitionBy("block").parquet(os.path.join(base, "history", f"batch={batch_id}"))
    new.groupBy("stream_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")) \
        .write.mode("overwrite").parquet(os.path.join(base, "bounds", f"batch={batch_id}"))
    bounds = (spark.read.schema(BOUNDS_SCHEMA + ", batch bigint").parquet(os.path.join(base, "bounds"))
              .where(F.col("batch") <= batch_id).groupBy("stream_id")
              .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))

    history = (spark.read.schema(HISTORY_SCHEMA + ", batch bigint, block bigint")
               .parquet(os.path.join(base, "history")).where(F.col("batch") <= batch_id).drop("batch"))
    # The blocks next to this batch's frames: bounded by the batch's seq span.
    blocks = sorted({b + d for (b,) in new.select("block").distinct().collect() for d in (-1, 0, 1) if b + d >= 0})
    touched = new.select("stream_id").distinct()
    near = (history.where(F.col("block").isin(blocks)).join(touched, "stream_id", "left_semi")
            .dropDuplicates(["stream_id", "seq"]).persist())

    # A new frame is covered when its size - 1 predecessors and successors in
    # the loaded rows lie inside its own contiguous blocks, or the feed ends there.
    w = Window.partitionBy("stream_id").orderBy("seq")
    check = (near.withColumn("__p", F.lag("seq", size - 1).over(w)).withColumn("__n", F.lead("seq", size - 1).over(w))
             .join(new.select("stream_id", "seq", F.col("block").alias("__b")), ["stream_id", "seq"])
             .join(bounds, "stream_id"))
    lower, upper = (F.col("__b") - 1) * block_len, (F.col("__b") + 2) * block_len
    back_ok = F.when(F.col("__p").isNotNull(), F.col("__p") >= lower).otherwise(F.col("lo") >= lower)
    ahead_ok = F.when(F.col("__n").isNotNull(), F.col("__n") < upper).otherwise(F.col("hi") < upper)
    whole_feeds = check.where(~(back_ok & ahead_ok)).select("stream_id").distinct().persist()

    fast = _affected(near.join(whole_feeds, "stream_id", "left_anti").drop("block"), new, batch_id, size)
    slow_rows = (history.join(whole_feeds, "stream_id", "left_semi").dropDuplicates(["stream_id", "seq"])
                 .drop("block"))
    slow = _affected(slow_rows, new, batch_id, size)
    fast.unionByName(slow).write.mode("overwrite").parquet(os.path.join(base, "results", f"batch={batch_id}"))
    for df in (new, near, whole_feeds):
        df.unpersist()


def start_frame_smoothing(spark: SparkSession, landing: str, base: str, checkpoint: str, size: int = 8,
                          files_per_batch: int = 1, block_len: int = SEQ_BLOCK) -> StreamingQuery:
    """Smooth every landing file not yet processed (``availableNow``); the
    history and results tables live under ``base``."""
    stream = (spark.readStream.schema(SCHEMAS["frame_probs"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    return (stream.writeStream.foreachBatch(lambda df, bid: _process_batch(df, bid, base, size, block_len))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_smoothed(spark: SparkSession, base: str) -> DataFrame:
    """Latest emission per (stream_id, seq)."""
    res = spark.read.schema(RESULT_SCHEMA).parquet(os.path.join(base, "results"))
    latest = res.groupBy("stream_id", "seq").agg(
        F.max_by(F.struct("frame_ts", "smoothed", "predicted"), "batch").alias("r"))
    return latest.select("stream_id", "seq", "r.frame_ts", "r.smoothed", "r.predicted")
