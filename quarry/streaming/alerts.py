"""Streaming detection alerts: decode every arriving detector box and append
confident person boxes to an alert table.  Stateless per row; the file sink
and checkpoint make the appends exactly-once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import boxes as B
from quarry.sources.tables import SCHEMAS

ALERT_CLASS = 0
ALERT_SCORE = 0.5
ALERT_COLUMNS = ["frame_id", "box_id", "camera_id", "frame_ts", "score", "x", "y", "w", "h"]


def alert_boxes(detections: DataFrame, class_names: list[str]) -> DataFrame:
    """Decoded boxes of the alert class scoring above the threshold (batch or stream)."""
    d = B.decode(detections, class_names, ALERT_SCORE)
    return d.where(F.col("class") == ALERT_CLASS).select(*ALERT_COLUMNS)


def start_alerts(spark: SparkSession, landing: str, sink: str, checkpoint: str, class_names: list[str],
                 files_per_batch: int = 1) -> StreamingQuery:
    stream = (spark.readStream.schema(SCHEMAS["detections"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    return (alert_boxes(stream, class_names).writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*ALERT_COLUMNS)
