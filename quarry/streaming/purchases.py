"""Streaming ingest of purchase lines.

Lines arrive as Parquet files in a landing folder.  A resent line (same
``purchase_id``) is an identical copy, so it carries the same ``ingested_at`` as
its first arrival.  The line table is partitioned by the month of arrival; a
micro-batch looks for copies only among stored lines of its own arrival times.  No state
is kept, and a line counts however late it comes.

A batch writes partitions of its own number and replaces them when it is run
again after a failure, so no line is lost or written twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import SCHEMAS

PURCHASE_LINE_COLUMNS = ["purchase_id", "basket_id", "user_id", "item_id", "quantity", "unit_price", "channel",
                         "purchased_at", "ingested_at"]
STORED_LINES = T.StructType([*SCHEMAS["purchases"].fields, T.StructField("arrival_month", T.DateType()), T.StructField("batch", T.LongType())])


def append_new_lines(sink: str):
    """The function that adds a micro-batch's new lines to the table at ``sink``."""
    def append(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        lines = (batch.dropDuplicates(["purchase_id"]).withColumn("channel", F.lower(F.trim("channel")))
                 .select(*PURCHASE_LINE_COLUMNS).withColumn("arrival_month", F.trunc("ingested_at", "month")))
        if number:  # the first batch makes the table
            times = lines.groupBy("arrival_month").agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).collect()
            near = [(F.col("arrival_month") == t.arrival_month) & F.col("ingested_at").between(t.lo, t.hi) for t in times]
            stored = spark.read.schema(STORED_LINES).parquet(sink).where(reduce(or_, near, F.lit(False)) & (F.col("batch") < number))
            lines = lines.join(stored.select("purchase_id"), "purchase_id", "left_anti")
        (lines.withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_month", "batch").parquet(sink))

    return append


def start_purchase_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Process every landing file not yet processed (``availableNow``) and add
    the new lines to the table at ``sink``."""
    raw = spark.readStream.schema(SCHEMAS["purchases"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (raw.writeStream.foreachBatch(append_new_lines(sink)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_line_table(spark: SparkSession, sink: str) -> DataFrame:
    """The lines stored so far."""
    return spark.read.schema(STORED_LINES).parquet(sink).select(*PURCHASE_LINE_COLUMNS)
