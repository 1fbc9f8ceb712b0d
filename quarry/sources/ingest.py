"""Batch ingest and sinks: clean purchase lines with a quarantine table, a
delimited-text round trip with a declared schema, and a key-based merge of
rating events into a current-ratings table.

Every writer targets a fresh folder under the session's checkpoint folder
unless the caller names one.  Written tables are read back, so the returned
DataFrame's lineage starts at the written files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.common import bounded_broadcast, dedupe
from quarry.session import scratch_path
from quarry.sources.tables import read_table

CLEAN_PURCHASE_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()), T.StructField("basket_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("unit_price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()), T.StructField("channel", T.StringType()),
    T.StructField("purchased_at", T.TimestampNTZType()), T.StructField("purchase_date", T.DateType()),
])
CLEAN_PURCHASE_COLUMNS = [f.name for f in CLEAN_PURCHASE_SCHEMA.fields]


def purchase_line_reasons(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``reason``: why a line is unusable (null when it is good).

    The catalogue check is a left join with a flag column; the catalogue is
    broadcast only after its row count is checked.
    """
    known = bounded_broadcast(products.select("item_id").distinct().withColumn("__known", F.lit(True)))
    j = lines.join(known, "item_id", "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null user_id"))
              .when(F.col("quantity").isNull(), F.lit("null quantity"))
              .when(F.col("unit_price").isNull(), F.lit("null unit_price"))
              .when(F.col("quantity") == 0, F.lit("zero quantity"))
              .when(F.col("unit_price") < 0, F.lit("negative unit_price"))
              .when(F.col("__known").isNull(), F.lit("unknown item_id")))
    return j.withColumn("reason", reason).drop("__known")


def clean_purchase_lines(good: DataFrame) -> DataFrame:
    return good.select(
        "purchase_id", "basket_id", "user_id", "item_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("amount"),
        F.lower(F.trim("channel")).alias("channel"), "purchased_at",
        F.to_date("purchased_at").alias("purchase_date"))


def purchases_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raw purchase lines into a clean table partitioned by purchase date.

    Resent lines count once; bad lines go to ``<out>/quarantine`` with a
    reason.  Both tables are written with ``overwrite`` into ``out`` (a
    fresh folder by default), so a rerun replaces rather than appends.
    """
    base = out or scratch_path(spark, "purchases_ingest")
    lines = dedupe(read_table(spark, root, "purchases"), "purchase_id")
    flagged = purchase_line_reasons(lines, read_table(spark, root, "products"))
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    clean = clean_purchase_lines(flagged.where(F.col("reason").isNull()))
    clean_path = os.path.join(base, "lines")
    clean.write.mode("overwrite").partitionBy("purchase_date").parquet(clean_path)
    return spark.read.schema(CLEAN_PURCHASE_SCHEMA).parquet(clean_path).select(*CLEAN_PURCHASE_COLUMNS)


# Delimited-text layout of exported purchase lines.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_delimited(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text with a declared schema, dropping malformed lines."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "DROPMALFORMED").csv(path)


def purchases_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the clean purchase lines as semicolon-separated text and read
    them back with the declared schema."""
    base = out or scratch_path(spark, "purchases_csv")
    clean = purchases_ingest(spark, root, os.path.join(base, "ingest"))
    text_path = os.path.join(base, "text")
    write_delimited(clean, text_path)
    return read_delimited(spark, text_path, CLEAN_PURCHASE_SCHEMA)


# Current-ratings table: the public columns and the ids merged so far.
CURRENT_RATINGS_SCHEMA = ("user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz, rating_id bigint, "
                          "rating_ids array<bigint>")


def _latest(df: DataFrame) -> DataFrame:
    """One row per pair: the latest (rated_at, rating_id) rating and the set of ids."""
    newest = F.max(F.struct("rated_at", "rating_id", "rating"))
    return df.groupBy("user_id", "item_id").agg(
        newest.alias("n"), F.array_distinct(F.flatten(F.collect_list("rating_ids"))).alias("rating_ids")) \
        .select("user_id", "item_id", "n.rating", "n.rated_at", "n.rating_id", F.array_sort("rating_ids").alias("rating_ids"))


def merge_ratings(current: DataFrame | None, events: DataFrame) -> DataFrame:
    """Merge rating events into the current table by (user_id, item_id).

    A pair's row is replaced only by a newer rating (later ``rated_at``, then
    larger ``rating_id``); new pairs are inserted; the ids seen per pair are
    united, so a resent event counts once whichever batch it arrives in.
    The result does not depend on how events are split into batches or on
    their order.
    """
    incoming = events.where(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating", "rated_at", "rating_id", F.array("rating_id").alias("rating_ids"))
    if current is None:
        return _latest(incoming)
    return _latest(current.select(*incoming.columns).unionByName(incoming))


def current_ratings_view(table: DataFrame) -> DataFrame:
    return table.select("user_id", "item_id", "rating", "rated_at", "rating_id",
                        F.size("rating_ids").cast("long").alias("rating_count"))


def upsert_ratings(spark: SparkSession, table_path: str | None, events: DataFrame, out: str) -> DataFrame:
    """Merge ``events`` into the table stored at ``table_path`` (none yet when
    null) and write the new version to ``out``; returns the new version."""
    current = spark.read.schema(CURRENT_RATINGS_SCHEMA).parquet(table_path) if table_path else None
    merge_ratings(current, events).write.mode("overwrite").parquet(out)
    return spark.read.schema(CURRENT_RATINGS_SCHEMA).parquet(out)


def ratings_upsert(spark: SparkSession, root: str, batches: int = 3, out: str | None = None) -> DataFrame:
    """Apply the rating events in ``batches`` arrival batches (hash of the
    rating id), each merged into the current-ratings table, which is written
    as a new version per batch."""
    base = out or scratch_path(spark, "current_ratings")
    events = read_table(spark, root, "ratings")
    batch_of = F.pmod(F.xxhash64("rating_id"), F.lit(batches))
    path = None
    for b in range(batches):
        nxt = os.path.join(base, f"version={b + 1}")
        upsert_ratings(spark, path, events.where(batch_of == b), nxt)
        path = nxt
    return current_ratings_view(spark.read.schema(CURRENT_RATINGS_SCHEMA).parquet(path))


# Reference SQL (DuckDB) of the clean purchase lines and of the current
# ratings, over the raw tables registered as views.
CLEAN_PURCHASES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchases)
SELECT purchase_id, basket_id, user_id, item_id, quantity, unit_price, quantity * unit_price AS amount,
       lower(trim(channel)) AS channel, purchased_at, CAST(purchased_at AS DATE) AS purchase_date
FROM l
WHERE user_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND quantity <> 0
  AND unit_price >= 0 AND item_id IN (SELECT item_id FROM products)
"""

CURRENT_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) AS rk,
                  count(*) OVER (PARTITION BY user_id, item_id) AS n FROM r)
SELECT user_id, item_id, rating, rated_at, rating_id, n AS rating_count FROM ranked WHERE rk = 1
"""
