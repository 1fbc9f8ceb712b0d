"""Small building blocks shared by operators: size-checked broadcast,
deduplication on a key, distributed global ranking and prefix sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the
    join to the planner (sort-merge with AQE skew splitting)."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def dedupe(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key.  Used where rows equal in the key are copies."""
    return df.dropDuplicates(list(keys))


def global_row_number(df: DataFrame, order: Sequence[Column], bucket_expr: Column,
                      buckets: int = 64, name: str = "rn") -> DataFrame:
    """Row number (from 1) over the whole table in ``order`` without a
    single-task window.

    Rows are cut into contiguous ranges of ``bucket_expr`` (the leading sort
    key, as a double oriented so that ascending matches ``order``), each range
    is numbered by its own window task, and a small table of range sizes gives
    every range its offset.  Ties of the leading key stay in one range, so the
    result equals a single ``row_number`` over ``order``.
    """
    keyed = df.withColumn("__bk", bucket_expr.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(v for v in keyed.approxQuantile("__bk", probs, 0.001) if v is not None))
    bucket = F.lit(0)
    for i, c in enumerate(cuts):
        bucket = F.when(F.col("__bk") > F.lit(c), F.lit(i + 1)).otherwise(bucket)
    keyed = keyed.withColumn("__b", F.when(F.col("__bk").isNull(), F.lit(len(cuts) + 1)).otherwise(bucket))
    sizes = keyed.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off", F.coalesce(F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))).select("__b", "__off")
    w = Window.partitionBy("__b").orderBy(*order)
    out = (keyed.withColumn("__rn", F.row_number().over(w))
           .join(F.broadcast(offsets), "__b")
           .withColumn(name, (F.col("__rn") + F.col("__off")).cast("long")))
    return out.drop("__bk", "__b", "__rn", "__off")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Best ``n`` rows per key by ``order`` (planned as a window group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def join_single_rows(*frames: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side (equi-join on a constant key)."""
    out = frames[0].withColumn("__one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("__one", F.lit(1)), "__one")
    return out.drop("__one")


def ranked_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], bucket: Column,
                  name: str = "rn") -> DataFrame:
    """Row number per ``partition`` in ``order`` when a partition may be huge.

    ``bucket`` must be an integer expression that never decreases along
    ``order`` (for example a hash prefix when ordering by the hash).  Each
    (partition, bucket) range is numbered by its own task and shifted by the
    sizes of the earlier ranges of its partition, read from a small table of
    range counts.
    """
    keyed = df.withColumn("__b", bucket)
    counts = keyed.groupBy(*partition, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*partition).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    out = (keyed.withColumn("__rn", F.row_number().over(Window.partitionBy(*partition, "__b").orderBy(*order)))
           .join(offsets, [*partition, "__b"])
           .withColumn(name, (F.col("__rn") + F.col("__off")).cast("long")))
    return out.drop("__b", "__rn", "__off")


def prefix_sums(df: DataFrame, key: str, value: str, buckets: int = 64) -> DataFrame:
    """Adds ``cum_hi`` (Σ value over rows with key <= this key) and ``cum_lo``
    (the same, exclusive) in ascending ``key`` order; keys must be unique.

    Rows are cut into key ranges by approximate quantiles; each range sums
    in its own window task and is shifted by the totals of the earlier
    ranges, read from a table of one row per range."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(v for v in df.approxQuantile(key, probs, 0.001) if v is not None))
    b = F.lit(0)
    for i, c in enumerate(cuts):
        b = F.when(F.col(key) > F.lit(c), F.lit(i + 1)).otherwise(b)
    keyed = df.withColumn("__b", b)
    totals = keyed.groupBy("__b").agg(F.sum(value).alias("__t"))
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))).select("__b", "__off")
    w = Window.partitionBy("__b").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = keyed.withColumn("__c", F.sum(value).over(w)).join(F.broadcast(offsets), "__b")
    out = out.withColumn("cum_hi", F.col("__c") + F.col("__off")).withColumn("cum_lo", F.col("cum_hi") - F.col(value))
    return out.drop("__b", "__c", "__off")


def weighted_draws(df: DataFrame, key: str, weight: str, draws: int, seed: int,
                   rows_per_bucket: int = 64) -> DataFrame:
    """``draws`` rows drawn with replacement, each with probability
    proportional to ``weight`` (rows with weight <= 0 or null never drawn).

    Draw j lands at u_j = W x (seeded hash of j) / 2^32 on the cumulative
    weight axis and picks the row whose [cum_lo, cum_hi) holds it.  The
    range lookup is an equi-join on fixed-width buckets of that axis (a row
    is listed under every bucket its interval touches), then a range filter,
    so no draw meets more than one bucket's rows.  Returns (draw, key)."""
    from quarry.functions.hashing import seeded_hash

    pos = df.where(F.col(weight) > 0).select(key, F.col(weight).cast("double").alias("__w"))
    cum = prefix_sums(pos, key, "__w").persist()
    agg = cum.agg(F.sum("__w").alias("W"), F.count(F.lit(1)).alias("n")).first()
    total, n = agg["W"], agg["n"]
    if not n or not total:
        return df.sparkSession.createDataFrame([], f"draw long, {key} {dict(df.dtypes)[key]}")
    width = total / max(1, n // rows_per_bucket)
    rows = cum.select(key, "cum_lo", "cum_hi", F.explode(F.sequence(
        F.floor(F.col("cum_lo") / width).cast("long"),
        F.greatest(F.floor(F.col("cum_lo") / width), F.ceil(F.col("cum_hi") / width) - 1).cast("long"))).alias("__bk"))
    u = F.lit(total) * seeded_hash(seed, "draw").cast("double") / F.lit(float(2 ** 32))
    d = df.sparkSession.range(draws).select(F.col("id").alias("draw")).withColumn("u", u) \
        .withColumn("__bk", F.floor(F.col("u") / width).cast("long"))
    hit = d.join(rows, "__bk").where((F.col("u") >= F.col("cum_lo")) & (F.col("u") < F.col("cum_hi")))
    return hit.select("draw", key)
