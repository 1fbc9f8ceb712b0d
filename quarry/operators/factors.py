"""Top-n scoring from latent factors without materialising user x item.

Users (with the array of items they have already seen) and items are hashed
into blocks; each (user block, item block) cell computes the scores of some
users at a time with a NumPy product, masks seen items, and keeps a local top-n
per user.
Only ``users x n x item blocks`` rows reach the final ranking shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.pairwise import _blocks, _stack

TARGET_CELL_ROWS = 4096
SCORES_AT_ONCE = 1 << 19  # of a cell


def best_unseen(scores: np.ndarray, items: np.ndarray, seen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``n`` highest scores of each row, best first, ties to the smaller
    item.  ``items`` are the columns' ids in ascending order; ``seen`` has the ids that do not
    count for each row, which become NaN in ``scores``."""
    sizes = [0 if s is None else len(s) for s in seen]
    if any(sizes):
        row, ids = np.repeat(np.arange(len(scores)), sizes), np.concatenate([s for s in seen if s is not None])
        column = np.minimum(np.searchsorted(items, ids), len(items) - 1)
        known = items[column] == ids
        scores[row[known], column[known]] = np.nan
    lowest = np.full(len(scores), -np.inf)
    if n < len(items):  # NaN sorts last, so it is no limit unless fewer than n are left
        limit = -np.partition(-scores, n - 1, axis=1)[:, n - 1]
        lowest = np.where(np.isnan(limit), lowest, limit)
    row, column = np.nonzero(scores >= lowest[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[kept], column[kept]


def best_in_cell(udf: pd.DataFrame, idf: pd.DataFrame, offset: float, n: int) -> pd.DataFrame:
    """The ``n`` best unseen items of ``idf`` for each user of ``udf``."""
    if len(udf) == 0 or len(idf) == 0:
        return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
    idf = idf.sort_values("item_id")
    users, items, item_factors, item_biases = udf["user_id"].to_numpy(), idf["item_id"].to_numpy(), _stack(idf["w"]).T, idf["c"].to_numpy()
    found, step = [], max(1, SCORES_AT_ONCE // len(items))
    for start in range(0, len(users), step):
        own = udf.iloc[start:start + step]
        scores = _stack(own["v"]) @ item_factors
        scores += offset
        scores += own["b"].to_numpy()[:, None]
        scores += item_biases
        row, column = best_unseen(scores, items, own["seen"].to_numpy(), n)
        found.append((users[start + row], items[column], scores[row, column]))
    return pd.DataFrame(dict(zip(("user_id", "item_id", "score"), map(np.concatenate, zip(*found)))))


def top_dot_products(users: DataFrame, items: DataFrame, seen: DataFrame, offset: float, n: int,
                     user_bias: str = "bu", item_bias: str = "bi",
                     target_cell_rows: int = TARGET_CELL_ROWS) -> DataFrame:
    """``offset + b_u + b_i + p_u·q_i`` for unseen items, top ``n`` per user
    (ties to the smaller item id).  ``users``: (user_id, uf, bu);
    ``items``: (item_id, if, bi); ``seen``: (user_id, item_id)."""
    seen_sets = seen.groupBy("user_id").agg(F.collect_set("item_id").alias("seen"))
    u = users.join(seen_sets, "user_id", "left")
    bq, bc = _blocks(u.count(), target_cell_rows), _blocks(items.count(), target_cell_rows)
    ub = (u.select("user_id", F.col("uf").alias("v"), F.col(user_bias).cast("double").alias("b"), "seen")
          .withColumn("__qb", F.pmod(F.xxhash64("user_id"), F.lit(bq)))
          .withColumn("__cb", F.explode(F.sequence(F.lit(0), F.lit(bc - 1)))))
    ib = (items.select("item_id", F.col("if").alias("w"), F.col(item_bias).cast("double").alias("c"))
          .withColumn("__cb", F.pmod(F.xxhash64("item_id"), F.lit(bc)))
          .withColumn("__qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))))

    def cell(udf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        return best_in_cell(udf, idf, offset, n)

    local = ub.groupBy("__qb", "__cb").cogroup(ib.groupBy("__qb", "__cb")).applyInPandas(
        cell, "user_id long, item_id long, score double")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("user_id", "item_id", "score", F.col("rank").cast("int"))
