"""Mix sources to target weights, counted in words.

Each source has a budget of words.  A budget above the source's own size is met
by repeating it: every document is taken as often as the source fits in whole,
and some documents once more for the rest.

Which documents those are is decided by length alone.  Documents are counted by
source and exact length; an even share of every length is taken first, then a
bounded knapsack over the documents left picks the lengths that fill the last
words of the budget exactly, or as nearly as the lengths allow.  Within a length
the documents are drawn by a seeded hash of their id.

Only counts by length reach a Python task: their number is bounded by the
longest document, not by the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.common import ranked_within
from quarry.session import ensure_checkpoint_dir, ship_package

MOST_REPEATS = 3
KNAPSACK_WORDS = 20_000  # the knapsack fills at most this much of a budget, and half of it where the lengths allow


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space.  Null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: Sequence[str | None], cycle: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights that repeat ``cycle`` over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(cycle[i % len(cycle)]) for i, s in enumerate(ordered)}


def budgets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words for each source: all words shared by weight, at most ``most``
    times a source's size, what is above shared anew by weight among the rest."""
    fixed: dict[str | None, float] = {s: 0.0 for s in sizes if not sizes[s] or weights[s] <= 0}
    total = float(sum(sizes.values()))
    while free := [s for s in sizes if s not in fixed]:
        left, weight = total - sum(fixed.values()), sum(weights[s] for s in free)
        over = [s for s in free if left * weights[s] / weight > most * sizes[s]]
        if not over:
            return fixed | {s: left * weights[s] / weight for s in free}
        fixed |= {s: float(most * sizes[s]) for s in over}
    return fixed


def fill(goal: int, lengths: Sequence[int], counts: Sequence[int]) -> dict[int, int]:
    """How many documents of each length to take so that their words come as
    near to ``goal`` as any choice that does not exceed it.

    Bounded knapsack over sums 0 to ``goal``: for each sum that can be reached,
    the length that reached it first is kept, with as few copies as possible."""
    reached = np.zeros(goal + 1, dtype=bool)
    reached[0] = True
    by = np.zeros(goal + 1, dtype=np.int64)
    for length, count in zip(lengths, counts):
        if reached[goal]:
            break
        edge = np.flatnonzero(reached)
        for _ in range(count):
            edge = edge[edge + length <= goal] + length
            edge = edge[~reached[edge]]
            if not len(edge):
                break
            reached[edge] = True
            by[edge] = length
    at, taken = int(np.flatnonzero(reached)[-1]), {}
    while at:
        taken[int(by[at])] = taken.get(int(by[at]), 0) + 1
        at -= int(by[at])
    return taken


def choose_counts(goal: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Documents to take of each length (ascending) for ``goal`` words in all.

    An even share comes first: going up the lengths, the words taken keep up
    with the share of all words seen so far.  It leaves half a knapsack open, and
    less than the longest document besides.  The longest documents that fit cut
    that down to the knapsack's size, and the knapsack fills it."""
    total = int((lengths * counts).sum())
    if goal >= total:
        return counts.copy()
    even = max(0, goal - KNAPSACK_WORDS // 2)
    take, seen, words = counts * 0, 0, 0
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        if length:
            seen += length * count
            take[i] = min(count, (even * seen // total - words) // length)
            words += int(take[i]) * length
    left = goal - words
    for i in reversed(range(len(lengths))):
        if left <= KNAPSACK_WORDS:
            break
        if 0 < lengths[i] <= left:
            more = min(int(counts[i] - take[i]), left // int(lengths[i]))
            take[i] += more
            left -= more * int(lengths[i])
    spare = [i for i in reversed(range(len(lengths))) if 0 < lengths[i] <= left and take[i] < counts[i]]
    extra = fill(min(left, KNAPSACK_WORDS), [int(lengths[i]) for i in spare], [int(counts[i] - take[i]) for i in spare])
    return take + np.array([extra.get(int(x), 0) for x in lengths], dtype=take.dtype)


def mix_to_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), seed: int = 17, id_col: str = "doc_id",
                   source_col: str = "source", text_col: str = "text", with_rows: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's budget) and ``copies`` (how often
    the mix takes the document, 0 to 3); ``with_rows`` adds the row itself as the
    struct ``row``.

    Documents without words are never taken.  Null is a source of its own, the
    last in order.  Repeated rows are counted and drawn as rows of their own;
    among rows equal in id, source and size it is open which one is drawn.  Rows
    without an id are drawn by a hash of their text.  An empty table gives an empty result.  One row per source reaches the driver."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    source = F.col(source_col).cast("string")
    kept = ["row"] if with_rows else []
    drawn_by = F.when(F.col(id_col).isNull(), F.xxhash64(text_col, F.lit(seed))).otherwise(F.xxhash64(id_col, F.lit(seed)))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"), word_count(F.col(text_col)).alias("size"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("null")).alias("key"),  # a key that is never null
        F.shiftrightunsigned(drawn_by, 1).alias("draw"), *(F.struct(*docs.columns).alias(name) for name in kept)).checkpoint()
    by_length = rows.groupBy("key", "size").agg(F.first("source").alias("source"), F.count(F.lit(1)).alias("n")).checkpoint()
    totals = {r.source: int(r.words) for r in
              by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    target = budgets(totals, cycled_weights(list(totals), cycle))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        name = group["source"].iloc[0]
        name = None if pd.isna(name) else name
        size, goal = totals[name], target[name]
        whole = min(int(goal // size), MOST_REPEATS) if size else 0
        lengths, counts = group["size"].to_numpy(), group["n"].to_numpy()
        extra = choose_counts(round(goal - whole * size), lengths, counts) if size and whole < MOST_REPEATS else counts * 0
        return pd.DataFrame({"key": group["key"], "size": lengths, "source_size": size, "target": goal,
                             "whole": np.where(lengths > 0, whole, 0), "extra": np.where(lengths > 0, extra, 0)})

    chosen = by_length.groupBy("key").applyInPandas(
        choose, "key string, size long, source_size long, target double, whole long, extra long")
    ranked = ranked_within(rows, ["key", "size"], [F.col("draw"), F.col("doc_id")],
                           F.shiftright("draw", 51), name="rank")
    copies = F.col("whole") + (F.col("rank") <= F.col("extra")).cast("long")
    return ranked.join(chosen, ["key", "size"]).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), *kept)


def take_mix(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, also
    rows without an id and rows repeated under one id."""
    mixed = mix_to_weights(docs, cycle, seed, with_rows=True).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
