"""Put rows into shards by descending a weighted tree of regions, racks and shards.

At every level the row draws a number for each child from a hash of its key and
the child's name; a child with twice the weight wins twice as often.  Only the
key and the tree decide, so any process finds a row's shard without a lookup
table.

A child's draw does not depend on its siblings.  When a weight changes, rows
move only into or out of the subtree that holds it; everything else stays.
``with_new_region`` adds a shard as a region of its own: rows then move into the
new shard only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One shard: region, rack, shard number and weight.
Leaf = tuple[int, int, int, float]


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Leaf]:
    """Shards 0 to ``shards - 1`` of weight 1, filling racks and regions in order."""
    return [(s // (per_rack * racks_per_region), s // per_rack, s, 1.0) for s in range(shards)]


def with_new_region(tree: Sequence[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, which stands in a region and rack of its own."""
    region, rack, shard = (max(leaf[i] for leaf in tree) + 1 for i in range(3))
    return [*tree, (region, rack, shard, weight)]


def _winner(key: Column, level: int, weights: dict[int, float]) -> Column:
    """The child with the smallest exponential draw, -ln(u) / weight."""
    def draw(child: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11)
        return -F.log((bits.cast("double") + 0.5) / F.lit(float(2 ** 53))) / F.lit(weight)

    live = {c: w for c, w in weights.items() if w > 0}
    if len(live) == 1:
        return F.lit(next(iter(live)))
    return F.least(*(F.struct(draw(c, w).alias("draw"), F.lit(c).alias("child")) for c, w in sorted(live.items())))["child"]


def shard_column(key: Column, tree: Sequence[Leaf]) -> Column:
    """The shard of ``key`` (int).  Rows without a key share one shard."""
    def descend(leaves: Sequence[Leaf], level: int) -> Column:
        weights: dict[int, float] = {}
        for leaf in leaves:
            weights[leaf[level]] = weights.get(leaf[level], 0.0) + leaf[3]
        chosen = _winner(key, level, weights)
        if level == 2:
            return chosen
        live = sorted(c for c, w in weights.items() if w > 0)
        below = {c: descend([x for x in leaves if x[level] == c], level + 1) for c in live}
        out = below[live[-1]]
        for c in live[:-1]:
            out = F.when(chosen == c, below[c]).otherwise(out)
        return out

    if not any(leaf[3] > 0 for leaf in tree):
        raise ValueError("the tree has no shard with a weight above 0")
    return descend(tree, 0).cast("int")


def assign_shards(docs: DataFrame, tree: Sequence[Leaf], id_col: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name``, computed in place without a shuffle.
    A column already called ``name`` is replaced."""
    return docs.withColumn(name, shard_column(F.col(id_col), tree))


def number_slots(rows: DataFrame, id_col: str, ranges: int = 1024, shard: str = "shard", name: str = "slot") -> DataFrame:
    """``rows`` with a gapless position from 0 within their shard.

    Rows stand in the order of a hash of their id.  Each shard is cut into
    ``ranges`` hash ranges; a range is numbered by itself and shifted by the
    sizes of the ranges before it, so no task orders a whole shard.  Rows that
    share an id stand next to each other; among rows equal in every column the
    order is open."""
    others = [c for c in rows.columns if c not in (id_col, shard, name)]
    spread = F.shiftrightunsigned(F.xxhash64(id_col, F.lit(3)), 1)
    cut = rows.withColumn("__h", spread).withColumn("__r", F.floor(F.col("__h") / (2.0 ** 63 / ranges)).cast("int"))
    sizes = cut.groupBy(shard, "__r").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(shard).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "__r", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy(shard, "__r").orderBy("__h", id_col, *others))
    return (cut.withColumn("__place", place).join(starts, [shard, "__r"])
            .withColumn(name, F.col("__start") + F.col("__place") - 1).drop("__h", "__r", "__place", "__start"))
