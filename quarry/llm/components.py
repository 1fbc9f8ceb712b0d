"""Connected components of a large link table, computed with joins only.

The link table is rewritten until every node points straight at the smallest
node of its component.  Each pass has two steps: every node hands its larger
neighbours to its smallest one, then every node hands its smaller neighbours
to the smallest of them.  The number of passes grows with the logarithm of
the longest chain, not with its length.  No component ever meets in one task
or on the driver: a hub's links are reduced by partial minima, and its join
partition is one that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _minima(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _digest(links: DataFrame) -> tuple:
    """A fingerprint of the link table: its row count and two hash sums."""
    h = F.xxhash64("u", "v")
    row = links.agg(F.count(F.lit(1)), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(h, 32))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable, the node itself included.
    Links with a null end and links of a node to itself add nothing; repeated
    links count once; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    table = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before = None
    while (now := _digest(table)) != before:
        before = now
        both = table.unionByName(table.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(_minima(both), "u").where(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        low = _minima(larger)
        smaller = larger.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        table = smaller.unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return table.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        table.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
