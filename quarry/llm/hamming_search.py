"""Exact nearest binary codes by multi-index hashing with growing search radii.

A 64-bit code is cut into ``SEGMENTS`` segments, and every code is filed under
each segment's value.  A query looks up its own value in one segment after the
other, then all values one bit away, then two, and so on.  After segment ``s`` at
radius ``r`` every code within ``SEGMENTS * r + s`` bits has been met: any other
differs in at least ``r + 1`` bits in the segments done and ``r`` in the rest.  The
query is done as soon as its k-th best verified distance lies within that bound.

The codes are dealt over blocks of bounded size.  Every block of queries meets
every block of codes, and only the k best of each meeting go on; the k best of
those are the answer.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, ship_package

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS
CODES = 32_768    # codes of one block
QUERIES = 1024    # queries of one block


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i is set if value i is above 0.  A missing
    value and values past the 64th count for nothing; a null vector has no code."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    bits = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(x > 0, F.call_function("shiftleft", one, i)).otherwise(zero))
    return F.aggregate(bits, zero, lambda a, b: a.bitwiseOR(b))


class SegmentIndex:
    """The codes of one block, filed by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.files = []
        for s in range(SEGMENTS):
            values = self.segment(codes, s)
            starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << WIDTH))])
            self.files.append((np.argsort(values, kind="stable"), starts))
        self.flips = [np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), r)], dtype=np.int64) for r in range(WIDTH + 1)]

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(WIDTH * s)) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, own_id: int, k: int) -> list[tuple[int, int]]:
        """(distance, id) of the k nearest codes of other ids, ties by smaller id."""
        met = self.ids == own_id
        k = min(k, int((~met).sum()))
        found, apart = [], np.zeros(BITS + 1, dtype=np.int64)  # places, and how many lie at each distance
        for radius in range(WIDTH + 1) if k else ():
            for s, (order, starts) in enumerate(self.files):
                values = int(self.segment(query, s)) ^ self.flips[radius]
                first, sizes = starts[values], starts[values + 1] - starts[values]
                first, sizes = first[sizes > 0], sizes[sizes > 0]
                places = order[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                places = places[~met[places]]
                met[places] = True
                found.append(places)
                apart += np.bincount(np.bitwise_count(self.codes[places] ^ query), minlength=BITS + 1)
                if apart[:SEGMENTS * radius + s + 1].sum() >= k:
                    every = np.concatenate(found)
                    distance = np.bitwise_count(self.codes[every] ^ query)
                    best = np.lexsort((self.ids[every], distance))[:k]
                    return list(zip(distance[best].tolist(), self.ids[every[best]].tolist()))
        return []


def _dealt(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """(name, members): the rows in blocks of about ``size``."""
    blocks = max(1, -(-rows.count() // size))
    return rows.groupBy(F.pmod(F.xxhash64("id", "code"), F.lit(blocks)).alias(name)).agg(
        F.collect_list(F.struct("id", "code")).alias(f"{name}_members")), blocks


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """(query_id, rank, id, distance): for every row of ``queries`` the ``k``
    rows of ``rows`` with the fewest differing bits, ties by smaller id.

    Rows with the query's own id are not among its results.  Rows without an id
    or code are left out; repeated rows count once.  With fewer than ``k`` other
    rows, all of them are returned."""
    ship_package(rows.sparkSession)
    ensure_checkpoint_dir(rows.sparkSession)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna().distinct().checkpoint()
    codes, blocks = _dealt(clean(rows), CODES, "block")
    asked, _ = _dealt(clean(queries), QUERIES, "asked")

    @F.arrow_udf("array<struct<query_id: bigint, id: bigint, distance: int>>")
    def search(own: pa.Array, asked: pa.Array) -> pa.Array:
        out = []
        for i in range(len(own)):
            (ids, values), (query_ids, query_codes) = (
                [side.slice(i, 1).flatten().field(f).to_numpy(zero_copy_only=False) for f in ("id", "code")] for side in (own, asked))
            index = SegmentIndex(values.view(np.uint64), ids)
            out.append([{"query_id": q, "id": other, "distance": d} for q, c in zip(query_ids.tolist(), query_codes.view(np.uint64))
                        for d, other in index.nearest(c, q, k)])
        return pa.array(out, type=pa.list_(pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("distance", pa.int32())])))

    meetings = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(codes, "block")
    best = meetings.select(F.explode(search("block_members", "asked_members")).alias("r")).select("r.*")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
