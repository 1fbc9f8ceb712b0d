"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups.  Links are found by the pigeonhole principle: the
fingerprint is cut into ``BLOCKS`` blocks, so a close pair agrees in all but
``max_bits`` of them.  Fingerprints meet only where such a choice of blocks is
equal, and their distance is then verified.

The work follows the number of *different* fingerprints: exact copies share
one and never meet each other.  Inside a meeting point no pairs are listed.
Each member is joined to the smallest member it is connected to, and a meeting
point with many members is cut into slices that meet two by two, so no task
holds more than two slices.

Null and empty texts have no shingle; their fingerprint is zero and links like
any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components
from quarry.session import ensure_checkpoint_dir

SEED = 42
BLOCKS = 6
SLICE = 4096  # fingerprints of one meeting point that one task compares with as many others
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text: bit i is set if it is set in more than
    half of the shingles' XXH64 values, repeated shingles counted."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(r), SEED) for r in rows], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int = 3) -> Column:
    """The fingerprint of the text column as a signed 64-bit integer."""
    @F.arrow_udf(T.LongType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype="<u8").view("<i8"))

    return prints(F.col(text).cast("string"))


def _blocks() -> list[int]:
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def meeting_keys(fp: Column, max_bits: int) -> Column:
    """An array of (choice, bits): the fingerprint cut down to each choice of
    ``BLOCKS - max_bits`` blocks.  Two fingerprints within ``max_bits`` bits
    share at least one entry."""
    masks = [sum(c) for c in combinations(_blocks(), BLOCKS - max_bits)]
    return F.array(*(F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(masks)))


def join_close(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly the members reachable from each other over
    steps of at most ``max_bits`` bits: one link per member, to the member its
    cluster was started from."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        start, left = left[0], left[1:]
        edge = [start]
        while len(edge) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for i in range(0, len(edge), 64):
                apart = np.bitwise_count(prints[edge[i:i + 64]][:, None] ^ prints[left][None, :])
                near |= (apart <= max_bits).any(axis=0)
            edge, left = left[near], left[~near]
            links += [(int(nodes[e]), int(nodes[start])) for e in edge]
    return links


def _links_column(members: str, max_bits: int) -> Column:
    link = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))

    @F.arrow_udf(link)
    def joined(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for batch in groups:
            flat, ends = batch.flatten(), np.cumsum(batch.value_lengths().to_numpy(zero_copy_only=False))
            prints = flat.field("fp").to_numpy(zero_copy_only=False).view("<u8")
            nodes = flat.field("node").to_numpy(zero_copy_only=False)
            found = [join_close(prints[a:b], nodes[a:b], max_bits) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.array([[{"a": a, "b": b} for a, b in g] for g in found], type=kind)

    return joined(F.col(members))


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links between the nodes of different fingerprints.

    ``prints`` has one row per different fingerprint: ``fp`` and ``node``.
    The links connect exactly what is connected over steps of at most
    ``max_bits`` bits; they are not all such pairs."""
    keyed = prints.select("fp", "node", F.explode(meeting_keys(F.col("fp"), max_bits)).alias("k")).select(
        "fp", "node", "k.choice", "k.bits")
    crowded = (keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .withColumn("slices", F.ceil(F.col("n") / SLICE).cast("int")))
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("slices")).cast("int")
    meets = (keyed.join(crowded, ["choice", "bits"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .groupBy("choice", "bits", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
             .agg(F.collect_list(F.struct("fp", "node")).alias("members")).where(F.size("members") > 1))
    return meets.select(F.explode(_links_column("members", max_bits)).alias("l")).select("l.a", "l.b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.  Repeated rows
    keep their own result rows.  Rows without an id link like any other but are
    never a group's name; a group of only such rows has a null name.  An empty
    table gives an empty result."""
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select("doc_id", "fp", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Also a checksum of the text, and the fingerprint that stands for the group."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(text_col, shingle_words).alias("fp"),
                         F.xxhash64(text_col).alias("text_key")).checkpoint()
    different = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = close_links(different.select("fp", F.col("fp").alias("node")), max_bits)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fp")
    placed = different.join(groups, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("group"))
    names = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(placed.select("fp", "group").join(names, "group"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, and of rows
    that share it the one with the smallest checksum.  A row without an id stays only
    if its whole group has none.  Rows of one id but different texts are judged by
    their texts."""
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    kept = _grouped(docs, shingle_words, max_bits, "doc_id", "text").groupBy("group").agg(F.min(order).alias("k")).select(
        F.col("k.doc_id").alias("_kept_id"), F.col("k.text_key").alias("_kept_text"))
    rows = docs.withColumn("_text_key", F.xxhash64("text"))
    same = (F.col("_text_key") == F.col("_kept_text")) & F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)
