"""Find passages of benchmark items in training documents and take them out.

Texts are compared as words: A-Z in lower case, words of letters, digits and
all characters beyond ASCII.  A benchmark item is cut into windows of ``n``
consecutive words (an item with fewer words is one window).  The set of windows
is broadcast; every document is read once and looked up window by window.

A benchmark of any size works.  The windows are counted first and cut into
parts of at most ``PART_WINDOWS``; documents are read once for each part, so a
task never holds more than one part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ensure_checkpoint_dir, ship_package

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PART_WINDOWS = 500_000
_LOWER = {c: c + 32 for c in range(65, 91)}
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

HITS = T.StructType([T.StructField("n_words", T.LongType()),
                     T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
                     T.StructField("items", T.ArrayType(T.StringType()))])


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(_LOWER))


class WindowSet:
    """Windows of benchmark words, and the items each belongs to.

    Words are numbered; a window is looked up by a rolling hash of its word
    numbers, then compared word by word."""

    def __init__(self, windows: list[tuple[list[str], list[str]]]):
        self.words: dict[str, int] = {}
        self.items = [items for _, items in windows]
        self.windows = [tuple(self.words.setdefault(w, len(self.words) + 1) for w in words) for words, _ in windows]
        self.by_length: dict[int, tuple[np.ndarray, dict[int, list[int]]]] = {}
        for size in {len(w) for w in self.windows}:
            own = [i for i, w in enumerate(self.windows) if len(w) == size]
            hashes = self._hashes(np.array([self.windows[i] for i in own], dtype=np.uint64).ravel(), size)[::size]
            at: dict[int, list[int]] = {}
            for h, i in zip(hashes.tolist(), own):
                at.setdefault(h, []).append(i)
            self.by_length[size] = (np.unique(hashes), at)

    @staticmethod
    def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` numbers from each position on."""
        out = np.zeros(len(ids) - size + 1, dtype=np.uint64)
        for k in range(size):
            out = out * _FACTOR + ids[k:len(ids) - size + 1 + k]
            out ^= out >> np.uint64(29)
        return out

    def find(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans [start, end) of the windows in ``words``, and their items."""
        known = self.words.get
        ids = np.fromiter((known(w, 0) for w in words), dtype=np.uint64, count=len(words))
        gaps = np.concatenate(([0], np.cumsum(ids == 0)))
        spans, items = [], set()
        for size, (hashes, at) in self.by_length.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero(gaps[size:] == gaps[:-size])  # only benchmark words from here to the window's end
            if not len(starts):
                continue
            found = self._hashes(ids, size)[starts]
            near = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for start, h in zip(starts[hashes[near] == found].tolist(), found[hashes[near] == found].tolist()):
                same = [i for i in at[h] if self.windows[i] == tuple(ids[start:start + size].tolist())]
                if same:
                    spans.append((start, start + size))
                    items.update(x for i in same for x in self.items[i])
        return spans, items


def merged(spans: list) -> list[list[int]]:
    """Spans joined where they touch or overlap, in order."""
    out: list[list[int]] = []
    for a, b in sorted(map(tuple, spans)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def item_windows(items: DataFrame, n: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(words, items): every different window and the ids, as text, of the
    items that hold it.  Items without words have none; an item without an id
    still marks passages, and adds no id."""
    @F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def windows(texts: pa.Array) -> pa.Array:
        words = [words_of(t.as_py()) for t in texts]
        return pa.array([[w[i:i + n] for i in range(max(1, len(w) - n + 1))] if w else [] for w in words],
                        type=pa.list_(pa.list_(pa.string())))

    ship_package(items.sparkSession)
    cut = items.select(F.col(item_col).cast("string").alias("item"), F.explode(windows(F.col(text_col).cast("string"))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items"))


def _search_column(part, text_col: str, before: str | None) -> Column:
    """Hits of one part of the benchmark, added to those of earlier parts."""
    def extend(text: str | None, old: dict | None) -> dict:
        words = words_of(text)
        spans, items = part.value.find(words)
        if old:
            spans, items = spans + old["spans"], items | set(old["items"])
        return {"n_words": len(words), "spans": merged(spans), "items": sorted(items)}

    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])
    if before is None:
        @F.arrow_udf(HITS)
        def first(texts: pa.Array) -> pa.Array:
            return pa.array([extend(t.as_py(), None) for t in texts], type=kind)
        return first(F.col(text_col).cast("string"))

    @F.arrow_udf(HITS)
    def later(texts: pa.Array, old: pa.Array) -> pa.Array:
        return pa.array([extend(t.as_py(), o.as_py()) for t, o in zip(texts, old)], type=kind)
    return later(F.col(text_col).cast("string"), F.col(before))


def parts_of(windows: DataFrame, limit: int) -> Iterator[list]:
    """The windows in parts of about ``limit`` rows, one at a time on the driver."""
    total = windows.count()
    parts = max(1, -(-total // limit))
    for i in range(parts):
        yield windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == i).collect()


def find_contamination(docs: DataFrame, items: DataFrame, n: int = 10, text_col: str = "text",
                       name: str = "hits", part_windows: int = PART_WINDOWS) -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, ``spans`` (word
    positions [start, end) inside benchmark windows, in order and apart) and
    ``items`` (ids, as text, sorted as text).

    Null and empty texts have no words and no hits.  Repeated rows each get
    their result.  A column already called ``name`` is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    windows = item_windows(items, n).checkpoint()
    out, before = docs, None
    for rows in parts_of(windows, part_windows):
        if before:  # an earlier part's result is stored, so that no task holds two parts
            out = out.checkpoint()
        part = spark.sparkContext.broadcast(WindowSet([(r.words, r["items"]) for r in rows]))
        out, before = out.withColumn(name, _search_column(part, text_col, before)), name
    return out


def cut_words(text: str | None, spans: list) -> str | None:
    """``text`` without the words inside ``spans`` and what stands between them."""
    if not text or not spans:
        return text
    at = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    kept, last = [], 0
    for a, b in spans:
        kept.append(text[last:at[a][0]])
        last = at[b - 1][1]
    return "".join([*kept, text[last:]])


def decontaminate(docs: DataFrame, items: DataFrame, n: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    ``remove="documents"`` drops every document that holds one; with
    ``"spans"`` documents stay and lose the passages.  Documents without hits
    are never changed."""
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found = find_contamination(docs, items, n, name="__hits")
    if remove == "documents":
        return found.where(F.size("__hits.spans") == 0).drop("__hits")

    @F.arrow_udf(T.StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_words(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], type=pa.string())

    return found.withColumn("text", cut("text", "__hits.spans")).drop("__hits")
