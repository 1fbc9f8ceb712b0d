"""Documents closest in meaning to query texts, by the cheapest way to move the words of
one text to the nearest words of the other.

``cost(a -> b)`` adds up, over the words of ``a``, the word's share of the text times the
distance to the nearest word of ``b``; a distance is the larger of both directions.

For all documents only the cost towards the query is computed: one table holds the
distance of every word to its nearest word of each query, so a document's cost is a
weighted sum of table rows.  It is a lower bound of the distance.  Documents are then
taken in order of this bound and measured in full until it passes the k-th best distance,
so most are never measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.common import top_n_per_group

QUERIES = 512          # queries that one pass over the documents answers
_SLACK = 1e-4          # rounding of the lower bound, which is computed in single precision
_CELLS = 1 << 23       # numbers in one intermediate table
DIGITS = 9


class Words:
    """A word space: sorted words and their vectors, as rows of length 1."""

    def __init__(self, spaces: DataFrame):
        table = spaces.orderBy("word").toArrow()  # bounded: see learn_word_space
        self.words = table["word"].combine_chunks()
        flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        vectors = flat.reshape(len(self.words), -1) if len(self.words) else np.zeros((0, 1))
        self.vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct known words of all texts: text, word and share among the text's known words."""
        word = pc.index_in(texts.flatten(), self.words)
        known = pc.is_valid(word)
        text = pc.list_parent_indices(texts).filter(known).to_numpy()
        pairs, counts = np.unique(text.astype(np.int64) * (len(self.words) + 1) + word.filter(known).to_numpy(), return_counts=True)
        text, word = np.divmod(pairs, len(self.words) + 1)
        return text, word, counts / np.bincount(text, weights=counts)[text] if len(text) else counts.astype(float)

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distance of every word of ``a`` to every word of ``b``; equal words have none."""
        far = np.sqrt(np.maximum(2 - 2 * (self.vectors[a].astype(np.float64) @ self.vectors[b].astype(np.float64).T), 0))
        far[a[:, None] == b] = 0
        return far


class Search:
    """Best ``k`` documents of each query among those seen so far."""

    def __init__(self, space: Words, queries: list[tuple[int, np.ndarray, np.ndarray]], k: int):
        self.space, self.queries, self.k = space, queries, k
        self.best: list[list[tuple[float, int]]] = [[] for _ in queries]
        self.measured = 0

    def _nearest(self, words: np.ndarray) -> np.ndarray:
        """For each of ``words``, the distance to the nearest word of each query."""
        union, starts = np.concatenate([q[1] for q in self.queries]), np.cumsum([0] + [len(q[1]) for q in self.queries[:-1]])
        out = np.empty((len(words), len(self.queries)), dtype=np.float32)
        for i in range(0, len(words), rows := max(1, _CELLS // len(union))):
            near = self.space.vectors[words[i:i + rows]] @ self.space.vectors[union].T
            out[i:i + rows] = np.sqrt(np.maximum(2 - 2 * np.maximum.reduceat(near, starts, axis=1), 0))
        return out

    def _distance(self, query: tuple, words: np.ndarray, shares: np.ndarray) -> float:
        far = self.space.distances(query[1], words)
        return round(float(max(query[2] @ far.min(axis=1), shares @ far.min(axis=0))), DIGITS)

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        text, word, share = self.space.bags(texts)
        if not len(text) or not self.queries:
            return
        known, word_row = np.unique(word, return_inverse=True)
        table = self._nearest(known)
        docs, starts = np.unique(text, return_index=True)
        ends = np.append(starts[1:], len(text))
        bounds, first = np.empty((len(docs), len(self.queries)), dtype=np.float32), 0
        while first < len(docs):  # as many documents at a time as fit one table, one at least
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CELLS // len(self.queries))))
            own = slice(starts[first], ends[last - 1])
            bounds[first:last] = np.add.reduceat(table[word_row[own]] * share[own, None].astype(np.float32), starts[first:last] - starts[first], axis=0)
            first = last
        for q, query in enumerate(self.queries):
            best, bound = self.best[q], bounds[:, q]
            limit = best[-1][0] if len(best) == self.k else np.inf
            open_ = np.flatnonzero(bound <= limit + _SLACK)
            for d in open_[np.argsort(bound[open_], kind="stable")]:
                if len(best) == self.k and bound[d] > best[-1][0] + _SLACK:
                    break
                own = slice(starts[d], ends[d])
                best.append((self._distance(query, word[own], share[own]), int(ids[docs[d]])))
                best.sort()
                del best[self.k:]
                self.measured += 1


def word_mover_search(queries: DataFrame, docs: DataFrame, space: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest documents of every query: ``query_id``, ``rank``, ``doc_id``,
    ``distance``; ties by smaller document.

    ``queries`` (``query_id``, ``tokens``) are answered block by block, each with one pass
    over ``docs`` (``doc_id``, ``tokens``).  Words outside the space are ignored, and texts
    without any known word take no part."""
    spark, words = docs.sparkSession, Words(space)
    shared = spark.sparkContext.broadcast(words)
    parts = [_search_block(docs, spark, shared, block, k) for block in _blocks(queries, words)]
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, distance double")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    best = top_n_per_group(found, ["query_id"], [F.col("distance"), F.col("doc_id")], k)
    return best.select("query_id", F.col("rank").cast("int"), "doc_id", "distance")


def _blocks(queries: DataFrame, words: Words) -> Iterator[list]:
    block = []
    for row in queries.toLocalIterator():
        _, word, share = words.bags(pa.array([row.tokens], pa.list_(pa.string())))
        if len(word):
            block.append((row.query_id, word, share))
        if len(block) == QUERIES:
            yield block
            block = []
    if block:
        yield block


def _search_block(docs: DataFrame, spark: SparkSession, shared, block: list, k: int) -> DataFrame:
    own = spark.sparkContext.broadcast(block)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value, own.value, k)
        for batch in batches:
            search.add(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1))
        rows = [(q[0], d, x) for q, best in zip(own.value, search.best) for x, d in best]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                         ["query_id", "doc_id", "distance"])

    return docs.select("doc_id", "tokens").mapInArrow(tasks, "query_id long, doc_id long, distance double")
