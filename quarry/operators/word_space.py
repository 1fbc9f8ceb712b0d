"""Word vectors from the company that words keep.

For every word, its neighbours within a few positions are counted, as far as they are
among the most frequent words.  The counts become positive pointwise mutual
information, and the leading directions of that table give each word a short vector of
length 1.  Words with like neighbours get like vectors.

Counting is one grouped sum over the corpus.  Nothing depends on how the corpus is cut
into parts, so the same texts always give the same vectors, at any size.  The number of
words is bounded: a word must make up at least one in ``1 / least_share`` of all tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path, ship_package

LEAST_SHARE = 1 / 200_000
CONTEXTS = 512
TOKENS_AT_ONCE = 1 << 18  # of the texts whose neighbours are counted together
_PARTS = 16  # the table of words is bounded, and so is its number of parts


def few_texts(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of neighbouring texts with at most ``most`` tokens, or of one longer text."""
    ends = np.cumsum(texts.value_lengths().fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
        yield start, stop - start
        start = stop


def neighbours_in(texts: pa.Array, contexts: list[str], window: int) -> Iterator[pa.RecordBatch]:
    """Counts of (word, number of the context word), some texts at a time."""
    known = pa.array(contexts, pa.string())
    for start, n_texts in few_texts(texts, TOKENS_AT_ONCE):
        lists = texts.slice(start, n_texts)
        flat = lists.flatten()
        coded = flat.dictionary_encode()
        words, text = coded.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
        context = pc.fill_null(pc.index_in(flat, known), -1).to_numpy()
        found = []
        for step in range(1, window + 1):
            near = text[step:] == text[:-step]
            for word, other in ((words[:-step], context[step:]), (words[step:], context[:-step])):
                own = near & (other >= 0)
                found.append(word[own].astype(np.int64) * len(contexts) + other[own])
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(pairs // len(contexts))).cast(pa.string()),
                                          pa.array((pairs % len(contexts)).astype(np.int32)), pa.array(n.astype(np.int64))], ["word", "context", "n"])


def _neighbour_counts(tokens: DataFrame, contexts: list[str], window: int) -> DataFrame:
    """How often each word stands within ``window`` positions of each context word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from neighbours_in(batch.column(0), contexts, window)

    ship_package(tokens.sparkSession)
    return tokens.mapInArrow(count, "word string, context int, n long").groupBy("word", "context").agg(F.sum("n").alias("n"))


def learn_word_space(tokens: DataFrame, dim: int = 100, window: int = 5, contexts: int = CONTEXTS, least_share: float = LEAST_SHARE,
                     least_count: int = 2) -> DataFrame:
    """``word`` and ``vector`` (``dim`` values, length 1) for the words of a corpus.

    ``tokens`` has one array column of words per text.  Words that never stand near a
    context word have no vector.  An empty corpus has no words."""
    spark = tokens.sparkSession
    frequent = tokens.select(F.explode(tokens.columns[0]).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("f")).persist()
    total = frequent.agg(F.sum("f")).first()[0] or 0
    vocabulary = frequent.where(F.col("f") >= max(least_count, total * least_share))
    context_words = [r.word for r in vocabulary.orderBy(F.col("f").desc(), "word").limit(contexts).collect()]
    if not context_words:
        return spark.createDataFrame([], "word string, vector array<float>")
    folder = scratch_path(spark, "word-space")
    rows = _neighbour_counts(tokens, context_words, window).join(vocabulary, "word", "left_semi")
    rows = rows.groupBy("word").agg(F.collect_list("context").alias("contexts"), F.collect_list("n").alias("counts"))
    rows.repartition(_PARTS, "word").write.parquet(folder)  # read twice below
    rows, size = spark.read.parquet(folder), len(context_words)
    frequent.unpersist()
    # how often each context is a neighbour; a list as long as the contexts
    sums = np.zeros(size)
    for r in rows.select(F.explode(F.arrays_zip("contexts", "counts")).alias("p")).groupBy("p.contexts").agg(F.sum("p.counts").alias("n")).collect():
        sums[r.contexts] = r.n

    def information(batch: pa.RecordBatch) -> np.ndarray:
        """Rows of positive pointwise mutual information; frequent contexts count a little less."""
        table = np.zeros((batch.num_rows, size), dtype=np.float64)
        table[pc.list_parent_indices(batch["contexts"]).to_numpy(), batch["contexts"].flatten().to_numpy()] = batch["counts"].flatten().to_numpy()
        smooth = np.maximum(sums, 1) ** 0.75
        expected = table.sum(axis=1, keepdims=True) * (smooth / smooth.sum())
        return np.log(np.maximum(table / np.maximum(expected, 1e-12), 1.0))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = information(batch)
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["m"])

    inner = np.zeros((size, size))
    for r in rows.coalesce(_PARTS).mapInArrow(products, "m binary").toLocalIterator():
        inner += np.frombuffer(r.m).reshape(size, size)
    values, directions = np.linalg.eigh(inner)
    best = np.argsort(-values, kind="stable")[:dim]
    axes = np.zeros((size, dim))
    axes[:, :len(best)] = directions[:, best] / np.maximum(values[best], 1e-12) ** 0.25  # even out strong and weak directions

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = information(batch) @ axes
            length = np.linalg.norm(own, axis=1)
            kept = length > 1e-9
            own = (own[kept] / length[kept, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["word"].filter(pa.array(kept)), pa.array(list(own), pa.list_(pa.float32()))], ["word", "vector"])

    return rows.mapInArrow(vectors, "word string, vector array<float>")
