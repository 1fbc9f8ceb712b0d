"""How well the top words of a topic belong together, by how often they occur in the same
windows of text.

A window slides over each text word by word; a text shorter than a window is one window.
Windows that hold a word, or two words, are counted once each.  All topics of all models
share one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS = 1 << 22  # windows times words that are looked at together


def text_windows(words: np.ndarray, window: int | None, size: int) -> np.ndarray:
    """Windows of one text that hold words ``i`` and ``j``, for all pairs of ``size`` words.
    ``words`` has the number of each word of the text, -1 for others."""
    present = np.unique(words[words >= 0])
    counts = np.zeros((size, size), dtype=np.int64)
    last = max(0, len(words) - window) if window else 0  # start of the last window
    if not len(present):
        return counts
    step = max(1, _CELLS // len(present))
    at = np.flatnonzero(words >= 0)
    column = np.searchsorted(present, words[at])
    for first in range(0, last + 1, step):
        starts = min(step, last + 1 - first)
        change = np.zeros((starts + 1, len(present)), dtype=np.int32)
        begin = np.clip(at - (window or len(words)) + 1 - first, 0, starts)
        np.add.at(change, (begin, column), 1)
        np.add.at(change, (np.clip(at + 1 - first, 0, starts), column), -1)
        holds = (np.cumsum(change[:-1], axis=0) > 0).astype(np.float64)
        counts[np.ix_(present, present)] += (holds.T @ holds).astype(np.int64)
    return counts


def window_counts(texts: DataFrame, words: Sequence[str], window: int | None) -> tuple[int, np.ndarray]:
    """Number of windows over all ``texts`` (one array column of words), and of those that
    hold each pair of ``words``.  Without a ``window``, each text is one."""
    size = len(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, counts = pa.array(list(words), pa.string()), 0, np.zeros((size, size), dtype=np.int64)
        for batch in batches:
            lists = batch.column(0)
            flat = pc.fill_null(pc.index_in(lists.flatten(), known), -1).to_numpy()
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            total += int(np.maximum(1, lengths - window + 1).sum()) if window else len(lengths)
            for own in np.split(flat, np.cumsum(lengths)[:-1]) if len(lengths) else ():
                counts += text_windows(own, window, size)
        i, j = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(i, -1)), pa.array(np.append(j, -1)), pa.array(np.append(counts[i, j], total))], ["i", "j", "n"])

    total, out = 0, np.zeros((size, size))
    for r in texts.mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).toLocalIterator():
        if r.i < 0:
            total = r.n
        else:
            out[r.i, r.j] = r.n
    return total, out


def umass(topic: Sequence[int], counts: np.ndarray) -> float:
    """Sum over pairs of a topic's words, in order of weight, of the log share of texts with
    the earlier word that hold both."""
    return float(sum(np.log((counts[w, v] + 1) / counts[v, v]) for k, w in enumerate(topic) for v in topic[:k] if counts[v, v]))


def c_v(topic: Sequence[int], total: int, counts: np.ndarray) -> float:
    """Mean cosine between the company that each word keeps among the topic's words and
    the company of all of them together.  Company is normalised pointwise mutual information."""
    own = counts[np.ix_(topic, topic)] / max(total, 1)
    single, tiny = np.diag(own), 1e-12
    vectors = np.log((own + tiny) / np.maximum(np.outer(single, single), tiny)) / -np.log(own + tiny)
    whole = vectors.sum(axis=0)
    length = np.linalg.norm(vectors, axis=1) * np.linalg.norm(whole)
    return float(np.mean(np.divide(vectors @ whole, length, out=np.zeros(len(vectors)), where=length > 0)))
