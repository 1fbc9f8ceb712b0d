"""Finds stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are equal,
and no neighbouring word continues it.  Runs are found with a dictionary of basic
factors: all word sequences whose length is a power of two get a name, equal
sequences the same one.  Names of one length come from pairs of names of half that
length, by one sort.

Let ``L`` be the smallest power of two that is not below a run's period ``q``.  Inside
the run, a sequence of ``L`` words next occurs exactly ``q`` words later, since a
sequence that is no repetition itself can't overlap its own copies more closely.  So
successor occurrences with steps in ``(L/2, L]`` form arithmetic progressions, and
each unbroken progression is one run, from its first sequence to the end of its last
successor.  Every run has one such ``L`` and is found once.

Texts are treated in blocks, all texts of a block in one array.  A position whose
sequence occurs only once in its text has no repetition at any greater length and
leaves the dictionary, so ordinary prose costs little more than its first levels.

Defined results: null, empty and blank texts have no words and no runs.  Texts of any
length are read whole.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

LEAST_WORDS, LEAST_PERIODS = 24, 3
_BLOCK_BYTES = 1 << 23  # texts that are searched together, a longer one by itself
_RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                       T.StructField("collapsed", T.StringType())])


def find_runs(words: np.ndarray, text: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Runs of at least ``least_words`` words and ``least_periods`` (3 or more) periods, as
    rows of start, length and period, in order of start and period.

    ``words`` are numbers for the words of several texts, one after another; ``text``
    tells to which text each belongs.  No run crosses from one text to the next."""
    n = len(words)
    if not n:
        return np.zeros((0, 3), dtype=np.int64)
    found = []
    at = named = np.arange(n)
    counts = np.bincount(text)
    ends = np.repeat(np.cumsum(counts), counts)  # end of each word's text
    names = np.full(n, -1, dtype=np.int64)
    pairs = text.astype(np.int64) * (int(words.max()) + 1) + words
    size = 1
    while len(at):
        # sort positions by what stands there; equal sequences of one text become neighbours
        order = np.argsort(pairs, kind="stable")
        here, value = at[order], pairs[order]
        same = value[1:] == value[:-1]
        steps = np.diff(here)
        close = same & (steps > size // 2) & (steps <= size)
        starts, step = here[:-1][close], steps[close]
        if len(starts):
            by_place = np.argsort(starts)
            starts, step = starts[by_place], step[by_place]
            breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(step) != 0)) + 1
            heads, tails = np.append(0, breaks), np.append(breaks, len(starts)) - 1
            length = starts[tails] - starts[heads] + size + step[heads]
            found.append(np.stack([starts[heads], length, step[heads]], axis=1))
        # only sequences that occur again can be part of longer ones that do
        again = np.append(same, False) | np.append(False, same)
        names[named] = -1
        named = here[again]
        names[named] = np.append(0, np.cumsum(~same))[again]
        at = np.sort(named)
        at = at[at + 2 * size <= ends[at]]
        at = at[names[at + size] >= 0]
        pairs = names[at] * n + names[at + size]
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array) -> pa.Array:
    """Words, runs and collapsed text of every text of one block."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(flat, "")  # white space at an edge leaves empty pieces
    flat, text = flat.filter(real), text[real.to_numpy(zero_copy_only=False)]
    counts = np.bincount(text, minlength=len(texts))
    begins = np.append(0, np.cumsum(counts))
    runs = find_runs(flat.dictionary_encode().indices.to_numpy(), text)
    dropped = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(dropped[:-1]) == 0
    kept = np.append(0, np.cumsum(np.bincount(text[keep], minlength=len(texts))))
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), flat.filter(pa.array(keep))), pa.scalar(" ", pa.large_string()))
    owner = text[runs[:, 0]] if len(runs) else np.zeros(0, dtype=np.int64)
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                      ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
                                       collapsed.cast(pa.string())], ["n_words", "runs", "collapsed"])


def _search_in_blocks(texts: pa.Array) -> pa.Array:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // _BLOCK_BYTES)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return pa.concat_arrays([_search(texts[a:b]) for a, b in zip(edges, edges[1:])])


@F.arrow_udf(_FOUND)
def _runs_of(texts: pa.Array) -> pa.Array:
    return _search_in_blocks(texts)


@F.arrow_udf(T.StringType())
def _without_runs(texts: pa.Array) -> pa.Array:
    found = _search_in_blocks(texts)
    return pc.if_else(pc.greater(pc.list_value_length(found.field("runs")), 0), found.field("collapsed"), texts)


def periodic_runs(text: Column) -> Column:
    """A struct: number of words, all runs by start and period, and the text with
    only the first period of each run, its words joined by one space."""
    return _runs_of(text.cast("string"))


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every periodic run in their texts cut down to its first period.
    Texts without a run stay as they are."""
    ship_package(docs.sparkSession)
    return docs.withColumn(text_col, _without_runs(F.col(text_col).cast("string")))
