"""Language of documents, by a recurrent network that labels every byte.

A text is cut at ASCII white space, and runs longer than the network's width are
cut again.  The network labels each position of each run; a document's
probabilities come from the mean log probability over all its positions.

What the network says about a run depends on the run alone, so a run that occurs
more than once in a batch of documents is read once and counted as often as it
occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.byte_network import WIDTH, ByteNetwork, as_matrix, train
from quarry.llm.samples import choose_of_each_label, with_texts
from quarry.session import ship_package

LANGUAGE_ROWS = 200   # most documents of each language that the network is trained on
RUNS_PER_TEXT = 100   # most runs of a training document, evenly spaced over it
UNKNOWN = "und"
SCORED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
_AT_ONCE = 2048       # runs that the network reads together


def runs_of(text: str | None) -> list[bytes]:
    """The byte runs of a text, none longer than the network's width."""
    out = []
    for run in (text or "").encode("utf-8", "surrogatepass").split():
        out += [run] if len(run) <= WIDTH else [run[i:i + WIDTH] for i in range(0, len(run), WIDTH)]
    return out


def fit_language(docs: DataFrame, label: str = "lang", limit: int = LANGUAGE_ROWS) -> ByteNetwork:
    """Train on at most ``limit`` documents of each label, at most
    ``RUNS_PER_TEXT`` runs of each.  Null labels are left out; the network knows
    all labels that occur, however rare, and without any it knows none."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def spaced_runs(texts: pa.Array) -> pa.Array:
        own = [runs_of(t.as_py()) for t in texts]
        return pa.array([r[::-(-len(r) // RUNS_PER_TEXT) or 1] for r in own], type=pa.list_(pa.binary()))

    rows = with_texts(docs, choose_of_each_label(docs, label, limit)).select(spaced_runs("text").alias("runs"), "label").collect()
    labels = sorted({r.label for r in rows})
    pairs = sorted((bytes(run), labels.index(r.label)) for r in rows for run in r.runs)
    return train([run for run, _ in pairs], np.array([y for _, y in pairs], dtype=np.int64), labels,
                 steps=max(200, 50 * len(labels)))


def _run_scores(net: ByteNetwork, runs: list[bytes]) -> np.ndarray:
    """Sum of the log probabilities over the positions of every run."""
    order = np.argsort([len(r) for r in runs], kind="stable")  # runs of like length together
    out = np.zeros((len(runs), len(net.labels)))
    for i in range(0, len(runs), _AT_ONCE):
        own = order[i:i + _AT_ONCE]
        out[own] = net.log_probabilities(*as_matrix([runs[k] for k in own])).sum(axis=1)
    return out


def identify(net: ByteNetwork, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and its probability for every text.  ``und`` with score 0 for a
    text that is null, has no letter, or meets a network without labels."""
    number: dict[bytes, int] = {}
    own = [np.array([number.setdefault(r, len(number)) for r in runs_of(t)], dtype=np.int64) for t in texts]
    if not number or not net.labels:
        return [(UNKNOWN, 0.0)] * len(texts)
    runs = list(number)
    scores, sizes = _run_scores(net, runs), np.array([len(r) for r in runs])
    out = []
    for text, at in zip(texts, own):
        if text is None or not any(map(str.isalpha, text)):
            out.append((UNKNOWN, 0.0))
            continue
        mean = scores[at].sum(axis=0) / sizes[at].sum()
        p = np.exp(mean - mean.max())
        out.append((net.labels[int(p.argmax())], float(p.max() / p.sum())))
    return out


def language_column(net: ByteNetwork, text_col: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for the text column."""
    @F.arrow_udf(SCORED)
    def labelled(texts: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(texts), 4000):
            found += identify(net, texts.slice(i, 4000).to_pylist())
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])

    return labelled(F.col(text_col).cast("string"))
