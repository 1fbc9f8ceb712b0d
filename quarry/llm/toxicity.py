"""Toxicity of a text: a linear classifier over character n-grams whose features
are scaled by naive Bayes log-count ratios.

A text is read as UTF-8 bytes with A-Z in lower case and one space around it.
Its features are the different n-grams of ``SIZES`` bytes, hashed into ``BINS``
bins.  For each bin the training texts give the log of how much more often toxic
texts hold it than clean ones; a logistic regression then weighs the features
multiplied by these ratios.  Bins in which the classes hardly differ get weight
zero and cost nothing when texts are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.samples import choose_labels, with_texts
from quarry.session import ship_package

SIZES = (5, 6)
BINS = 1 << 20
CLASS_ROWS = 2_000    # most documents of each label that the model is fitted on
MOST_FEATURES = 1024  # bins that keep a weight: those that tell the classes apart best
TOXIC_SCORE = 0.7
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PIECE = 1 << 20      # bytes of a text that are hashed at once


def ngram_bins(text: str | None) -> np.ndarray:
    """The different feature bins of a text, in order."""
    raw = b" " + " ".join((text or "").split()).encode("utf-8", "surrogatepass").translate(_LOWER) + b" "
    return np.unique(np.concatenate([np.flatnonzero(_seen(raw[i:i + _PIECE + SIZES[-1] - 1])) for i in range(0, len(raw), _PIECE)]))


def _seen(raw: bytes) -> np.ndarray:
    marks = np.zeros(BINS, dtype=bool)
    for _, bins in _hashed(raw):
        marks[bins] = True
    return marks


def _hashed(raw: bytes):
    """Yields (size, bin of the n-gram that starts at each byte)."""
    codes = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    value = np.zeros(len(codes), dtype=np.uint32)
    for k in range(min(SIZES[-1], len(codes))):
        value = value[:len(codes) - k] * np.uint32(0x01000193) + codes[k:]
        if k + 1 in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield k + 1, mixed >> np.uint32(12)


@dataclass(frozen=True)
class ToxicityModel:
    intercept: float
    weights: np.ndarray  # float32 per bin, zero for most

    def probability(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        raw = b" " + " ".join((text or "").split()).encode("utf-8", "surrogatepass").translate(_LOWER) + b" "
        hits = [np.empty(0, dtype=np.uint32)]
        for i in range(0, len(raw), _PIECE):
            for _, bins in _hashed(raw[i:i + _PIECE + SIZES[-1] - 1]):
                hits.append(np.unique(bins[self.weights[bins] != 0]))
        odds = self.intercept + float(self.weights[np.unique(np.concatenate(hits))].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Log-count ratio of every bin: how much larger its smoothed share is in
    texts labelled 1 than in those labelled 0."""
    counts = np.ones((2, BINS))
    for bins, label in zip(rows, y):
        counts[int(label), bins] += 1
    n1 = y.sum()
    return np.log(counts[1] / (n1 + 2)) - np.log(counts[0] / (len(y) - n1 + 2))


def fit_toxicity(rows: list[np.ndarray], y: np.ndarray, ridge: float = 0.5, steps: int = 1500) -> ToxicityModel:
    """Learn from feature bins and labels (0 or 1) of training texts.

    Without rows, or with one label only, every text gets the smoothed share
    of label 1.  Toxic and clean texts weigh the same in total."""
    weights = np.zeros(BINS, dtype=np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(float(np.log(share / (1 - share))), weights)
    ratios = fit_ratios(rows, y)
    held = np.bincount(np.concatenate([b for b, label in zip(rows, y) if label]), minlength=BINS)
    value = np.abs(ratios) * np.sqrt(held)           # strong and well supported
    value[held < 2] = 0
    chosen = np.sort(np.argsort(-value, kind="stable")[:MOST_FEATURES])
    chosen = chosen[value[chosen] > 0]
    place = np.full(BINS, -1)
    place[chosen] = np.arange(len(chosen))
    own = [place[b][place[b] >= 0] for b in rows]
    row_of, col = np.repeat(np.arange(len(rows)), [len(o) for o in own]), np.concatenate(own)
    scale = ratios[chosen]
    each = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))

    # logistic regression on the scaled features by gradient steps with momentum
    def odds_of(w: np.ndarray, b: float) -> np.ndarray:
        return np.bincount(row_of, (w * scale)[col], len(rows)) + b

    norm = np.bincount(row_of, (scale ** 2)[col], len(rows)).max() + 1
    w, b, ahead_w, ahead_b = np.zeros(len(chosen)), 0.0, np.zeros(len(chosen)), 0.0
    rate = 2 / norm
    for t in range(steps):
        slope = each * (y - 1 / (1 + np.exp(-np.clip(odds_of(ahead_w, ahead_b), -30, 30)))) / len(y)
        new_w = ahead_w + rate * (np.bincount(col, slope[row_of], len(chosen)) * scale - ridge * ahead_w / len(y))
        new_b = ahead_b + rate * norm * slope.sum()  # the intercept acts as a feature as large as the largest row
        pull = t / (t + 3)
        ahead_w, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b = new_w, new_b
    weights[chosen] = w * scale
    return ToxicityModel(float(b), weights)


def fit_from_documents(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = CLASS_ROWS) -> ToxicityModel:
    """Fit on at most ``limit`` documents of each label; only their feature
    bins reach the driver."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(T.BinaryType())
    def bins(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_bins(t.as_py()).astype("<i4").tobytes() for t in texts], type=pa.binary())

    chosen = choose_labels(labels.where(F.col(label) == 1), label, limit).unionByName(
        choose_labels(labels.where(F.col(label) == 0), label, limit))
    rows = with_texts(docs, chosen).select(bins("text").alias("bins"), "label").collect()
    rows = sorted((bytes(r.bins), int(r.label)) for r in rows)
    return fit_toxicity([np.frombuffer(b, dtype="<i4") for b, _ in rows], np.array([y for _, y in rows], dtype=float))


def toxicity_column(model, text_col: str = "text") -> Column:
    """Score from 0 to 1 of the text column, higher for more toxic texts.
    ``model`` is a broadcast ToxicityModel, a fixed 4 MB.  Null and empty texts
    get the score of a text without features."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.probability(t.as_py()) for t in texts], type=pa.float64())

    return score(F.col(text_col).cast("string"))
