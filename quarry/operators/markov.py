"""Hidden Markov models with normal outputs, one per class, fitted on many sequences.

Fitting is expectation maximisation.  In each round, tasks run the forward and backward
pass over their own sequences and add up what the new parameters need: a few hundred
numbers per class, whatever the number of sequences.  A round never lowers the
likelihood, so rounds go on until it has settled.

All sequences have the same number of steps and values per step.  They are columns of
flat arrays, step by step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_VARIANCE = 1e-6
SETTLED = 1e-3  # gain in log likelihood per step of a sequence below which fitting ends


@dataclass(frozen=True)
class MarkovModel:
    start: np.ndarray     # (states,) probability of each state at the first step
    moves: np.ndarray     # (states, states) from row to column
    mean: np.ndarray      # (states, values)
    variance: np.ndarray  # (states, values)

    def _outputs(self, x: np.ndarray) -> np.ndarray:
        """Log density of every step (sequence, step, value) in every state."""
        far = ((x[:, :, None, :] - self.mean) ** 2 / self.variance).sum(axis=-1)
        return -0.5 * (far + np.log(2 * np.pi * self.variance).sum(axis=-1))

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State probabilities given the steps so far, the scaled densities, and the log likelihood."""
        logs = self._outputs(x)
        top = logs.max(axis=2, keepdims=True)
        out = np.exp(logs - top)
        states, total = np.empty_like(out), top.sum(axis=(1, 2))
        before = np.broadcast_to(self.start, out[:, 0].shape)
        for t in range(x.shape[1]):
            now = before * out[:, t]
            scale = np.maximum(now.sum(axis=1, keepdims=True), np.finfo(float).tiny)
            states[:, t] = now / scale
            total = total + np.log(scale[:, 0])
            before = states[:, t] @ self.moves
        return states, out, total

    def log_likelihood(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x)[2]

    def expected(self, x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log likelihood, probability of each state at each step, and expected moves."""
        states, out, total = self._forward(x)
        after = np.ones_like(states[:, 0])
        chances, moves = np.empty_like(states), np.zeros_like(self.moves)
        chances[:, -1] = states[:, -1]
        for t in range(x.shape[1] - 2, -1, -1):
            ahead = out[:, t + 1] * after
            both = states[:, t, :, None] * self.moves * ahead[:, None, :]
            both /= np.maximum(both.sum(axis=(1, 2), keepdims=True), np.finfo(float).tiny)
            moves += both.sum(axis=0)
            chances[:, t] = both.sum(axis=2)
            after = ahead @ self.moves.T
            after /= np.maximum(after.max(axis=1, keepdims=True), np.finfo(float).tiny)
        return float(total.sum()), chances, moves


def first_guess(x: np.ndarray, states: int) -> tuple[float, np.ndarray, np.ndarray]:
    """States by how large a step's values are within its sequence."""
    order = np.argsort(np.argsort((x ** 2).sum(axis=2), axis=1, kind="stable"), axis=1)
    chances = np.eye(states)[order * states // x.shape[1]]
    return -np.inf, chances, np.einsum("rti,rtj->ij", chances[:, :-1], chances[:, 1:])


def sufficient(x: np.ndarray, found: tuple[float, np.ndarray, np.ndarray]) -> np.ndarray:
    """What the next parameters need of these sequences; parts add up."""
    total, chances, moves = found
    return np.concatenate([[total, len(x)], chances[:, 0].sum(axis=0), moves.ravel(), chances.sum(axis=(0, 1)),
                           np.einsum("rtk,rtd->kd", chances, x).ravel(), np.einsum("rtk,rtd->kd", chances, x ** 2).ravel()])


def model_from(sums: np.ndarray, states: int) -> MarkovModel:
    k, values = states, (len(sums) - 2 - 2 * states - states ** 2) // (2 * states)
    start, moves, weight, linear, square = np.split(sums[2:], np.cumsum([k, k * k, k, k * values]))
    weight = np.maximum(weight, 1e-9)[:, None]
    mean = linear.reshape(k, values) / weight
    moves = moves.reshape(k, k) + 1e-6
    return MarkovModel((start + 1e-6) / (start + 1e-6).sum(), moves / moves.sum(axis=1, keepdims=True), mean,
                       np.maximum(square.reshape(k, values) / weight - mean ** 2, LEAST_VARIANCE))


def _sequences(column: pa.Array, steps: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), steps, -1)


def _round(data: DataFrame, steps: int, states: int, models: dict[str, MarkovModel]) -> dict[str, np.ndarray]:
    """One pass over the sequences: the sums of every class."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, np.ndarray] = {}
        for batch in batches:
            names, x = np.array(batch.column(0).to_pylist(), dtype=object), _sequences(batch.column(1), steps)
            for name in set(names):
                own = x[names == name]
                part = sufficient(own, models[name].expected(own) if models else first_guess(own, states))
                parts[name] = parts.get(name, 0) + part
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.string()), pa.array([p.tolist() for p in parts.values()], pa.list_(pa.float64()))],
                                         ["label", "sums"])

    rows = data.select("label", "series").mapInArrow(sums, "label string, sums array<double>")
    added = rows.select("label", F.posexplode("sums").alias("i", "v")).groupBy("label", "i").agg(F.sum("v").alias("v")).toPandas()
    return {name: own.sort_values("i")["v"].to_numpy() for name, own in added.groupby("label")}


def fit_models(data: DataFrame, steps: int, states: int = 4) -> dict[str, MarkovModel]:
    """A model for each ``label`` of ``data``, from the sequences in ``series``.  The
    labels are names of classes; their models are all that reaches the driver."""
    data, models, before = data.persist(), {}, -np.inf
    while True:
        sums = _round(data, steps, states, models)
        likelihood = sum(s[0] for s in sums.values())
        if not sums or models and likelihood - before <= SETTLED * steps * sum(s[1] for s in sums.values()):
            data.unpersist()
            return models
        models, before = {name: model_from(s, states) for name, s in sums.items()}, likelihood


def score_models(data: DataFrame, models: dict[str, MarkovModel], steps: int) -> DataFrame:
    """``data`` with ``scores``: the log likelihood of its ``series`` under each model,
    in order of their names."""
    names = sorted(models)

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("candidate", T.StringType()), T.StructField("log_likelihood", T.DoubleType())])))
    def scores(series: pa.Array) -> pa.Array:
        x = _sequences(series, steps)
        table = np.stack([models[n].log_likelihood(x) for n in names], axis=1)
        pairs = pa.StructArray.from_arrays([pa.array(names * len(x), pa.string()), pa.array(table.ravel())], ["candidate", "log_likelihood"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(names), pa.int32()), pairs)

    if not names:
        return data.withColumn("scores", F.expr("cast(array() as array<struct<candidate: string, log_likelihood: double>>)"))
    return data.withColumn("scores", scores("series"))
