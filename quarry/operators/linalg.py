"""Model-sized linear algebra.

Moments (means, covariances, class scatter) are computed by distributed
aggregates in two passes (means, then centred cross products, so large
offsets do not cancel).  Only the resulting d x d matrices reach the driver,
where NumPy does the eigen-decompositions, inverses and solves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_means(df: DataFrame, cols: Sequence[str], by: str | None = None) -> dict:
    """Row count and column means, overall or per ``by`` value."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.avg(F.col(c).cast("double")).alias(c) for c in cols]
    rows = (df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        out[r[by] if by else None] = (r["__n"], np.array([r[c] for c in cols], dtype=float))
    return out


def scatter_matrix(df: DataFrame, cols: Sequence[str], by: str | None = None) -> dict:
    """Per group: (n, mean vector, centred cross-product matrix Σ (x-m)(x-m)ᵀ)."""
    means = column_means(df, cols, by)
    d = len(cols)
    if by:
        mexpr = {c: F.col("__m")[i] for i, c in enumerate(cols)}
        mtab = df.sparkSession.createDataFrame(
            [(k, [float(x) for x in v[1]]) for k, v in means.items()], f"{by} {dict(df.dtypes)[by]}, __m array<double>")
        data = df.join(F.broadcast(mtab), by)
    else:
        mvec = means[None][1]
        mexpr = {c: F.lit(float(mvec[i])) for i, c in enumerate(cols)}
        data = df
    cent = {c: F.col(c).cast("double") - mexpr[c] for c in cols}
    aggs = [F.sum(cent[cols[i]] * cent[cols[j]]).alias(f"s{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = (data.groupBy(by).agg(*aggs) if by else data.agg(*aggs)).collect()
    out = {}
    for r in rows:
        s = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                s[i, j] = s[j, i] = r[f"s{i}_{j}"] or 0.0
        key = r[by] if by else None
        out[key] = (means[key][0], means[key][1], s)
    return out


def correlation_from_scatter(s: np.ndarray) -> np.ndarray:
    sd = np.sqrt(np.diag(s))
    return s / np.outer(sd, sd)


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution, P(X > x)."""
    if x <= 0:
        return 1.0
    return _gammaincc(df / 2.0, x / 2.0)


def _gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series / continued fraction)."""
    lg = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - lg))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - lg) * h


def sign_fixed_eigh(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues descending and eigenvectors (columns) whose largest-magnitude
    element is positive."""
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs
