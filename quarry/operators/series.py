"""Sensor-series operators over a long table ``(series keys..., t, value)``.

Series are assembled once into one row per series (``groupBy`` on the
series key, values placed by position, gaps as nulls).  Every later step is
row-local on those arrays: slicing and statistics are native array
expressions; numeric kernels that need loops (wavelet filter banks, the
asymmetric least-squares solve, peak finding, dynamic time warping) run as
Arrow-batched NumPy over a whole batch of series at once.  A series never
spans tasks and no step shuffles by anything coarser than the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Daubechies 4 (8-tap) decomposition low-pass filter; the high-pass and
# reconstruction filters follow by the quadrature-mirror relations.
DB4_DEC_LO = [-0.010597401784997278, 0.032883011666982945, 0.030841381835986965, -0.18703481171888114,
              -0.02798376941698385, 0.6308807679295904, 0.7148465705525415, 0.23037781330885523]


def _filters():
    lo = np.array(DB4_DEC_LO)
    hi = np.array([(-1) ** (k + 1) * lo[len(lo) - 1 - k] for k in range(len(lo))])
    return lo, hi, lo[::-1].copy(), hi[::-1].copy()


def assemble(samples: DataFrame, keys: Sequence[str], length: int, pos: str = "t", value: str = "value") -> DataFrame:
    """One row per series: ``samples`` (array of ``length`` doubles; a missing
    position, null or NaN gives null) and ``n_valid``."""
    keys = list(keys)
    v = samples.dropDuplicates([*keys, pos]).select(
        *keys, F.col(pos).cast("int").alias("__t"),
        F.when(~F.isnan(F.col(value)), F.col(value).cast("double")).alias("__v"))
    g = v.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("__t", "__v"))).alias("__m"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda i: F.try_element_at(F.col("__m"), i))
    return g.select(*keys, arr.alias("samples")).withColumn(
        "n_valid", F.size(F.filter("samples", lambda x: x.isNotNull())).cast("int"))


def complete_series(assembled: DataFrame) -> DataFrame:
    """Series with no gap, as ``values``."""
    return assembled.where(F.col("n_valid") == F.size("samples")).withColumn("values", F.col("samples"))


def mean_of(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr)


def sliding_segments(series: DataFrame, keys: Sequence[str], length: int, step: int) -> DataFrame:
    """Full windows of ``length`` every ``step`` positions; the tail is dropped."""
    n = F.size("values")
    last = F.floor((n - length) / step) * step
    starts = F.when(n >= length, F.sequence(F.lit(0), last.cast("int"), F.lit(step))).otherwise(F.array().cast("array<int>"))
    seg = series.select(*keys, "values", F.explode(starts).alias("start"))
    seg = seg.select(*keys, F.col("start").cast("int"), F.slice("values", F.col("start") + 1, length).alias("values"))
    return seg.withColumn("mean", mean_of(F.col("values")))


def resample(assembled: DataFrame, keys: Sequence[str], depth: int) -> DataFrame:
    """Values at indexes ``floor(i * n / depth)`` of the gap-free sequence;
    shorter sequences padded with their last value."""
    valid = F.filter("samples", lambda x: x.isNotNull())
    d = assembled.select(*keys, valid.alias("v")).withColumn("n", F.size("v")).where(F.col("n") > 0)
    picked = F.transform(F.sequence(F.lit(0), F.lit(depth - 1)),
                         lambda i: F.element_at(F.col("v"), F.floor(i * F.col("n") / depth).cast("int") + 1))
    padded = F.concat(F.col("v"), F.array_repeat(F.element_at(F.col("v"), -1), F.lit(depth) - F.col("n")))
    return d.select(*keys, F.col("n").cast("int").alias("n_valid"),
                    F.when(F.col("n") >= depth, picked).otherwise(padded).alias("values"))


def _local_maxima(x: np.ndarray) -> list[int]:
    """Interior maxima; a flat top with lower values on both sides gives its
    middle position (lower middle for even widths)."""
    out, n, i = [], len(x), 1
    while i < n - 1:
        if x[i - 1] < x[i]:
            j = i
            while j + 1 < n and x[j + 1] == x[i]:
                j += 1
            if j + 1 < n and x[j + 1] < x[i]:
                out.append((i + j) // 2)
            i = j + 1
        else:
            i += 1
    return out


PEAKS_TYPE = T.ArrayType(T.StructType([T.StructField("t", T.IntegerType()), T.StructField("value", T.DoubleType())]))


def prominence(x: np.ndarray, p: int) -> float:
    """Height of peak ``p`` above the higher of the lowest points between it
    and the nearest higher value on each side (or the series end)."""
    left = p
    left_min = x[p]
    while left > 0 and x[left - 1] <= x[p]:
        left -= 1
        left_min = min(left_min, x[left])
    right = p
    right_min = x[p]
    while right < len(x) - 1 and x[right + 1] <= x[p]:
        right += 1
        right_min = min(right_min, x[right])
    return float(x[p] - max(left_min, right_min))


def find_peaks(series: DataFrame, height: float, distance: int, min_prominence: float | None = None) -> DataFrame:
    """Local maxima with value >= height (and prominence >= ``min_prominence``
    when given), thinned greedily: visiting peaks by value descending (ties
    by position), a peak closer than ``distance`` to one already kept is
    dropped.  Adds ``peaks`` (array of (t, value))."""

    @F.pandas_udf(PEAKS_TYPE)
    def peaks(values: pd.Series) -> pd.Series:
        res = []
        for v in values:
            x = np.asarray(v, dtype=float)
            cand = [p for p in _local_maxima(x) if x[p] >= height
                    and (min_prominence is None or prominence(x, p) >= min_prominence)]
            cand.sort(key=lambda p: (-x[p], p))
            kept: list[int] = []
            for p in cand:
                if all(abs(p - q) >= distance for q in kept):
                    kept.append(p)
            kept.sort()
            res.append([{"t": int(p), "value": float(x[p])} for p in kept])
        return pd.Series(res)

    return series.withColumn("peaks", peaks("values"))


def peak_segments(with_peaks: DataFrame, keys: Sequence[str], offset: int) -> DataFrame:
    """Slices from ``p - offset`` to ``q - offset`` (end excluded) between
    consecutive kept peaks; slices starting below 0 are skipped."""
    pairs = F.transform(F.sequence(F.lit(1), F.size("peaks") - 1),
                        lambda k: F.struct((F.element_at("peaks", k)["t"] - offset).alias("start"),
                                           (F.element_at("peaks", k + 1)["t"] - offset).alias("end")))
    segs = with_peaks.where(F.size("peaks") >= 2).select(*keys, "values", F.explode(pairs).alias("s"))
    segs = segs.where(F.col("s.start") >= 0)
    return segs.select(*keys, F.col("s.start").cast("int").alias("start"), F.col("s.end").cast("int").alias("end"),
                       F.slice("values", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")).alias("values"))


def _als_baseline(y: np.ndarray, lam: float, p: float, iters: int) -> np.ndarray:
    n = len(y)
    d = np.diff(np.eye(n), 2, axis=0)
    h = lam * (d.T @ d)
    w = np.ones(n)
    z = y
    for _ in range(iters):
        z = np.linalg.solve(np.diag(w) + h, w * y)
        w = np.where(y > z, p, 1 - p)
    return z


def remove_baseline(series: DataFrame, lam: float, p: float, iters: int) -> DataFrame:
    """Asymmetric least-squares baseline (Eilers and Boelens): solve
    ``(W + lam DᵀD) z = W y`` ``iters`` times, reweighting p above / 1-p below.
    Adds ``baseline``."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def baseline(values: pd.Series) -> pd.Series:
        return pd.Series([_als_baseline(np.asarray(v, dtype=float), lam, p, iters).tolist() for v in values])

    return series.withColumn("baseline", baseline("values"))


def _sym_index(idx: np.ndarray, n: int) -> np.ndarray:
    m = np.mod(idx, 2 * n)
    return np.where(m >= n, 2 * n - 1 - m, m)


def dwt(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level with half-sample symmetric extension; output length
    ``floor((n + taps - 1) / 2)``; works on a batch (rows are series)."""
    n, f = x.shape[-1], len(lo)
    out_len = (n + f - 1) // 2
    o = np.arange(out_len)
    idx = _sym_index((2 * o + 1)[:, None] - np.arange(f)[None, :], n)
    seg = x[..., idx]
    return seg @ lo, seg @ hi


def idwt(a: np.ndarray, d: np.ndarray, rlo: np.ndarray, rhi: np.ndarray) -> np.ndarray:
    """Inverse of ``dwt`` for the matching reconstruction filters; output
    length ``2 * len - taps + 2``."""
    m, f = a.shape[-1], len(rlo)
    out = np.zeros(a.shape[:-1] + (2 * m - f + 2,))
    for i in range(out.shape[-1]):
        for k in range(m):
            j = i + f - 2 - 2 * k
            if 0 <= j < f:
                out[..., i] += a[..., k] * rlo[j] + d[..., k] * rhi[j]
    return out


def wavedec(x: np.ndarray, level: int) -> list[np.ndarray]:
    lo, hi, _, _ = _filters()
    details = []
    a = x
    for _ in range(level):
        a, d = dwt(a, lo, hi)
        details.append(d)
    return [a] + details[::-1]


def waverec(coeffs: list[np.ndarray], length: int) -> np.ndarray:
    _, _, rlo, rhi = _filters()
    a = coeffs[0]
    for d in coeffs[1:]:
        if a.shape[-1] == d.shape[-1] + 1:
            a = a[..., :-1]
        a = idwt(a, d, rlo, rhi)
    return a[..., :length]


BANDS_TYPE = T.ArrayType(T.StructType([T.StructField("band", T.StringType()),
                                       T.StructField("coeffs", T.ArrayType(T.DoubleType()))]))


def _stack_equal(values: pd.Series) -> tuple[np.ndarray, bool]:
    lens = {len(v) for v in values}
    return (np.stack([np.asarray(v, dtype=float) for v in values]), True) if len(lens) == 1 else (None, False)


def wavelet_bands(series: DataFrame, level: int) -> DataFrame:
    """Adds ``bands``: [(a<level>, coeffs), (d<level>, ...), ..., (d1, ...)]."""
    names = [f"a{level}"] + [f"d{k}" for k in range(level, 0, -1)]

    @F.pandas_udf(BANDS_TYPE)
    def bands(values: pd.Series) -> pd.Series:
        if len(values) == 0:
            return pd.Series([], dtype=object)
        x, same = _stack_equal(values)
        rows = [wavedec(x, level)] if same else None
        out = []
        for r in range(len(values)):
            cs = [c[r] for c in rows[0]] if same else [c[0] for c in wavedec(np.asarray(values.iloc[r], float)[None, :], level)]
            out.append([{"band": b, "coeffs": c.tolist()} for b, c in zip(names, cs)])
        return pd.Series(out)

    return series.withColumn("bands", bands("values"))


def wavelet_denoise(series: DataFrame, level: int, fraction: float) -> DataFrame:
    """Soft-threshold each detail band at ``fraction`` x its (signed) maximum,
    then reconstruct to the original length.  Adds ``denoised``."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def denoise(values: pd.Series) -> pd.Series:
        out = []
        for v in values:
            x = np.asarray(v, dtype=float)
            cs = wavedec(x[None, :], level)
            for k in range(1, len(cs)):
                thr = fraction * cs[k].max()
                if thr > 0:
                    cs[k] = np.sign(cs[k]) * np.maximum(np.abs(cs[k]) - thr, 0.0)
            out.append(waverec(cs, len(x))[0].tolist())
        return pd.Series(out)

    return series.withColumn("denoised", denoise("values"))


def array_stats(arr: Column) -> Column:
    """Struct of mean, median (mean of the middle pair for even counts),
    population deviation and variance of a numeric array."""
    n = F.size(arr)
    mean = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / n
    var = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    s = F.array_sort(arr)
    mid = F.floor((n - 1) / 2).cast("int") + 1
    med = F.when(n % 2 == 1, F.element_at(s, mid)).otherwise(
        (F.element_at(s, mid) + F.element_at(s, mid + 1)) / 2)
    return F.struct(mean.alias("mean"), med.alias("median"), F.sqrt(var).alias("std"), var.alias("variance"))


def _dtw_costs(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """DTW cost (squared differences, no root) of one query against a batch."""
    m, n = len(q), c.shape[1]
    d = (q[None, :, None] - c[:, None, :]) ** 2
    acc = np.full((c.shape[0], m + 1, n + 1), np.inf)
    acc[:, 0, 0] = 0.0
    for i in range(1, m + 1):
        for j in range(1, n + 1):
            best = np.minimum(np.minimum(acc[:, i - 1, j], acc[:, i, j - 1]), acc[:, i - 1, j - 1])
            acc[:, i, j] = d[:, i - 1, j - 1] + best
    return acc[:, m, n]


def dtw_search(queries: list[tuple[int, int, list[float]]], segments: DataFrame, k: int) -> DataFrame:
    """Per query, the ``k`` segments of lowest DTW cost (ties by record, start),
    the query segment itself excluded.  ``queries`` is a short list of
    (record_id, start, values); the segment table stays distributed and each
    task keeps only its local top ``k`` per query."""

    def part(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            c = np.stack([np.asarray(v, dtype=float) for v in pdf["values"]])
            rec, st = pdf["record_id"].to_numpy(), pdf["start"].to_numpy()
            frames = []
            for qr, qs, qv in queries:
                cost = _dtw_costs(np.asarray(qv, dtype=float), c)
                keep = ~((rec == qr) & (st == qs))
                idx = np.nonzero(keep)[0]
                order = idx[np.lexsort((st[idx], rec[idx], cost[idx]))[:k]]
                frames.append(pd.DataFrame({"query_record_id": qr, "record_id": rec[order], "start": st[order],
                                            "cost": cost[order]}))
            yield pd.concat(frames, ignore_index=True)

    local = segments.select("record_id", "start", "values").mapInPandas(
        part, "query_record_id long, record_id long, start int, cost double")
    w = Window.partitionBy("query_record_id").orderBy("cost", "record_id", "start")
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("query_record_id", F.col("rank").cast("int"), "record_id", "start", "cost")
