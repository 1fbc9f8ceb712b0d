"""Motion descriptors of video frames: histograms of how things move in each cell of the
picture.

A cell holds the mean speed of its pixels for each of eight directions, opposite ones
taken as one, and for pixels that stand still.  Neighbouring cells form blocks, which
are brought to a common scale.  Pixels past the last whole cell are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL, BLOCK, DIRECTIONS, STILL = 8, 2, 8, 1.0
BINS = DIRECTIONS + 1
PIXELS_AT_ONCE = 1 << 18  # of the frames that are computed together
VALUE = T.StructType([T.StructField(n, T.IntegerType()) for n in ("block_y", "block_x", "cell", "bin")] + [T.StructField("value", T.DoubleType())])


def frame_histograms(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    """Normalised blocks of frames of one size (frame, row, column): frame, block row,
    block column, cell within the block, bin."""
    frames, rows, columns = len(dx), dx.shape[1] // CELL, dx.shape[2] // CELL
    if rows < BLOCK or columns < BLOCK:
        return np.zeros((frames, 0, 0, BLOCK * BLOCK, BINS))
    dx, dy = (a[:, :rows * CELL, :columns * CELL].astype(np.float64) for a in (dx, dy))
    speed = np.hypot(dx, dy)
    angle = np.degrees(np.arctan2(dy, dx)) % 180
    bins = np.where(speed <= STILL, DIRECTIONS, np.minimum(angle * DIRECTIONS // 180, DIRECTIONS - 1)).astype(np.int64)
    cell = np.arange(rows * CELL)[:, None] // CELL * columns + np.arange(columns * CELL) // CELL
    place = (np.arange(frames)[:, None, None] * rows * columns + cell) * BINS + bins
    votes = np.bincount(place.ravel(), weights=speed.ravel(), minlength=frames * rows * columns * BINS) / CELL ** 2
    votes = votes.reshape(frames, rows, columns, BINS)
    blocks = np.stack([votes[:, y:rows - BLOCK + 1 + y, x:columns - BLOCK + 1 + x] for y in range(BLOCK) for x in range(BLOCK)], axis=3)
    return blocks / np.sqrt(blocks.sum(axis=(3, 4), keepdims=True) ** 2 + 1e-5)


def _values(sizes: np.ndarray, flow_x: pa.Array, flow_y: pa.Array) -> pa.Array:
    out: list = [None] * len(sizes)
    for w, h in np.unique(sizes, axis=0):
        own = np.flatnonzero((sizes == (w, h)).all(axis=1))
        flows = [pc.take(a, pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), h, w) for a in (flow_x, flow_y)]
        values = frame_histograms(*flows)
        places = np.indices(values.shape[1:]).reshape(4, -1).astype(np.int32)
        for i, v in zip(own, values.reshape(len(own), -1)):
            out[i] = pa.StructArray.from_arrays([*map(pa.array, places), pa.array(v)], fields=list(_KIND))
    ends = np.cumsum([0] + [len(o) for o in out])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(out))


@F.arrow_udf(T.ArrayType(VALUE))
def _histograms(width: pa.Array, height: pa.Array, flow_x: pa.Array, flow_y: pa.Array) -> pa.Array:
    sizes = np.stack([a.to_numpy(zero_copy_only=False).astype(np.int64) for a in (width, height)], axis=1)
    pixels, parts, start = np.cumsum(sizes.prod(axis=1)), [], 0
    while start < len(sizes):  # a few frames at a time, one at least: their intermediate tables are much larger than they are
        done = int(pixels[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(pixels, done + PIXELS_AT_ONCE, side="right")))
        parts.append(_values(sizes[start:stop], *(a.slice(start, stop - start) for a in (flow_x, flow_y))))
        start = stop
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_KIND))


_KIND = pa.struct([(n, pa.int32()) for n in ("block_y", "block_x", "cell", "bin")] + [("value", pa.float64())])


def motion_histograms(width: str, height: str, flow_x: str, flow_y: str) -> Column:
    """The values of one frame.  All its columns must be known and fit together."""
    return _histograms(F.col(width), F.col(height), F.col(flow_x), F.col(flow_y))
