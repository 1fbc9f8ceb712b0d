"""Motion histograms and action recognition on made-up flow fields."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import motion
from quarry.operators.motion import frame_histograms
from quarry.plans import vision
from quarry.sources.tables import SCHEMAS

NOW = datetime.datetime(2025, 3, 1)


def pixel_by_pixel(dx, dy):
    rows, columns = dx.shape[0] // 8, dx.shape[1] // 8
    cells = np.zeros((rows, columns, 9))
    for y in range(rows * 8):
        for x in range(columns * 8):
            speed = math.hypot(dx[y, x], dy[y, x])
            angle = math.degrees(math.atan2(dy[y, x], dx[y, x])) % 180
            cells[y // 8, x // 8, 8 if speed <= 1 else min(7, int(angle // 22.5))] += speed / 64
    return {(y, x, 2 * j + i, b): cells[y + j, x + i, b] / math.sqrt(cells[y:y + 2, x:x + 2].sum() ** 2 + 1e-5)
            for y in range(rows - 1) for x in range(columns - 1) for j in (0, 1) for i in (0, 1) for b in range(9)}


@pytest.mark.parametrize("size", [(16, 16), (28, 36), (15, 40), (25, 31)])
def test_blocks_match_single_pixels(size):
    flow = np.random.default_rng(1).normal(scale=2, size=(2, 3, *size)).round(1)
    flow[:, 1] = 0
    got = frame_histograms(*flow)
    for i in range(3):
        expected = pixel_by_pixel(*flow[:, i])
        assert got[i].size == len(expected)
        assert all(got[i][k] == pytest.approx(v) for k, v in expected.items())


def test_many_frames_are_computed_in_parts(monkeypatch):
    draw, most = np.random.default_rng(3), []
    sizes = [((16, 24), (20, 18))[i % 3 == 0] for i in range(3000)]
    flows = [[draw.normal(size=w * h).astype(np.float32) for w, h in sizes] for _ in "xy"]
    monkeypatch.setattr(motion, "frame_histograms", lambda dx, dy: most.append(dx.size) or frame_histograms(dx, dy))
    got = motion._histograms.func(*(pa.array(x, pa.int32()) for x in zip(*sizes)), *(pa.array(f, pa.list_(pa.float32())) for f in flows))
    assert len(got) == 3000 and max(most) <= 1 << 18
    for i in (0, 1, 1500, 2999):
        w, h = sizes[i]
        expected = frame_histograms(*(f[i].reshape(1, h, w) for f in flows))[0]
        assert [v["value"] for v in got[i].as_py()] == expected.ravel().tolist()


@pytest.fixture(scope="module")
def clips(spark, tmp_path_factory):
    """Ten groups of clips that move across or down, with odd frames among them."""
    draw, rows = np.random.default_rng(2), []
    def row(media, kind, group, pos=0, label=None, w=None, h=None, dx=None, dy=None):
        return (media, kind, group, pos, label, NOW, w, h, dx, dy, None)
    for c in range(60):
        label, (w, h) = ("across", "down")[c % 2], ((16, 16), (20, 18))[c % 3 == 0]
        rows.append(row(c, "clip", c // 6, label=None if c == 7 else label))
        for f in range(3):
            moves = [(draw.normal(size=w * h) * .1 + 4 * (side == c % 2)).tolist() for side in (0, 1)]
            rows.append(row(c, "frame", c // 6, f, None, w, h, *moves))
        rows += [rows[-1], row(c, "frame", c // 6, 8, None, w, h), row(c, "frame", c // 6, 9, None, w, h, [1.0], [1.0])]
    rows.append(row(99, "clip", 3, label="across"))
    root = str(tmp_path_factory.mktemp("clips"))
    spark.createDataFrame(rows, SCHEMAS["visual_records"]).write.parquet(os.path.join(root, "visual_records.parquet"))
    return root


def test_histograms_are_means_over_frames(spark, clips):
    frames = [r for r in spark.read.parquet(clips + "/visual_records.parquet").where("kind = 'frame' and media_id = 3").collect() if r.pos < 3]
    parts = [pixel_by_pixel(*(np.array(f, dtype=np.float32).reshape(r.height, r.width) for f in (r.flow_x, r.flow_y))) for r in {r.pos: r for r in frames}.values()]
    got = {(r.block_y, r.block_x, r.cell, r.bin): r.value for r in vision.orientation_histograms(spark, clips).where("clip_id = 3").collect()}
    assert got == {k: pytest.approx(np.mean([p[k] for p in parts])) for k in parts[0]}


def test_actions_of_unseen_groups(spark, clips, tmp_path):
    found = vision.action_recognition(spark, clips, str(tmp_path)).collect()
    groups = {r.clip_id // 6 for r in found}
    assert len(groups) == 2 and sorted(r.clip_id for r in found) == sorted(c for g in groups for c in range(6 * g, 6 * g + 6) if c != 7)
    assert all(r.predicted == r.action for r in found)
    assert sum(r.clips for r in spark.read.parquet(str(tmp_path / "confusion")).collect()) == len(found)
