"""A bidirectional gated recurrent network over bytes, in numpy.

The network reads a short run of bytes from both ends and gives every position a
probability for each label.  It is trained by backpropagation through time with
Adam.  Runs are handled in batches of one width; positions past a run's end leave
the state as it is and count for nothing.
"""

from __future__ import annotations

import numpy as np

WIDTH = 24  # bytes of a run; longer runs are cut into several


def as_matrix(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every run padded with zeros, and the runs' lengths."""
    sizes = np.array([len(r) for r in runs], dtype=np.int64)
    width = int(sizes.max()) if len(runs) else 0
    return np.frombuffer(b"".join(r.ljust(width, b"\0") for r in runs), dtype=np.uint8).reshape(len(runs), width), sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class ByteNetwork:
    """Parameters by name.  Each direction has an input row per byte for the
    three gates (update, reset, candidate), and a recurrent matrix for each."""

    def __init__(self, labels: list[str], hidden: int = 16, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        small = lambda *shape: (draw.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        self.weights = {"out": small(2 * hidden, len(labels)), "out_bias": np.zeros(len(labels), np.float32)}
        for way in ("forth", "back"):
            self.weights |= {f"{way}_in": small(256, 3 * hidden), f"{way}_gates": small(hidden, 2 * hidden),
                             f"{way}_new": small(hidden, hidden)}

    def _run(self, way: str, codes: np.ndarray, live: np.ndarray) -> list[tuple]:
        """States of one direction.  Each step keeps what training needs:
        (state before, update, reset, candidate, state after)."""
        h, n = np.zeros((len(codes), self.hidden), np.float32), self.hidden
        table, gates, new = (self.weights[f"{way}_{k}"] for k in ("in", "gates", "new"))
        steps, order = [], range(codes.shape[1])
        for t in order if way == "forth" else reversed(order):
            x = table[codes[:, t]]
            both = _sigmoid(x[:, :2 * n] + h @ gates)
            z, r = both[:, :n] * live[:, t, None], both[:, n:]  # past the end nothing is updated
            c = np.tanh(x[:, 2 * n:] + (r * h) @ new)
            after = h + z * (c - h)
            steps.append((h, z, r, c, after))
            h = after
        return steps if way == "forth" else steps[::-1]

    def _logits(self, codes: np.ndarray, sizes: np.ndarray) -> tuple:
        live = (np.arange(codes.shape[1]) < sizes[:, None]).astype(np.float32)
        forth, back = self._run("forth", codes, live), self._run("back", codes, live)
        states = np.concatenate([np.stack([s[4] for s in way], 1) for way in (forth, back)], axis=2)
        return states @ self.weights["out"] + self.weights["out_bias"], live, states, forth, back

    def log_probabilities(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log probability of every label at every position (run, position,
        label); zero past a run's end."""
        if not codes.size:
            return np.zeros((*codes.shape, len(self.labels)), np.float32)
        logits, live, *_ = self._logits(codes, sizes)
        logits -= logits.max(axis=2, keepdims=True)
        return (logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))) * live[:, :, None]

    def slopes(self, codes: np.ndarray, sizes: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per position and its gradient, by backpropagation through time."""
        logits, live, states, forth, back = self._logits(codes, sizes)
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        rows = np.arange(len(codes))
        loss = float(-(np.log(p[rows, :, target] + 1e-12) * live).sum() / live.sum())
        p[rows, :, target] -= 1
        p *= (live / live.sum())[:, :, None]
        out = {"out": np.tensordot(states, p, ([0, 1], [0, 1])), "out_bias": p.sum(axis=(0, 1))}
        from_above, n = p @ self.weights["out"].T, self.hidden
        for way, steps, part in (("forth", forth, slice(0, n)), ("back", back, slice(n, None))):
            gates, new = self.weights[f"{way}_gates"], self.weights[f"{way}_new"]
            d_in, d_gates, d_new = np.zeros((256, 3 * n), np.float32), np.zeros_like(gates), np.zeros_like(new)
            dh, order = np.zeros((len(codes), n), np.float32), range(len(steps))
            for t in reversed(order) if way == "forth" else order:
                h, z, r, c, _ = steps[t]
                dh = dh + from_above[:, t, part]
                dc = dh * z * (1 - c * c)
                through = dc @ new.T
                dz = dh * (c - h) * z * (1 - z) * live[:, t, None]
                both = np.concatenate([dz, through * h * r * (1 - r)], axis=1)
                d_new += (r * h).T @ dc
                d_gates += h.T @ both
                byte, place = np.unique(codes[:, t], return_inverse=True)
                sums = np.zeros((len(byte), len(codes)), np.float32)
                sums[place, rows] = 1
                d_in[byte] += sums @ np.concatenate([both, dc], axis=1)
                dh = dh * (1 - z) + through * r + both @ gates.T
            out |= {f"{way}_in": d_in, f"{way}_gates": d_gates, f"{way}_new": d_new}
        return loss, out


def train(runs: list[bytes], target: np.ndarray, labels: list[str], steps: int = 200, batch: int = 256,
          rate: float = 0.01, hidden: int = 16, seed: int = 5) -> ByteNetwork:
    """Train on runs with one label each, which holds at all their positions.
    Every label that has runs is drawn equally often.
    The draws are seeded: the same runs give the same network."""
    net, draw = ByteNetwork(labels, hidden, seed), np.random.default_rng(seed)
    if not runs or len(labels) < 2:
        return net
    codes, sizes = as_matrix(runs)
    by_label, counts = np.argsort(target, kind="stable"), np.bincount(target, minlength=len(labels))
    starts, present = np.cumsum(counts) - counts, np.flatnonzero(counts)
    mean, spread = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    for t in range(1, steps + 1):
        label = draw.choice(present, batch)
        own = by_label[starts[label] + draw.integers(0, counts[label])]
        width = int(sizes[own].max())
        _, slopes = net.slopes(codes[own, :width], sizes[own], target[own])
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
        step = rate * min(1.0, 3 * (steps - t + 1) / steps)
        for k, g in slopes.items():
            g = g * min(1.0, 1.0 / (size + 1e-9))
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            net.weights[k] -= (step * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(spread[k] / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    return net
