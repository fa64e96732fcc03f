"""A small sequence tagger for characters: bidirectional LSTM with CRF transitions.

Everything is plain numpy. Texts come as arrays of character classes cut into
windows of one length; the tagger gives each character a label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _run_forward(x: np.ndarray, inputs: np.ndarray, within: np.ndarray) -> dict[str, np.ndarray]:
    """One LSTM over classes x[time, batch]; gates are in, forget, out, new."""
    steps, batch = x.shape
    h_size = within.shape[0]
    gates = np.empty((steps, batch, 4 * h_size), inputs.dtype)
    h, c = np.zeros((steps + 1, batch, h_size), inputs.dtype), np.zeros((steps + 1, batch, h_size), inputs.dtype)
    for t in range(steps):
        z = inputs[x[t]] + h[t] @ within
        z[:, : 3 * h_size] = _sigmoid(z[:, : 3 * h_size])
        z[:, 3 * h_size :] = np.tanh(z[:, 3 * h_size :])
        gates[t] = z
        i, f, o, g = np.split(z, 4, 1)
        c[t + 1] = f * c[t] + i * g
        h[t + 1] = o * np.tanh(c[t + 1])
    return {"h": h, "c": c, "gates": gates}


def _run_backward(x: np.ndarray, run: dict[str, np.ndarray], within: np.ndarray, above: np.ndarray, classes: int):
    """Gradients of the input table and the recurrent weights; ``above`` is that of the outputs."""
    by_input, by_within = np.zeros((classes, within.shape[1])), np.zeros_like(within)
    dh, dc = np.zeros_like(run["h"][0]), np.zeros_like(run["h"][0])
    for t in reversed(range(len(x))):
        i, f, o, g = np.split(run["gates"][t], 4, 1)
        dh = dh + above[t]
        cell = np.tanh(run["c"][t + 1])
        dc = dc + dh * o * (1 - cell**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * run["c"][t] * f * (1 - f), dh * cell * o * (1 - o), dc * i * (1 - g**2)], 1)
        np.add.at(by_input, x[t], dz)
        by_within += run["h"][t].T @ dz
        dh, dc = dz @ within.T, dc * f
    return by_input, by_within


@dataclass
class CharTagger:
    """``weights``: input tables and recurrent weights of both directions, output layer, transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, classes: int, labels: int, hidden: int, seed: int = 0) -> CharTagger:
        draw = np.random.default_rng(seed)
        w = {}
        for d in "fb":
            w[f"in_{d}"] = draw.normal(0, 0.3, (classes, 4 * hidden))
            w[f"in_{d}"][:, hidden : 2 * hidden] += 1
            w[f"rec_{d}"] = draw.normal(0, 0.5 / np.sqrt(hidden), (hidden, 4 * hidden))
        w["out"] = draw.normal(0, 0.3, (2 * hidden + 1, labels))
        w["move"] = np.zeros((labels, labels))
        return cls(w)

    def _emissions(self, x: np.ndarray):
        w = self.weights
        ahead = _run_forward(x, w["in_f"], w["rec_f"])
        back = _run_forward(x[::-1], w["in_b"], w["rec_b"])
        seen = np.concatenate([ahead["h"][1:], back["h"][1:][::-1], np.ones((*x.shape, 1), w["out"].dtype)], 2)
        return seen @ w["out"], seen, ahead, back

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log likelihood a window of labels y[time, batch], and its gradients."""
        w, (steps, batch) = self.weights, x.shape
        emit, seen, ahead, back = self._emissions(x)
        move, columns = w["move"], np.arange(batch)
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, steps):
            alpha[t] = emit[t] + _log_sum(alpha[t - 1][:, :, None] + move, 1)
        for t in reversed(range(steps - 1)):
            beta[t] = _log_sum(move + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        by_emit = np.exp(alpha + beta - total[:, None])
        right = emit[np.arange(steps)[:, None], columns, y].sum() + move[y[:-1], y[1:]].sum()
        np.add.at(by_emit, (np.arange(steps)[:, None], columns[None, :], y), -1)
        by_move = np.exp(alpha[:-1][:, :, :, None] + move + (emit[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.add.at(by_move, (y[:-1], y[1:]), -1)
        above = by_emit @ w["out"].T
        hidden = w["rec_f"].shape[0]
        g = {"out": np.einsum("tbh,tbl->hl", seen, by_emit), "move": by_move}
        g["in_f"], g["rec_f"] = _run_backward(x, ahead, w["rec_f"], above[:, :, :hidden], len(w["in_f"]))
        g["in_b"], g["rec_b"] = _run_backward(x[::-1], back, w["rec_b"], above[::-1, :, hidden : 2 * hidden], len(w["in_b"]))
        return float(total.sum() - right) / batch, {k: v / batch for k, v in g.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 32, rate: float = 0.03) -> float:
        """Train on windows x[window, time] with labels y; returns the last pass's mean loss."""
        draw = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, losses, passes = 0, [0.0], -(-steps * batch // len(x))
        for p in range(passes):
            losses = []
            for rows in np.array_split(draw.permutation(len(x)), -(-len(x) // batch)):
                loss, gradients = self._gradients(x[rows].T, y[rows].T)
                losses.append(loss)
                step += 1
                for k, g in gradients.items():
                    g = np.clip(g, -5, 5)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] -= rate * (1 - p / passes) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return float(np.mean(losses))

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest labels of windows x[window, time]."""
        x = x.T
        emit = self._emissions(x)[0]
        best = emit[0]
        came = np.empty(emit.shape, np.int8)
        for t in range(1, len(x)):
            ways = best[:, :, None] + self.weights["move"]
            came[t] = ways.argmax(1)
            best = ways.max(1) + emit[t]
        out = np.empty(x.shape, np.int64)
        out[-1] = best.argmax(1)
        for t in reversed(range(1, len(x))):
            out[t - 1] = came[t, np.arange(x.shape[1]), out[t]]
        return out.T
