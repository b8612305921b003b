"""A bidirectional gated recurrent network over bytes that labels every position, in numpy.

Each direction reads the bytes of a window in order and keeps ``hidden``
numbers of state:

    z, r = sigmoid(E[byte] + h U)        update and reset gates
    n    = tanh(F[byte] + (r h) V)       candidate state
    h    = h + z (n - h)

Both states at a position give the position's label probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

F32 = np.float32


@dataclass
class BiGru:
    """Parameters; the first axis of each of the first five is the direction (forward, backward)."""

    gate_in: np.ndarray  # (2, 256, 2 hidden), update then reset
    gate_state: np.ndarray  # (2, hidden, 2 hidden)
    new_in: np.ndarray  # (2, 256, hidden)
    new_state: np.ndarray  # (2, hidden, hidden)
    out: np.ndarray  # (2, hidden, labels)
    bias: np.ndarray  # (labels,)

    @classmethod
    def random(cls, hidden: int, labels: int, seed: int = 7) -> BiGru:
        draw = np.random.default_rng(seed)
        near = lambda *shape, scale=0.3: draw.normal(0, scale, shape).astype(F32)
        return cls(near(2, 256, 2 * hidden), near(2, hidden, 2 * hidden), near(2, 256, hidden),
                   near(2, hidden, hidden), near(2, hidden, labels), np.zeros(labels, F32))

    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def _read(self, data: np.ndarray, d: int, kept: list | None = None) -> np.ndarray:
        """States (steps, windows, hidden) of direction ``d`` over ``data`` (steps, windows)."""
        steps, n = data.shape
        hidden = self.new_state.shape[1]
        # sigmoid(a) = 0.5 tanh(a / 2) + 0.5
        gate_in, gate_state = self.gate_in[d] * F32(0.5), self.gate_state[d] * F32(0.5)
        new_in, new_state = self.new_in[d], self.new_state[d]
        states = np.empty((steps, n, hidden), F32)
        h = np.zeros((n, hidden), F32)
        for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
            gates = gate_in.take(data[t], 0)
            gates += h @ gate_state
            np.tanh(gates, gates)
            gates *= F32(0.5)
            gates += F32(0.5)
            z, r = gates[:, :hidden], gates[:, hidden:]
            new = new_in.take(data[t], 0)
            new += (r * h) @ new_state
            np.tanh(new, new)
            if kept is not None:
                kept.append((t, h, z, r, new))
            h = np.add(h, z * (new - h), out=states[t])
        return states

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Label probabilities (steps, windows, labels) of every position of ``data`` (steps, windows)."""
        scores = self._read(data, 0) @ self.out[0]
        scores += self._read(data, 1) @ self.out[1]
        scores += self.bias
        np.exp(np.minimum(scores, F32(60), out=scores), out=scores)
        scores /= scores @ np.ones((scores.shape[2],) * 2, F32)  # faster than a sum over a few labels
        return scores

    def slopes(self, data: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss, and its slope in every parameter, by backpropagation through time.

        ``labels`` has a label per window; ``weight`` (steps, windows) is 0 at padding.
        """
        kept: tuple[list, list] = ([], [])
        states = [self._read(data, d, kept[d]) for d in (0, 1)]
        scores = states[0] @ self.out[0] + states[1] @ self.out[1] + self.bias
        scores -= scores.max(2, keepdims=True)
        share = np.exp(scores)
        share /= share.sum(2, keepdims=True)
        total = max(float(weight.sum()), 1.0)
        at = np.arange(data.shape[1])
        loss = -float((np.log(share[:, at, labels] + 1e-9) * weight).sum()) / total
        share[:, at, labels] -= 1
        share *= (weight / total)[:, :, None].astype(F32)
        down = [np.zeros_like(p) for p in self.parameters()]
        gate_in, gate_state, new_in, new_state, out, bias = down
        bias += share.sum((0, 1))
        hidden = self.new_state.shape[1]
        for d in (0, 1):
            out[d] = np.tensordot(states[d], share, ((0, 1), (0, 1)))
            above = share @ self.out[d].T
            carry = np.zeros((data.shape[1], hidden), F32)
            by_byte: list[np.ndarray] = []
            for t, h, z, r, new in reversed(kept[d]):
                carry += above[t]
                to_new = carry * z * (1 - new * new)
                reset = r * h
                to_reset = to_new @ self.new_state[d].T
                to_gates = np.concatenate([carry * (new - h) * z * (1 - z), to_reset * h * r * (1 - r)], 1)
                new_state[d] += reset.T @ to_new
                gate_state[d] += h.T @ to_gates
                by_byte.append(np.concatenate([to_gates, to_new], 1))
                carry = carry * (1 - z) + to_reset * r + to_gates @ self.gate_state[d].T
            read = data[[t for t, *_ in reversed(kept[d])]].ravel()
            order = np.argsort(read, kind="stable")
            seen, first = np.unique(read[order], return_index=True)
            sums = np.add.reduceat(np.concatenate(by_byte)[order], first)
            gate_in[d, seen], new_in[d, seen] = sums[:, :2 * hidden], sums[:, 2 * hidden:]
        return loss, down


def train(windows: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_labels: int, *, hidden: int = 8, batch: int = 256,
          rounds: int = 600, rate: float = 0.02, seed: int = 7) -> BiGru:
    """Fit with Adam on ``windows`` (rows of bytes, 0 where padded), of which each text has ``counts`` in a row.

    ``labels`` has one label per text.  Every label is drawn equally often, so is every text of a label, and so is
    every window of a text.
    """
    model = BiGru.random(hidden, n_labels, seed)
    draw = np.random.default_rng(seed)
    first = np.cumsum(counts) - counts
    by_label = [texts for k in range(n_labels) if len(texts := np.flatnonzero((labels == k) & (counts > 0)))]
    if not by_label:
        return model
    mean = [np.zeros_like(p) for p in model.parameters()]
    square = [np.zeros_like(p) for p in model.parameters()]
    for step in range(1, rounds + 1):
        texts = np.concatenate([draw.choice(t, -(-batch // len(by_label))) for t in by_label])
        rows = first[texts] + draw.integers(0, counts[texts])
        data = np.ascontiguousarray(windows[rows].T)
        _, slopes = model.slopes(data, labels[texts], (data > 0).astype(F32))
        size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        now = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
        for p, s, m, q in zip(model.parameters(), slopes, mean, square):
            s *= F32(min(1.0, 1.0 / (size + 1e-9)))
            m += F32(0.1) * (s - m)
            q += F32(0.01) * (s * s - q)
            p -= F32(now) * (m / F32(1 - 0.9 ** step)) / (np.sqrt(q / F32(1 - 0.99 ** step)) + F32(1e-8))
    return model
