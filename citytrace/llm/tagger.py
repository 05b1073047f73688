"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

SIGNS = 130


def codes(text: str) -> np.ndarray:
    """ASCII characters as themselves; one code for other letters and one for everything else."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, np.where(points < 0x2000, 128, 129)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights of both reading directions, the output layer and the transitions between tags."""

    tags: int
    size: int = 12
    seed: int = 5
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            rng, h = np.random.default_rng(self.seed), self.size
            for side in "fb":
                self.weights[f"in_{side}"] = rng.normal(0, 0.3, (SIGNS, 4 * h))
                self.weights[f"back_{side}"] = rng.normal(0, h**-0.5 / 2, (h, 4 * h))
            self.weights |= {"out": rng.normal(0, 0.2, (2 * h, self.tags)), "bias": np.zeros(self.tags), "next": np.zeros((self.tags, self.tags))}

    def _read(self, signs: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (time x rows x size) of one direction."""
        h, steps = self.size, signs.shape[1]
        given, back = self.weights[f"in_{side}"].astype(np.float32), self.weights[f"back_{side}"].astype(np.float32)
        state, cell = (np.zeros((len(signs), h), np.float32) for _ in range(2))
        out, trace = np.zeros((steps, len(signs), h), np.float32), []
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            z = given[signs[:, t]] + state @ back
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            before, cell_before = state, cell
            cell = gates[:, h : 2 * h] * cell + gates[:, :h] * new
            bent = np.tanh(cell)
            state = out[t] = gates[:, 2 * h :] * bent
            if keep:
                trace.append((t, gates, new, before, cell_before, bent))
        return out, trace

    def scores(self, signs: np.ndarray) -> np.ndarray:
        """Score of each tag (time x rows x tags)."""
        states = np.concatenate([self._read(signs, side, False)[0] for side in "fb"], axis=2)
        return states @ self.weights["out"].astype(np.float32) + self.weights["bias"].astype(np.float32)

    def decode(self, signs: np.ndarray) -> np.ndarray:
        """Best tag sequence of every row (rows x time)."""
        scores, best = self.scores(signs), []
        step = self.weights["next"].astype(np.float32)
        total = scores[0]
        for score in scores[1:]:
            ways = total[:, :, None] + step
            best.append(ways.argmax(axis=1))
            total = ways.max(axis=1) + score
        path = [total.argmax(axis=1)]
        for choice in reversed(best):
            path.append(choice[np.arange(len(choice)), path[-1]])
        return np.array(path[::-1]).T

    def gradients(self, signs: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the rows and its gradients."""
        n, steps = signs.shape
        read = {side: self._read(signs, side, True) for side in "fb"}
        states = np.concatenate([read[side][0] for side in "fb"], axis=2).astype(float)
        scores, step = states @ self.weights["out"] + self.weights["bias"], self.weights["next"]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += _logsum(ahead[t - 1][:, :, None] + step, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _logsum(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        norm = _logsum(ahead[-1], 1)
        row, at = np.arange(n), tags.T
        error = np.exp(ahead + behind - norm[:, None])
        given = scores[np.arange(steps)[:, None], row, at].sum(axis=0) + step[at[:-1], at[1:]].sum(axis=0)
        error[np.arange(steps)[:, None], row, at] -= 1
        pairs = np.exp(ahead[:-1][:, :, :, None] + step + (scores[1:] + behind[1:])[:, :, None, :] - norm[None, :, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (at[:-1], at[1:]), 1)
        out = {"next": pairs / n, "bias": error.sum(axis=(0, 1)) / n, "out": np.einsum("tnh,tnk->hk", states, error) / n}
        into = error @ self.weights["out"].T / n
        for k, side in enumerate("fb"):
            out |= self._unread(signs, side, into[:, :, k * self.size : (k + 1) * self.size], read[side][1])
        return float((norm - given).mean()), out

    def _unread(self, signs: np.ndarray, side: str, error: np.ndarray, trace: list) -> dict[str, np.ndarray]:
        h, back = self.size, self.weights[f"back_{side}"]
        into, again = np.zeros((SIGNS, 4 * h)), np.zeros_like(back)
        state = cell = np.zeros((len(signs), h))
        for t, gates, new, before, cell_before, bent in reversed(trace):
            state = state + error[t]
            enter, hold, leave = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            cell = cell + state * leave * (1 - bent**2)
            z = np.concatenate([cell * new, cell * cell_before, state * bent], axis=1) * gates * (1 - gates)
            z = np.concatenate([z, cell * enter * (1 - new**2)], axis=1)
            np.add.at(into, signs[:, t], z)
            again += before.T @ z
            state, cell = z @ back.T, cell * hold
        return {f"in_{side}": into, f"back_{side}": again}

    def fit(self, signs: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 48, rate: float = 0.03) -> float:
        """Adam on random batches; returns the last losses' mean."""
        rng = np.random.default_rng(self.seed)
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        losses = []
        for i in range(1, steps + 1):
            rows = rng.integers(0, len(signs), batch)
            loss, slopes = self.gradients(signs[rows], tags[rows])
            losses.append(loss)
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                step = rate * (1 - 0.9 * i / steps) * mean[k] / (1 - 0.9**i)
                self.weights[k] -= step / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
        return float(np.mean(losses[-20:]))
