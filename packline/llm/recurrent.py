"""A small gated recurrent network that predicts the next class in a sequence, in numpy."""

from __future__ import annotations

import numpy as np

UNITS = 16
STREAMS, WINDOW = 256, 16
END = 0  # the class that ends every sequence, and that each one is taken to start after


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


class GatedNetwork:
    """One layer of gated recurrent units between a class embedding and a softmax over classes."""

    def __init__(self, classes: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.shapes = {"embed": (classes, 3 * UNITS), "carry": (UNITS, 3 * UNITS), "out": (UNITS, classes), "level": (classes,)}
        self.w = {k: (rng.normal(size=s) * (0.0 if k == "level" else 0.2)).astype(np.float32) for k, s in self.shapes.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w[k].ravel() for k in self.shapes])

    def load(self, flat: np.ndarray) -> GatedNetwork:
        at = 0
        for k, shape in self.shapes.items():
            self.w[k] = np.asarray(flat[at : at + int(np.prod(shape))], dtype=np.float32).reshape(shape)
            at += int(np.prod(shape))
        return self

    def step(self, seen: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after a class was seen, and what the way back needs."""
        own, past = self.w["embed"][seen], h @ self.w["carry"]
        gates = _sigmoid(own[:, : 2 * UNITS] + past[:, : 2 * UNITS])
        keep, reset, recalled = gates[:, :UNITS], gates[:, UNITS:], past[:, 2 * UNITS :]
        new = np.tanh(own[:, 2 * UNITS :] + reset * recalled)
        return new + keep * (h - new), keep, reset, recalled, new

    def gradients(self, seen: np.ndarray, target: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients over one window (time first), truncated at its start, and the state at its end."""
        steps, rows = seen.shape
        trail, states = [], []
        for t in range(steps):
            h = h * (seen[t] != END)[:, None]  # each sequence starts afresh
            before = h
            h, *rest = self.step(seen[t], h)
            trail.append((before, *rest))
            states.append(h)
        hidden, flat = np.concatenate(states), target.ravel()
        wrong = np.exp(_log_softmax(hidden @ self.w["out"] + self.w["level"]))
        wrong[np.arange(len(flat)), flat] -= 1
        wrong /= len(flat)
        back = (wrong @ self.w["out"].T).reshape(steps, rows, UNITS)
        to_carry, to_embed = np.zeros_like(self.w["carry"]), np.empty((steps, rows, 3 * UNITS), dtype=np.float32)
        later = np.zeros((rows, UNITS), dtype=np.float32)
        for t in reversed(range(steps)):
            before, keep, reset, recalled, new = trail[t]
            change = back[t] + later
            to_new = change * (1 - keep) * (1 - new * new)
            to_keep = change * (before - new) * keep * (1 - keep)
            to_reset = to_new * recalled * reset * (1 - reset)
            to_embed[t] = np.concatenate([to_keep, to_reset, to_new], axis=1)
            past = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
            to_carry += before.T @ past
            later = (change * keep + past @ self.w["carry"].T) * (seen[t] != END)[:, None]
        one = np.zeros((steps * rows, len(self.w["embed"])), dtype=np.float32)
        one[np.arange(steps * rows), seen.ravel()] = 1
        return {"embed": one.T @ to_embed.reshape(-1, 3 * UNITS), "carry": to_carry, "out": hidden.T @ wrong, "level": wrong.sum(axis=0)}, h

    def learn(self, classes: np.ndarray, rate: float, passes: int = 1) -> GatedNetwork:
        """Adam over windows of parallel streams; the state is carried from window to window."""
        rows = max(1, min(STREAMS, len(classes) // (8 * WINDOW)))
        length = len(classes) // rows
        if not length:
            return self
        target = classes[: rows * length].reshape(rows, length).T.astype(np.int64)
        seen = np.concatenate([np.full((1, rows), END), target[:-1]])
        mean, square, step = {k: 0.0 for k in self.w}, {k: 0.0 for k in self.w}, 0
        starts = range(0, length, WINDOW)
        for p in range(passes):
            h = np.zeros((rows, UNITS), dtype=np.float32)
            for at in starts:
                found, h = self.gradients(seen[at : at + WINDOW], target[at : at + WINDOW], h)
                step += 1
                now = rate * max(0.05, 1 - step / (passes * len(starts)))
                for k, g in found.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.w[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def log10_of(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each whole sequence, run side by side with their states carried along."""
        sizes = np.array([len(s) for s in sequences], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        flat = np.concatenate([sequences[i] for i in order]) if len(order) else np.empty(0, np.uint8)
        sizes = sizes[order]
        begin = np.cumsum(sizes) - sizes
        total, h, t = np.zeros(len(order)), np.zeros((len(order), UNITS), dtype=np.float32), 0
        seen = np.full(len(order), END)
        active = int(np.searchsorted(-sizes, 0, side="left"))
        while active:
            states, targets, owners = [], [], []
            while active and sum(map(len, targets)) < 8192 and len(targets) < 128:
                h, target = self.step(seen[:active], h[:active])[0], flat[begin[:active] + t]
                states.append(h)
                targets.append(target)
                owners.append(np.arange(active))
                seen, t = target, t + 1
                active = int(np.searchsorted(-sizes[:active], -t, side="left"))
            chances = _log_softmax(np.concatenate(states) @ self.w["out"] + self.w["level"])
            target = np.concatenate(targets)
            total += np.bincount(np.concatenate(owners), weights=chances[np.arange(len(target)), target], minlength=len(total))
        out = np.empty(len(order))
        out[order] = total / np.log(10)
        return out
