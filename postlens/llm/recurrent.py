"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as the sum of embeddings: one of the word and some of its first
and last characters.  Both directions read a window; attention weighs their
states, and the weighted sum gives one logit.
"""

from __future__ import annotations

import numpy as np

INPUTS = 8
STATES = 8


def chance(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class WindowNetwork:
    """Scores windows given as (channel, window, place) arrays of embedding rows; row 0 pads the end."""

    def __init__(self, sizes: list[int], seed: int = 8):
        random = np.random.default_rng(seed)
        some = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {f"embedding{i}": some(size, INPUTS, scale=0.1) for i, size in enumerate(sizes)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": some(INPUTS, 3 * STATES, scale=0.4), f"{way}_bias": np.zeros(3 * STATES, np.float32),
                             f"{way}_state": some(STATES, 3 * STATES, scale=0.3)}
        self.weights |= {"attend": some(2 * STATES, scale=0.3), "out": some(2 * STATES, scale=0.3), "out_bias": np.full(1, -2, np.float32)}

    def _read(self, way: str, inputs: np.ndarray, real: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each place; padded places leave the state as it is."""
        w = self.weights
        gates = inputs @ w[f"{way}_in"] + w[f"{way}_bias"]
        state = np.zeros((inputs.shape[1], STATES), np.float32)
        states = np.empty((*inputs.shape[:2], STATES), np.float32)
        for t in range(len(inputs)) if way == "ahead" else reversed(range(len(inputs))):
            own = state @ w[f"{way}_state"]
            both = chance(gates[t, :, :2 * STATES] + own[:, :2 * STATES])
            reset, stay = both[:, :STATES], both[:, STATES:]
            new = np.tanh(gates[t, :, 2 * STATES:] + reset * own[:, 2 * STATES:])
            move = (1 - stay) * real[t]
            if keep is not None:
                keep.append((t, state, reset, stay, new, own[:, 2 * STATES:]))
            state = state + move * (new - state)
            states[t] = state
        return states

    def logits(self, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        w = self.weights
        rows = rows.transpose(0, 2, 1)
        real = (rows[0] > 0)[:, :, None].astype(np.float32)
        inputs = sum(w[f"embedding{i}"][channel] for i, channel in enumerate(rows))
        steps = {"ahead": None if keep is None else [], "back": None if keep is None else []}
        states = np.concatenate([self._read(way, inputs, real, steps[way]) for way in steps], 2)
        weight = np.exp(states @ w["attend"]) * real[:, :, 0]
        weight /= weight.sum(0) + 1e-9
        pooled = (weight[:, :, None] * states).sum(0)
        if keep is not None:
            keep.update(rows=rows, real=real, inputs=inputs, steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ w["out"] + w["out_bias"]

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by back-propagation through all places."""
        w, k = self.weights, {}
        error = (chance(self.logits(rows, k)) - labels).astype(np.float32) / len(labels)
        found = {"out": k["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_weight = (k["states"] * to_pooled).sum(2)
        to_score = k["weight"] * (to_weight - (k["weight"] * to_weight).sum(0))
        found["attend"] = np.einsum("tb,tbs->s", to_score, k["states"])
        to_states = k["weight"][:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
        to_inputs = np.zeros_like(k["inputs"])
        for part, way in enumerate(("ahead", "back")):
            recurrent = w[f"{way}_state"]
            to_gates = np.zeros((*k["inputs"].shape[:2], 3 * STATES), np.float32)
            in_recurrent = np.zeros_like(recurrent)
            later = np.zeros((len(labels), STATES), np.float32)
            for t, state, reset, stay, new, own in reversed(k["steps"][way]):
                now = later + to_states[t, :, part * STATES:(part + 1) * STATES]
                change = now * k["real"][t]
                to_new = change * (1 - stay) * (1 - new * new)
                to_stay = change * (state - new) * stay * (1 - stay)
                to_reset = to_new * own * reset * (1 - reset)
                to_gates[t] = np.concatenate((to_reset, to_stay, to_new), 1)
                to_own = np.concatenate((to_reset, to_stay, to_new * reset), 1)
                in_recurrent += state.T @ to_own
                later = now - change * (1 - stay) + to_own @ recurrent.T
            found |= {f"{way}_state": in_recurrent, f"{way}_bias": to_gates.sum((0, 1)),
                      f"{way}_in": np.tensordot(k["inputs"], to_gates, ((0, 1), (0, 1)))}
            to_inputs += to_gates @ w[f"{way}_in"].T
        flat = to_inputs.reshape(-1, INPUTS)
        for i, channel in enumerate(k["rows"]):
            size = len(w[f"embedding{i}"])
            found[f"embedding{i}"] = np.stack([np.bincount(channel.ravel(), column, size) for column in flat.T], 1)
        return found

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.01, seed: int = 9) -> None:
        """Adam over random batches, the rate falling to zero."""
        random = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            at = random.integers(0, len(labels), min(batch, len(labels)))
            now = rate * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(rows[:, at], labels[at]).items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.01 * (gradient * gradient - square[name])
                self.weights[name] -= (now * (mean[name] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
