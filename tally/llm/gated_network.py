"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

It reads windows of word vectors. One unit per direction walks over the window, attention
weighs all states, and a linear layer turns their weighted mean into one logit.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """``inputs`` values per word, ``hidden`` states per direction."""

    def __init__(self, inputs: int, hidden: int, rng: np.random.Generator):
        def drawn(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.weights = {"query": drawn(2 * hidden), "out": drawn(2 * hidden), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": drawn(inputs, 3 * hidden), f"{way}_state": drawn(hidden, 2 * hidden),
                             f"{way}_new": drawn(hidden, hidden), f"{way}_bias": np.zeros(3 * hidden, np.float32)}

    def gate_inputs(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """What word vectors add to the gates of both directions; computed once per word."""
        return {way: vectors @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in ("ahead", "back")}

    def _walk(self, way: str, gates: np.ndarray, at: np.ndarray, filled: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each word, (steps, windows, hidden); gaps keep the state."""
        h, (steps, windows) = self.hidden, at.shape
        state = np.zeros((windows, h), np.float32)
        states = np.empty((steps, windows, h), np.float32)
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            x = gates[at[t]]
            both = _sigmoid(x[:, :2 * h] + state @ self.weights[f"{way}_state"])
            reset, update = both[:, :h], both[:, h:]
            new = 2 * _sigmoid(2 * (x[:, 2 * h:] + (reset * state) @ self.weights[f"{way}_new"])) - 1
            share = (1 - update) * filled[t][:, None]
            if trace is not None:
                trace.append((t, state, reset, update, new))
            state = state + share * (new - state)
            states[t] = state
        return states

    def logits(self, gates: dict[str, np.ndarray], at: np.ndarray, filled: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """One value per window; ``at`` (steps, windows) names the rows of ``gates``."""
        steps = {way: [] if trace is not None else None for way in ("ahead", "back")}
        states = np.concatenate([self._walk(way, gates[way], at, filled, steps[way]) for way in ("ahead", "back")], axis=2)
        heat = np.where(filled, states @ self.weights["query"], -1e9)
        heat = np.exp(heat - heat.max(axis=0))
        attention = heat / heat.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", attention, states)
        if trace is not None:
            trace |= {"steps": steps, "states": states, "attention": attention, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, vectors: np.ndarray, at: np.ndarray, filled: np.ndarray, labels: np.ndarray):
        """Logits, the log loss's gradients by weight, and those of the word vectors."""
        w, h, trace = self.weights, self.hidden, {}
        gates = self.gate_inputs(vectors)
        logits = self.logits(gates, at, filled, trace)
        error = (_sigmoid(logits) - labels) / len(labels)
        states, attention, pooled = trace["states"], trace["attention"], trace["pooled"]
        grads = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32)}
        d_pooled = error[:, None] * w["out"]
        d_attention = np.einsum("wh,twh->tw", d_pooled, states)
        d_heat = attention * (d_attention - (attention * d_attention).sum(axis=0))
        grads["query"] = np.einsum("tw,twh->h", d_heat, states)
        d_states = attention[:, :, None] * d_pooled + d_heat[:, :, None] * w["query"]
        d_vectors = np.zeros_like(vectors)
        for way, part in (("ahead", slice(0, h)), ("back", slice(h, 2 * h))):
            d_gates = np.zeros_like(gates[way])
            d_state_w, d_new_w = np.zeros_like(w[f"{way}_state"]), np.zeros_like(w[f"{way}_new"])
            carried = np.zeros((at.shape[1], h), np.float32)
            for t, state, reset, update, new in reversed(trace["steps"][way]):
                carried = carried + d_states[t][:, part]
                on = filled[t][:, None]
                d_new = carried * (1 - update) * on * (1 - new * new)
                d_update = carried * (state - new) * on * update * (1 - update)
                d_reset_state = d_new @ w[f"{way}_new"].T
                d_reset = d_reset_state * state * reset * (1 - reset)
                d_both = np.concatenate([d_reset, d_update], axis=1)
                d_new_w += (reset * state).T @ d_new
                d_state_w += state.T @ d_both
                np.add.at(d_gates, at[t], np.concatenate([d_both, d_new], axis=1))
                carried = carried * (1 - (1 - update) * on) + d_reset_state * reset + d_both @ w[f"{way}_state"].T
            grads |= {f"{way}_in": vectors.T @ d_gates, f"{way}_bias": d_gates.sum(axis=0),
                      f"{way}_state": d_state_w, f"{way}_new": d_new_w}
            d_vectors += d_gates @ w[f"{way}_in"].T
        return logits, grads, d_vectors


class Adam:
    """Adaptive steps for a set of named arrays, changed in place."""

    def __init__(self, arrays: dict[str, np.ndarray], rate: float):
        self.arrays, self.rate, self.turn = arrays, rate, 0
        self.means = {k: np.zeros_like(v) for k, v in arrays.items()}
        self.squares = {k: np.zeros_like(v) for k, v in arrays.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.turn += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.turn) / (1 - 0.9 ** self.turn)
        for k, g in grads.items():
            self.means[k] += 0.1 * (g - self.means[k])
            self.squares[k] += 0.001 * (g * g - self.squares[k])
            self.arrays[k] -= (scale * self.means[k] / (np.sqrt(self.squares[k]) + 1e-8)).astype(np.float32)
