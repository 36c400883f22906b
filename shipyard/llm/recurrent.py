"""A bidirectional gated recurrent network with attention pooling, trained and run in numpy.

It reads windows of words.  A word comes as the sum of two vectors: one looked up by the word, one
averaged over its character sequences.  The states of both directions are pooled by attention, and
the pooled state gives the window's log odds.  A document's log odds are the smooth maximum of its windows'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Rows of the two tables, size of a word's vector, states per direction, and size of the attention layer.
ROWS, INPUT, STATE, ATTENTION = 1 << 16, 16, 12, 12


@dataclass
class Vocabulary:
    """Distinct words of some texts: the table row of each, and the rows of its character sequences."""

    word: np.ndarray
    chars: np.ndarray
    first_char: np.ndarray  # where the sequences of each word begin

    def chosen(self, words: np.ndarray) -> Vocabulary:
        sizes = np.diff(np.r_[self.first_char, len(self.chars)])[words]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) - np.repeat(first - self.first_char[words], sizes)
        return Vocabulary(self.word[words], self.chars[at], first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _summed(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    return keys[order][first], np.add.reduceat(values[order], first)


def pooled(logits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Smooth maximum of the log odds of each document's windows."""
    top = np.maximum.reduceat(logits, first)
    sizes = np.diff(np.r_[first, len(logits)])
    return top + np.log(np.add.reduceat(np.exp(logits - np.repeat(top, sizes)), first))


class Network:
    """``logits`` scores windows; ``learn`` makes one step on a batch of whole documents; ``finish`` ends the training."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        made = lambda *shape: (rng.standard_normal(shape) / shape[-2] ** 0.5).astype(np.float32)
        self.weights = {
            "word": np.zeros((ROWS, INPUT), np.float32), "chars": np.zeros((ROWS, INPUT), np.float32),
            "input": made(2, INPUT, 3 * STATE), "state": made(2, STATE, 3 * STATE), "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "attend": made(2 * STATE, ATTENTION), "focus": made(ATTENTION, 1)[:, 0],
            "out": made(2 * STATE, 1)[:, 0], "base": np.full(1, -3, np.float32),
        }
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def _vectors(self, words: Vocabulary) -> np.ndarray:
        sizes = np.diff(np.r_[words.first_char, len(words.chars)])[:, None].astype(np.float32)
        return self.weights["word"][words.word] + np.add.reduceat(self.weights["chars"][words.chars], words.first_char) / np.sqrt(sizes)

    def _run(self, gates: np.ndarray, at: np.ndarray, real: np.ndarray, tape: list | None = None) -> tuple[np.ndarray, ...]:
        """States of both directions along the windows, and what attention makes of them."""
        w, (n, width) = self.weights, at.shape
        states = np.zeros((n, width, 2 * STATE), np.float32)
        h = np.zeros((2, n, STATE), np.float32)
        whole = bool(real.all())
        a = np.empty((2, n, 3 * STATE), gates.dtype)
        for t in range(width):
            back = width - 1 - t
            np.take(gates[0], at[:, t], axis=0, out=a[0], mode="clip")
            np.take(gates[1], at[:, back], axis=0, out=a[1], mode="clip")
            g = h @ w["state"]
            zr = _sigmoid(a[..., : 2 * STATE] + g[..., : 2 * STATE])
            z, r = zr[..., :STATE], zr[..., STATE:]
            new = np.tanh(a[..., 2 * STATE :] + r * g[..., 2 * STATE :])
            there = 1 if whole else np.stack([real[:, t], real[:, back]])[..., None].astype(np.float32)
            if tape is not None:
                tape.append((h, there, z, r, new, g[..., 2 * STATE :]))
            h = h + (1 - z) * (new - h) * there
            states[:, t, :STATE], states[:, back, STATE:] = h
        u = np.tanh(states @ w["attend"])
        e = np.where(real, u @ w["focus"], -1e9)
        weight = np.exp(e - e.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        context = np.einsum("nt,nts->ns", weight, states)
        return states, u, weight, context, context @ w["out"] + w["base"]

    def _gates(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights["input"] + self.weights["bias"]

    def logits(self, words: Vocabulary, at: np.ndarray, real: np.ndarray, block: int = 512) -> np.ndarray:
        """Log odds of windows; ``at`` has the number of each word, ``real`` tells where a window has words."""
        gates, out = self._gates(self._vectors(words)), np.empty(len(at), np.float32)
        order = np.argsort(real[:, -1], kind="stable")  # short windows together, so that the others need no mask
        for i in range(0, len(at), block):
            own = order[i : i + block]
            out[own] = self._run(gates, at[own], real[own])[-1]
        return out

    def learn(self, words: Vocabulary, at: np.ndarray, real: np.ndarray, first: np.ndarray, y: np.ndarray, rate: float) -> float:
        """One step on the windows of some documents, which begin at ``first`` and have labels ``y``; returns the loss."""
        loss, grads = self.gradients(words, at, real, first, y)
        self._steps += 1
        for name, (rows, grad) in grads.items():
            self._step(name, rows, grad, rate)
        return loss

    def finish(self) -> None:
        self._moments.clear()

    def gradients(self, words: Vocabulary, at: np.ndarray, real: np.ndarray, first: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """The loss, and for each table the rows that it depends on and how."""
        w, (n, width) = self.weights, at.shape
        own, at = np.unique(at, return_inverse=True)
        words, at = words.chosen(own), at.reshape(n, width)
        x, tape = self._vectors(words), []
        states, u, weight, context, logits = self._run(self._gates(x), at, real, tape)
        doc = pooled(logits, first)
        sizes = np.diff(np.r_[first, n])
        error = (_sigmoid(doc) - y) / len(y)
        d = (np.repeat(error, sizes) * np.exp(logits - np.repeat(doc, sizes))).astype(np.float32)
        grads = {"out": d @ context, "base": d.sum(keepdims=True)}
        d_context = d[:, None] * w["out"]
        d_weight = np.einsum("nts,ns->nt", states, d_context)
        d_e = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        grads["focus"] = np.einsum("nt,nta->a", d_e, u)
        d_u = d_e[..., None] * w["focus"] * (1 - u * u)
        grads["attend"] = np.einsum("nts,nta->sa", states, d_u, optimize=True)
        d_states = weight[..., None] * d_context[:, None] + d_u @ w["attend"].T
        grads["state"] = np.zeros_like(w["state"])
        d_gates = np.zeros((2, n, width, 3 * STATE), np.float32)
        d_h = np.zeros((2, n, STATE), np.float32)
        for t in range(width - 1, -1, -1):
            h, there, z, r, new, g = tape[t]
            back = width - 1 - t
            d_h = d_h + np.stack([d_states[:, t, :STATE], d_states[:, back, STATE:]])
            step = d_h * there
            d_new = step * (1 - z) * (1 - new * new)
            d_zr = np.concatenate([step * (h - new) * z * (1 - z), d_new * g * r * (1 - r)], axis=-1)
            d_g = np.concatenate([d_zr, d_new * r], axis=-1)
            d_gates[0, :, t], d_gates[1, :, back] = np.concatenate([d_zr, d_new], axis=-1)
            grads["state"] += h.transpose(0, 2, 1) @ d_g
            d_h = d_h * (1 - there * (1 - z)) + d_g @ w["state"].transpose(0, 2, 1)
        flat = np.concatenate([d_gates[0], d_gates[1]], axis=-1).reshape(-1, 6 * STATE)
        by_word = _summed(flat, at.ravel())[1]
        by_word = np.stack([by_word[:, : 3 * STATE], by_word[:, 3 * STATE :]])
        grads["input"], grads["bias"] = x.T @ by_word, by_word.sum(axis=1, keepdims=True)
        d_x = (by_word @ w["input"].transpose(0, 2, 1)).sum(axis=0)
        sizes = np.diff(np.r_[words.first_char, len(words.chars)])
        by_table = {name: (slice(None), grad) for name, grad in grads.items()}
        by_table["word"] = _summed(d_x, words.word)
        by_table["chars"] = _summed(np.repeat(d_x / np.sqrt(sizes)[:, None], sizes, axis=0).astype(np.float32), words.chars)
        return float(np.mean(np.logaddexp(0, np.where(y > 0, -doc, doc)))), by_table

    def _step(self, name: str, rows: np.ndarray | slice, grad: np.ndarray, rate: float) -> None:
        """Adam on some rows of a table."""
        table = self.weights[name]
        mean, square = self._moments.setdefault(name, (np.zeros_like(table), np.zeros_like(table)))
        mean[rows] += 0.1 * (grad - mean[rows])
        square[rows] += 0.01 * (grad * grad - square[rows])
        scale = rate * np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        table[rows] -= scale * mean[rows] / (np.sqrt(square[rows]) + 1e-6)
