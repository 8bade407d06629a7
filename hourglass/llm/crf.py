"""A linear-chain conditional random field over tokens with binary features.

Tags are outside, begin and inside.  A token's features are the bits of a number.
Sequences begin and end outside, and "inside" never follows "outside".
"""

from __future__ import annotations

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
_NEVER = -1e9


class TokenTagger:
    """Weights of the field: ``emit[feature, tag]`` and ``step[tag, next tag]``."""

    def __init__(self, n_features: int):
        self.emit = np.zeros((n_features, 3))
        self.step = np.zeros((3, 3))
        self.step[OUTSIDE, INSIDE] = _NEVER

    def _features(self, bits: np.ndarray) -> np.ndarray:
        return (bits[..., None] >> np.arange(len(self.emit))) & 1

    def fit(
        self, bits: np.ndarray, tags: np.ndarray, sizes: np.ndarray,
        rounds: int = 300, rate: float = 0.1, ridge: float = 1e-3,
    ) -> TokenTagger:
        """Maximise the likelihood of padded sequences ``(n, length)`` by Adam steps."""
        x = self._features(bits).astype(float)
        n, length = bits.shape
        real = np.arange(length)[None, :] < sizes[:, None]
        truth = np.eye(3)[tags] * real[..., None]
        before = np.concatenate((np.zeros((n, 1), int), tags[:, :-1]), axis=1)
        truth_steps = np.einsum("nta,ntb->ab", np.eye(3)[before] * real[..., None], truth)
        moments = [np.zeros_like(self.emit), np.zeros_like(self.emit), np.zeros((3, 3)), np.zeros((3, 3))]
        for turn in range(1, rounds + 1):
            node, steps = self._marginals(x, real)
            grads = (
                x.reshape(-1, x.shape[2]).T @ (truth - node).reshape(-1, 3) / n - ridge * self.emit,
                (truth_steps - steps) / n - ridge * np.where(self.step > _NEVER / 2, self.step, 0),
            )
            for k, (weights, grad) in enumerate(zip((self.emit, self.step), grads)):
                mean, square = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad**2 - square)
                size = np.sqrt(square / (1 - 0.999**turn)) + 1e-8
                weights += rate * (mean / (1 - 0.9**turn)) / size
            self.step[OUTSIDE, INSIDE] = _NEVER
        return self

    def _marginals(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each token's tag, and expected numbers of each step."""
        n, length = real.shape
        emit = x @ self.emit
        emit = np.exp(emit - emit.max(axis=2, keepdims=True))
        step = np.exp(self.step)
        ahead = np.zeros((n, length, 3))
        state = np.tile(np.eye(3)[OUTSIDE], (n, 1))
        for t in range(length):
            state = np.where(real[:, t, None], (state @ step) * emit[:, t], state)
            state /= state.sum(axis=1, keepdims=True)
            ahead[:, t] = state
        node = np.zeros((n, length, 3))
        steps = np.zeros((3, 3))
        back = np.tile(step[:, OUTSIDE], (n, 1))
        for t in range(length - 1, -1, -1):
            here = ahead[:, t] * back
            node[:, t] = here / here.sum(axis=1, keepdims=True) * real[:, t, None]
            past = ahead[:, t - 1] if t else np.tile(np.eye(3)[OUTSIDE], (n, 1))
            pair = past[:, :, None] * step[None] * (emit[:, t] * back)[:, None, :]
            steps += (pair / pair.sum(axis=(1, 2), keepdims=True) * real[:, t, None, None]).sum(axis=0)
            new = (emit[:, t] * back) @ step.T
            back = np.where(real[:, t, None], new / new.sum(axis=1, keepdims=True), back)
        return node, steps

    def decode(self, bits: list[int]) -> list[int]:
        """The most probable tags of one sequence (Viterbi)."""
        return self.decode_all(np.array(bits, np.int64), np.zeros(1, np.int64)).tolist()

    def decode_all(self, bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The most probable tags of the sequences that begin at ``starts`` and follow each other.

        All sequences take each step together.
        """
        values, which = np.unique(bits, return_inverse=True)
        scores = self._features(values) @ self.emit
        sizes = np.diff(np.append(starts, len(bits)))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
        paths = np.zeros((len(bits), 3), np.int8)
        best = self.step[OUTSIDE] + scores[which[starts]]
        for t in range(1, len(active)):
            n = active[t]
            reach = best[:n, :, None] + self.step
            paths[starts[:n] + t] = reach.argmax(axis=1)
            best[:n] = reach.max(axis=1) + scores[which[starts[:n] + t]]
        tags = np.zeros(len(bits), np.int8)
        last = (best + self.step[:, OUTSIDE]).argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            tags[at] = last[:n]
            last[:n] = paths[at, last[:n]]
        return tags
