"""A linear-chain conditional random field over string features, trained and decoded in numpy."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


class Chain(NamedTuple):
    labels: list[str]
    features: dict[str, int]  # from 1; row 0 of the weights is for unknown ones
    weights: np.ndarray       # by feature and label
    moves: np.ndarray         # from label to label; the last row starts a sequence

    def _scores(self, rows: Sequence[Sequence[Sequence[str]]]) -> np.ndarray:
        known = self.features.get
        places = np.array([[[known(f, 0) for f in token] for token in row] for row in rows])
        return self.weights[places].sum(axis=2)

    def decode(self, sequences: Sequence[Sequence[Sequence[str]]]) -> list[list[str]]:
        """The best labels of each sequence, by Viterbi over all sequences of a length at once.

        A token is a list of features; all tokens have as many.
        """
        out: list[list[str]] = [[] for _ in sequences]
        by_length = defaultdict(list)
        for i, sequence in enumerate(sequences):
            if sequence:
                by_length[len(sequence)].append(i)
        for length, own in by_length.items():
            scores = self._scores([sequences[i] for i in own])
            best = scores[:, 0] + self.moves[-1]
            back = np.zeros((length, *best.shape), np.int64)
            for t in range(1, length):
                paths = best[:, :, None] + self.moves[None, :-1]
                back[t] = paths.argmax(axis=1)
                best = paths.max(axis=1) + scores[:, t]
            path = np.zeros((len(own), length), np.int64)
            path[:, -1] = best.argmax(axis=1)
            for t in range(length - 1, 0, -1):
                path[:, t - 1] = back[t][np.arange(len(own)), path[:, t]]
            for i, row in zip(own, path.tolist()):
                out[i] = [self.labels[k] for k in row]
        return out


def train(sequences: Sequence[Sequence[Sequence[str]]], labels: Sequence[Sequence[str]],
          steps: int = 150, penalty: float = 1e-3) -> Chain:
    """Maximise the penalised likelihood of the labels by gradient steps with momentum (Adam)."""
    names = sorted({x for row in labels for x in row} | {"O"})
    features = {f: i for i, f in enumerate(sorted({f for s in sequences for t in s for f in t}), 1)}
    k = len(names)
    by_length = defaultdict(list)
    for sequence, row in zip(sequences, labels):
        if sequence:
            by_length[len(sequence)].append((
                [[features[f] for f in t] for t in sequence], [names.index(x) for x in row]))
    groups = [(np.array([p for p, _ in own]), np.array([y for _, y in own])) for own in by_length.values()]
    total = max(1, sum(len(y) for _, y in groups))
    size = (len(features) + 1) * k
    theta = np.zeros(size + (k + 1) * k)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    eye = np.eye(k)
    for step in range(1, steps + 1):
        weights, moves = theta[:size].reshape(-1, k), theta[size:].reshape(k + 1, k)
        slope_w, slope_m = np.zeros_like(weights), np.zeros_like(moves)
        for places, y in groups:
            n, length = y.shape
            scores = weights[places].sum(axis=2)
            ahead, behind = np.zeros((length, n, k)), np.zeros((length, n, k))
            ahead[0] = scores[:, 0] + moves[-1]
            for t in range(1, length):
                ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves[None, :-1], 1) + scores[:, t]
            for t in range(length - 2, -1, -1):
                behind[t] = _log_sum(moves[None, :-1] + (scores[:, t + 1] + behind[t + 1])[:, None], 2)
            norm = _log_sum(ahead[-1], 1)
            error = eye[y] - np.exp(ahead + behind - norm[None, :, None]).transpose(1, 0, 2)
            np.add.at(slope_w, places, error[:, :, None])
            slope_m[-1] += error[:, 0].sum(axis=0)
            for t in range(1, length):
                pair = np.exp(ahead[t - 1][:, :, None] + moves[None, :-1]
                              + (scores[:, t] + behind[t])[:, None] - norm[:, None, None])
                slope_m[:-1] += eye[y[:, t - 1]].T @ eye[y[:, t]] - pair.sum(axis=0)
        slope = np.concatenate([slope_w.ravel(), slope_m.ravel()]) / total - penalty * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * np.square(slope)
        theta = theta + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = theta[:size].reshape(-1, k).copy()
    weights[0] = 0
    return Chain(names, features, weights, theta[size:].reshape(k + 1, k))
