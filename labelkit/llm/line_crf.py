"""A linear-chain conditional random field over the lines of a text.

Each line is either content (state 0) or boilerplate (state 1). All texts of a
block are decoded together: step ``t`` handles line ``t`` of every text that
has one, so Python runs once per line position and not once per line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineModel:
    """``emission`` weighs line features for boilerplate against content."""

    emission: np.ndarray
    start: np.ndarray
    step: np.ndarray

    @staticmethod
    def blank(features: int) -> "LineModel":
        """Labels every line content."""
        return LineModel(np.zeros(features), np.array([0.0, -1.0]), np.zeros((2, 2)))


class Chains:
    """Line sequences by position: ``at(t)`` gives line ``t`` of the texts that have it."""

    def __init__(self, lengths: np.ndarray):
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        self.first, lengths = first[order], lengths[order]
        self.longest = int(lengths[0]) if len(lengths) else 0
        self.alive = np.searchsorted(-lengths, -np.arange(1, self.longest + 1), side="right")

    def at(self, t: int) -> np.ndarray:
        return self.first[:self.alive[t]] + t


def viterbi(model: LineModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest state of every line, given each text's number of lines."""
    score = np.stack([np.zeros(len(features)), features @ model.emission], axis=1)
    back = np.zeros((len(features), 2), dtype=np.int8)
    chains = Chains(lengths)
    for t in range(chains.longest):
        now = chains.at(t)
        if t == 0:
            score[now] += model.start
            continue
        through = score[now - 1][:, :, None] + model.step
        back[now] = through.argmax(axis=1)
        score[now] += through.max(axis=1)
    states = score.argmax(axis=1).astype(np.int8)
    for t in range(chains.longest - 1, 0, -1):
        now = chains.at(t)
        states[now - 1] = back[now, states[now]]
    return states


def _marginals(model: LineModel, features: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each state per line, and expected counts of state pairs."""
    local = np.stack([np.zeros(len(features)), features @ model.emission], axis=1)
    ahead, behind = local.copy(), np.zeros_like(local)
    for t in range(chains.longest):
        now = chains.at(t)
        ahead[now] += model.start if t == 0 else np.logaddexp.reduce(
            ahead[now - 1][:, :, None] + model.step, axis=1)
    for t in range(chains.longest - 1, 0, -1):
        now = chains.at(t)
        behind[now - 1] = np.logaddexp.reduce(
            model.step + (local[now] + behind[now])[:, None, :], axis=2)
    total = np.logaddexp.reduce(ahead + behind, axis=1)
    pairs = np.zeros((2, 2))
    for t in range(1, chains.longest):
        now = chains.at(t)
        joint = ahead[now - 1][:, :, None] + model.step + (local[now] + behind[now])[:, None, :]
        pairs += np.exp(joint - total[now][:, None, None]).sum(axis=0)
    return np.exp(ahead + behind - total[:, None]), pairs


def fit(features: np.ndarray, lengths: np.ndarray, states: np.ndarray,
        steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Maximises the conditional likelihood of labelled line sequences (Adam)."""
    chains = Chains(lengths)
    if chains.longest == 0:
        return LineModel.blank(features.shape[1])
    known = np.eye(2)[states]
    first = chains.at(0)
    inner = np.concatenate([chains.at(t) for t in range(1, chains.longest)] or [first[:0]])
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (states[inner - 1], states[inner]), 1)
    size = features.shape[1]
    value, mean, square = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    for step in range(1, steps + 1):
        model = LineModel(value[:size], value[size:size + 2], value[size + 2:].reshape(2, 2))
        chance, pairs = _marginals(model, features, chains)
        slope = np.concatenate([
            (known[:, 1] - chance[:, 1]) @ features,
            (known[first] - chance[first]).sum(axis=0),
            (seen_pairs - pairs).ravel(),
        ]) / len(features) - penalty * value
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        value = value + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return LineModel(value[:size].copy(), value[size:size + 2].copy(), value[size + 2:].reshape(2, 2).copy())
