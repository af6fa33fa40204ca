"""Sparse logistic regression on hashed features, learned online.

Training follows the regularised leader (FTRL-proximal): each weight has its
own learning rate and stays exactly 0 until its evidence outweighs the L1
penalty, so a scored text adds up a few weights only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelsift.llm.wordarrays import distinct


@dataclass
class LinearModel:
    """Non-zero weights of hashed features, by ascending bucket, and a bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int

    @classmethod
    def constant(cls, score: float, bits: int) -> LinearModel:
        """A model that gives every text the same score, 0 or 1."""
        return cls(np.zeros(0, np.int64), np.zeros(0, np.float32), 30.0 if score else -30.0, bits)

    def table(self) -> np.ndarray:
        out = np.zeros(1 << self.bits, np.float32)
        out[self.buckets] = self.weights
        return out

    def score(self, owner: np.ndarray, buckets: np.ndarray, texts: int, table: np.ndarray) -> np.ndarray:
        """Probability per text: sparse dot product of the weights with the features present in it, each counted once."""
        used = np.flatnonzero(table[buckets])
        pairs = distinct((owner[used].astype(np.int64) << self.bits) | buckets[used])
        margin = np.bincount(pairs >> self.bits, table[pairs & ((1 << self.bits) - 1)], minlength=texts)
        return 1 / (1 + np.exp(-np.clip(margin + self.bias, -30, 30)))


def fit_ftrl(
    features: list[np.ndarray],
    targets: np.ndarray,
    bits: int,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 1.0,
    l2: float = 0.1,
    epochs: int = 4,
) -> LinearModel:
    """Fit on texts given as arrays of distinct buckets, with targets from 0 to 1, in the order given."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0  # the bias

    def weights(at: np.ndarray | slice) -> np.ndarray:
        excess = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * excess / ((beta + np.sqrt(n[at])) / alpha + l2)

    rows = [np.append(f, 1 << bits) for f in features]
    for _ in range(epochs if rows else 0):
        for at, target in zip(rows, targets, strict=True):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - target
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    found = weights(slice(None))
    buckets = np.flatnonzero(found[:-1])
    return LinearModel(buckets, found[buckets].astype(np.float32), float(found[-1]), bits)
