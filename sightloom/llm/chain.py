"""A binary linear-chain conditional random field (CRF) over hashed features.

With two tags, the transition matrix reduces to a bias and one transition weight. A tag sequence
scores the sum of its positive tokens' scores, plus that weight for each adjacent positive pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice, pairwise

import numpy as np

TRAINING_STEPS = 200

_MAX_SCORE = 30.0
_BATCH_WORDS = 1 << 15


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with one weight per hashed feature, followed by the bias and the transition weight."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        tags: np.ndarray,
        n_features: int,
        steps: int = TRAINING_STEPS,
        learning_rate: float = 1.0,
    ) -> LinearChainCRF:
        """Maximise the likelihood of ``tags`` with Adagrad on mini-batches of whole sequences.

        ``features`` has one column of feature indexes per token, and ``is_start`` marks the first
        token of each sequence. With no positive tags, the model predicts every token as negative.
        """
        model = cls(np.zeros(n_features + 2, np.float32))
        if not tags.any():
            model.weights[-2] = -_MAX_SCORE
            return model
        model.weights[-2] = np.log(tags.sum() / (len(tags) - tags.sum() + 1))
        batches = batch_sequences(is_start)
        grad_sq_sum = np.ones_like(model.weights)
        for batch in islice(cycle(batches), max(steps, len(batches))):
            grad = model.gradient(features[:, batch], is_start[batch], tags[batch])
            grad_sq_sum += grad * grad
            model.weights[:] += learning_rate * grad / np.sqrt(grad_sq_sum)
        return model

    def marginals(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(positive) for each token and each adjacent pair using forward-backward."""
        scores = sum(self.weights.take(row).astype(np.float64) for row in features)
        odds = np.exp(np.clip(scores + self.weights[-2], -_MAX_SCORE, _MAX_SCORE))
        # A transition factor of 1 at each sequence start keeps the sequences independent.
        transitions = np.where(is_start, 1.0, np.exp(np.float64(self.weights[-1])))
        forward = _forward_scan(odds * transitions, odds, np.ones_like(odds))
        backward = _forward_scan(
            (odds * np.roll(transitions, -1))[::-1], odds[::-1], np.ones_like(odds)
        )[::-1]
        token_odds = forward * backward / odds
        pair_weight = forward[:-1] * backward[1:] * transitions[1:]
        return token_odds / (1 + token_odds), ~is_start[1:] * pair_weight / (
            1 + forward[:-1] + backward[1:] + pair_weight
        )

    def gradient(
        self, features: np.ndarray, is_start: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Compute the log-likelihood gradient: observed minus expected feature counts."""
        token_probs, pair_probs = self.marginals(features, is_start)
        residuals = (tags - token_probs).astype(np.float32)
        grad = np.zeros_like(self.weights)
        for row in features:
            np.add.at(grad, row, residuals)
        grad[-2] = residuals.sum()
        grad[-1] = (tags[:-1] & tags[1:] & ~is_start[1:]).sum() - pair_probs.sum()
        return grad


def batch_sequences(is_start: np.ndarray) -> list[slice]:
    """Return batch slices with roughly equal token counts, aligned to sequence boundaries."""
    starts = np.flatnonzero(is_start)
    starts = starts[np.unique(starts // _BATCH_WORDS, return_index=True)[1]]
    return [slice(*bounds) for bounds in pairwise([*starts, len(is_start)])]


def _forward_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting from 0.

    This is the forward recursion on odds. Two steps compose into one of the same form, so a
    parallel prefix scan replaces the per-token loop with O(log n) vectorised operations.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty_like(b)
    x[0] = b[0]
    x[odd] = _forward_scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x
