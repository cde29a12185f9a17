"""Gradient-boosted decision trees for binary classification, with Platt calibration.

The trees are complete binary trees stored as arrays, so candidates can be scored in the task that
generated them without shuffling any text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's split features and thresholds (heap order) and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the logistic loss with quantile-binned features."""
        quantiles = np.linspace(0, 1, _NUM_BINS)
        bin_edges = np.array(
            [np.quantile(np.unique(column), quantiles) for column in samples.T]
        )
        binned = np.array(
            [
                np.searchsorted(edges[:-1], column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        scores, trees = np.zeros(len(samples)), []
        for _ in range(n_trees):
            probs = sigmoid(scores)
            residuals, hessians = labels - probs, probs * (1 - probs)
            features, bins, leaf_ids = _grow_tree(binned, residuals, hessians, depth)
            leaf_sums = [
                np.bincount(leaf_ids, values, 1 << depth)
                for values in (residuals, hessians)
            ]
            leaves = learning_rate * leaf_sums[0] / (leaf_sums[1] + _LEAF_L2_PENALTY)
            scores += leaves[leaf_ids]
            # The last bin has no upper bound, so a split there sends every sample to the left child.
            thresholds = np.where(
                bins == _NUM_BINS - 1, np.inf, bin_edges[features, bins]
            )
            trees.append((features, thresholds, leaves))
        return cls(*map(np.array, zip(*trees)))

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        n_trees, n_splits = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - n_splits].sum(axis=1)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out ``scores`` to calibrated log odds (Platt, 1999)."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Returns each split's feature and threshold bin (the last bin sent left), and each sample's leaf.
    """
    nodes = np.zeros(len(residuals), np.int64)
    splits = []
    for level in range(depth):
        histogram_ids = nodes * _NUM_BINS + binned
        left_residual, left_hessian = (
            np.array(
                [np.bincount(ids, values, _NUM_BINS << level) for ids in histogram_ids]
            )
            .reshape(len(binned), -1, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_residual**2 / (left_hessian + _LEAF_L2_PENALTY)
        gains += right_residual**2 / (right_hessian + _LEAF_L2_PENALTY)
        best_splits = gains.transpose(1, 0, 2).reshape(1 << level, -1).argmax(axis=1)
        features, bins = np.divmod(best_splits, _NUM_BINS)
        nodes = 2 * nodes + (
            binned[features[nodes], np.arange(len(nodes))] > bins[nodes]
        )
        splits.append((features, bins))
    return *map(np.concatenate, zip(*splits)), nodes
