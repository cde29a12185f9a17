"""Ordinal quality classifier based on cumulative-link regression (McCullagh, 1980).

A linear model over hashed text features gives each document a latent quality score, and ordered
thresholds map that score to grades: ``P(grade >= g) = sigmoid(quality - threshold[g])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightloom.llm.boosting import sigmoid
from sightloom.llm.labelled import (
    SampleLimits,
    sample_labelled_documents,
    iter_sample_chunks,
)
from sightloom.llm.texts import add_text_columns
from sightloom.llm.words import TokenizedTexts, mix_hashes

_FEATURE_BITS = 18
_LONG_WORD_LENGTH = 20
_MAX_GRADES = 100


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> SparseFeatures:
        """Extract hashed features, each valued at the square root of its frequency per word.

        The features are the word itself, its last character, its length, and whether it ends a
        trigram that occurred earlier in the text.
        """
        words = TokenizedTexts(texts, symbols=True)
        text_ids = words.text_no.astype(np.uint64)
        lengths = np.minimum(words.lengths, _LONG_WORD_LENGTH).astype(np.uint64)
        trigrams = np.sort(text_ids << 48 | words.triples() >> 16)
        repeat_text_ids = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 48
        feature_groups = [
            (text_ids, words.whole()),
            (text_ids, words.suffixes(1)),
            (text_ids, lengths),
        ]
        feature_groups.append((repeat_text_ids, np.zeros_like(repeat_text_ids)))
        flat_indices = [
            row_ids << _FEATURE_BITS | mix_hashes(hashes, salt) >> (64 - _FEATURE_BITS)
            for salt, (row_ids, hashes) in enumerate(feature_groups)
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices).view(np.int64), return_counts=True
        )
        rows, columns = np.divmod(flat_indices, 1 << _FEATURE_BITS)
        return cls(rows, columns, np.sqrt(counts / np.diff(words.bounds)[rows]))

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights.take(self.columns), n_rows)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model.

    ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``. Both are in ascending order.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, texts: pa.StringArray) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each text and each g in ``grades``."""
        quality = SparseFeatures.of(texts).times(self.weights, len(texts))
        return sigmoid(quality[:, None] - np.insert(self.thresholds, 0, -np.inf))


def fit_ordinal(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    l2_penalty: float = 0.1,
    sample_limits: SampleLimits = SampleLimits(),
) -> OrdinalModel:
    """Fit an L2-regularised ordinal model on a bounded sample of rated documents.

    The model's grades are the distinct values in the sample, at most 100. If there is only one, it
    is always predicted with probability 1. If there are no ratings, that grade is 0.
    """
    sample = sample_labelled_documents(docs, ratings, grade_col, sample_limits)
    grades, labels = np.unique(
        sample["label"].cast(pa.float64()).to_numpy(), return_inverse=True
    )
    if len(grades) > _MAX_GRADES:
        raise ValueError(
            f"{grade_col} has {len(grades)} values; round it to {_MAX_GRADES} at most"
        )
    n_weights = 1 << _FEATURE_BITS
    if len(grades) < 2:
        return OrdinalModel(np.zeros(n_weights), np.empty(0), np.resize(grades, 1))

    chunks, row_offset = [], 0
    for _, texts in iter_sample_chunks(sample):
        chunk = SparseFeatures.of(texts)
        chunks.append(chunk._replace(rows=chunk.rows + row_offset))
        row_offset += len(texts)
    features = SparseFeatures(*map(np.concatenate, zip(*chunks)))
    solution = minimise_lbfgs(
        lambda params: penalised_loss(params, features, labels, n_weights, l2_penalty),
        np.zeros(n_weights + len(grades) - 1),
    )
    return OrdinalModel(
        solution[:n_weights], _decode_thresholds(solution[n_weights:]), grades
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` to every row, without a shuffle.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true when it is at least
    ``min_probability``. Texts are never truncated, and identical texts get identical results. A
    null or blank text has no features, so its grade depends only on the thresholds.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(texts: pa.StringArray) -> list[np.ndarray]:
        grades = broadcast_model.value.grades
        tail_probs = broadcast_model.value.tails(texts)
        expected_grade = (tail_probs * np.diff(grades, prepend=0)).sum(axis=1)
        min_grade_prob = tail_probs[:, grades >= min_grade].max(axis=1, initial=0)
        return [expected_grade, min_grade_prob, min_grade_prob >= min_probability]

    return add_text_columns(
        docs,
        grade_batch,
        "expected_grade double, tail_probability double, kept boolean",
        keep,
    )


def penalised_loss(
    params: np.ndarray,
    features: SparseFeatures,
    labels: np.ndarray,
    n_weights: int,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-penalised negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold and the logarithms of the gaps between
    thresholds. This parameterisation keeps the thresholds ordered.
    """
    weights = params[:n_weights]
    threshold_params = params[n_weights:]
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    quality = features.times(weights, len(labels))
    p_at_least = sigmoid(quality - cutpoints[labels])
    p_above = sigmoid(quality - cutpoints[labels + 1])
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    d_lower = p_at_least * (1 - p_at_least) / likelihood
    d_upper = p_above * (1 - p_above) / likelihood

    errors = (d_upper - d_lower).take(features.rows)
    weight_grad = np.bincount(features.columns, features.values * errors, n_weights)
    cutpoint_grad = np.bincount(labels, d_lower, len(cutpoints)) - np.bincount(
        labels + 1, d_upper, len(cutpoints)
    )
    threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.insert(
        np.exp(threshold_params[1:]), 0, 1
    )
    loss = l2_penalty / 2 * (params @ params) - np.log(likelihood).sum()
    return (
        loss,
        np.concatenate([weight_grad, threshold_param_grad]) + l2_penalty * params,
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    x, (loss, grad), history = x0, objective(x0), deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(1.0, np.linalg.norm(direction))
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        for _ in range(30):
            next_loss, next_grad = objective(x + direction)
            if next_loss < loss + 1e-4 * (grad @ direction):
                break
            direction /= 2
        else:
            break
        if direction @ (next_grad - grad) > 0:
            history.append((direction, next_grad - grad))
        x = x + direction
        loss = next_loss
        grad = next_grad
    return x


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )
