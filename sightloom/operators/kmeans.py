"""k-means with caller-supplied initial centres or partitioning-independent initialisation.

``pyspark.ml`` supports neither. Each iteration is a single pass in which tasks sum their vectors
by nearest centre; only those k partial sums are merged. A vector is an array, or a binary value
with one byte per coordinate.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sightloom.operators.blocks import Block, Blocks
from sightloom.operators.centres import CentreIndex

# Number of candidate vectors sampled per centre for initialisation.
_CANDIDATES_PER_CENTRE = 10
# Approximate number of distance computations that justifies the overhead of a task.
_MIN_DISTANCES_PER_TASK = 2_000_000


class KMeansResult(NamedTuple):
    """The final centres, and the cluster sizes from the last iteration."""

    centres: np.ndarray
    sizes: np.ndarray


def fit_kmeans(
    df: DataFrame,
    vector_col: str,
    k: int,
    iterations: int = 20,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> np.ndarray:
    """Fit ``k`` centres to a materialised DataFrame, or one per distinct vector if there are fewer.

    Stops early once the relative decrease in cost falls below ``tolerance``. The centres are
    returned in lexicographic order.
    """
    with _build_vector_blocks(df, vector_col, k) as blocks:
        if not blocks.count:
            raise ValueError("there are no vectors to cluster")
        sample_fn = partial(_sample_by_min_hash, k * _CANDIDATES_PER_CENTRE, seed)
        candidates = blocks.reduce(
            lambda block: sample_fn(block["vector"]), sample_fn
        ).astype(np.float64)
        centres = _run_lloyd_iterations(
            blocks, _init_kmeans_plus_plus(candidates, k, seed), iterations, tolerance
        ).centres
    return centres[np.lexsort(centres.T[::-1])]


def refine_centres(
    df: DataFrame, vector_col: str, centres: np.ndarray, iterations: int = 20
) -> KMeansResult:
    """Run k-means on a materialised DataFrame from ``centres``. Empty clusters keep their centre."""
    with _build_vector_blocks(df, vector_col, len(centres)) as blocks:
        return _run_lloyd_iterations(
            blocks, centres, iterations if blocks.count else 0, None
        )


def _build_vector_blocks(df: DataFrame, vector_col: str, k: int) -> Blocks:
    min_task_rows = max(1, _MIN_DISTANCES_PER_TASK // max(k, 20))
    return Blocks(
        df.select(vector_col).toDF("vector"), min_task_rows, packed=["vector"]
    )


def _sample_by_min_hash(count: int, seed: int, *parts: np.ndarray) -> np.ndarray:
    """Return the distinct vectors with the lowest hashes, a uniform sample mergeable across tasks."""
    vectors = np.concatenate(parts)
    multipliers = np.random.default_rng(seed).integers(
        1 << 64, size=vectors.shape[1], dtype=np.uint64
    )
    bits = vectors.astype(np.float64).view(np.uint64)
    hashes = (bits ^ bits >> 32) @ (multipliers | 1)
    return vectors[np.unique(hashes, return_index=True)[1][:count]]


def _init_kmeans_plus_plus(candidates: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Choose initial centres by k-means++, weighting by squared distance to the nearest centre."""
    rng = np.random.default_rng(seed)
    centre_indices = [0]
    sq_distances = np.full(len(candidates), np.inf)
    while len(centre_indices) < k:
        diffs = candidates - candidates[centre_indices[-1]]
        sq_distances = np.minimum(sq_distances, np.einsum("ij,ij->i", diffs, diffs))
        if not sq_distances.any():
            break
        centre_indices.append(
            (sq_distances / rng.exponential(size=len(sq_distances))).argmax()
        )
    return candidates[centre_indices]


def _run_lloyd_iterations(
    blocks: Blocks, centres: np.ndarray, iterations: int, tolerance: float | None
) -> KMeansResult:
    sizes = np.zeros(len(centres), np.int64)
    previous_cost = np.inf
    for _ in range(iterations):
        sizes, sums, cost = blocks.reduce(
            partial(_compute_cluster_stats, CentreIndex(centres))
        )
        means = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres
        )
        converged = np.array_equal(means, centres)
        if tolerance is not None:
            converged |= cost > (1 - tolerance) * previous_cost
        centres, previous_cost = means, cost
        if converged:
            break
    return KMeansResult(centres, sizes)


def _compute_cluster_stats(
    index: CentreIndex, block: Block
) -> tuple[np.ndarray, np.ndarray, float]:
    vectors, k = block["vector"], len(index.centres)
    cluster_ids = index.nearest(vectors)
    sizes = np.bincount(cluster_ids, minlength=k)
    # NumPy uses radix sort for small integer types, which is many times faster.
    sorted_vectors = vectors[
        cluster_ids.astype(np.min_scalar_type(k)).argsort(kind="stable")
    ]
    clusters = (
        sorted_vectors[start:end]
        for start, end in pairwise([0, *sizes.cumsum().tolist()])
    )
    sums = np.array([np.add.reduce(cluster, dtype=np.float64) for cluster in clusters])
    if vectors.dtype not in (np.uint8, np.int16):
        return sizes, sums, index.distances(vectors, cluster_ids).sum()
    # Descriptors are small integers, so their squared distances to the rounded centres follow
    # exactly from sums. Only each centre's fractional offset is subject to floating-point error.
    rounded_centres = np.rint(index.centres)
    offsets = index.centres - rounded_centres
    residual_sums = sums - sizes[:, None] * rounded_centres
    sum_of_squares = np.einsum("ij,ij->", vectors, vectors, dtype=np.float64)
    rounded_cost = sum_of_squares - np.vdot(rounded_centres, sums + residual_sums)
    return (
        sizes,
        sums,
        rounded_cost + np.vdot(offsets, sizes[:, None] * offsets - 2 * residual_sums),
    )
