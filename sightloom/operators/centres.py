"""Nearest-centre assignment and bag-of-visual-words histograms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, transform

from sightloom.functions.vectors import densify
from sightloom.operators.arrow import add_columns, to_vectors

# Rows are processed in chunks of about this many distances so that each chunk fits in CPU cache.
_CHUNK_CELLS = 1 << 18


class CentreIndex:
    """An in-memory nearest-neighbour index over a bounded set of centres, using matrix products."""

    def __init__(self, centres: np.ndarray, projected_dims: int = 32):
        self.centres = np.asarray(centres, np.float64)
        self._projected_dims = projected_dims
        self._distinct = np.sort(np.unique(self.centres, axis=0, return_index=True)[1])
        self._rough = self.centres[self._distinct].astype(np.float32)
        self._half_norms = np.einsum("ij,ij->i", self._rough, self._rough) / 2

    def distances(self, vectors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each vector to its assigned centre."""
        result = np.empty(len(vectors))
        for rows in self._chunks(len(vectors)):
            diffs = self.centres[assignments[rows]]
            diffs -= vectors[rows]
            result[rows] = np.einsum("ij,ij->i", diffs, diffs)
        return result

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centre. Ties go to the lowest index.

        A float32 pass prunes nearly all centres. Candidates within its rounding error of the best
        are re-ranked by exact distance, so the result does not depend on batching.
        """
        result = np.empty(len(vectors), np.int32)
        tolerance = (vectors.shape[1] + 8) * np.finfo(np.float32).eps
        # A bias column of ones in the inputs lets the matrix product also subtract the half norms.
        weights = np.vstack([self._rough.T, -self._half_norms])
        max_sq_norm = 2 * self._half_norms.max()
        for rows in self._chunks(len(vectors)):
            chunk = vectors[rows]
            inputs = np.empty((len(chunk), len(weights)), np.float32)
            inputs[:, :-1], inputs[:, -1] = chunk, 1
            scores = inputs @ weights
            chunk_f32 = inputs[:, :-1]
            row_idx = np.arange(len(chunk))
            best = scores.argmax(axis=1)
            threshold = scores[row_idx, best] - tolerance * (
                np.vecdot(chunk_f32, chunk_f32) + max_sq_norm
            )
            scores[row_idx, best] = -np.inf
            (ambiguous,) = (
                ~(scores[row_idx, scores.argmax(axis=1)] < threshold)
            ).nonzero()
            if len(ambiguous):
                scores[ambiguous, best[ambiguous]] = np.inf
                row, column = (
                    ~(scores[ambiguous] < threshold[ambiguous, None])
                ).nonzero()
                exact_distances = self.distances(
                    chunk[ambiguous[row]], self._distinct[column]
                )
                row_starts = row.searchsorted(np.arange(len(ambiguous)))
                best[ambiguous] = column[np.lexsort((exact_distances, row))][row_starts]
            result[rows] = self._distinct[best]
        return result

    def shortlist(self, vectors: np.ndarray, size: int) -> np.ndarray:
        """Return the indices of each vector's ``size`` nearest centres in the PCA projection."""
        axes, projected = self._projection
        half_norms = np.einsum("ij,ij->i", projected, projected) / 2
        result = np.empty((len(vectors), min(size, len(projected))), np.int32)
        for rows in self._chunks(len(vectors)):
            scores = vectors[rows].astype(np.float32) @ axes @ projected.T
            scores -= half_norms
            for rank in range(result.shape[1]):
                result[rows, rank] = scores.argmax(axis=1)
                scores[np.arange(len(scores)), result[rows, rank]] = -np.inf
        return result

    def near(self, vectors: np.ndarray, slack: float = 0.6) -> np.ndarray:
        """Return the index of each vector's approximate nearest centre.

        The top shortlist candidate is accepted if the vector lies within ``slack`` times the
        distance from that centre to its nearest neighbour; all other vectors fall back to the exact
        search. A slack of 0.5 is still exact. Above that, the returned centre is at most
        ``slack / (1 - slack)`` times as far away as the true nearest.
        """
        assignments = self.shortlist(vectors, 1)[:, 0]
        ambiguous = (
            self.distances(vectors, assignments) >= slack**2 * self._gaps[assignments]
        )
        assignments[ambiguous] = self.nearest(vectors[ambiguous])
        return assignments

    @cached_property
    def _projection(self) -> tuple[np.ndarray, np.ndarray]:
        centred = self.centres - self.centres.mean(axis=0)
        axes = np.linalg.svd(centred, full_matrices=False).Vh[: self._projected_dims].T
        return axes.astype(np.float32), (self.centres @ axes).astype(np.float32)

    @cached_property
    def _gaps(self) -> np.ndarray:
        neighbour_sq_dists = np.full(len(self.centres), np.inf)
        for rows in (
            self._chunks(len(neighbour_sq_dists)) if len(neighbour_sq_dists) > 1 else ()
        ):
            pairwise = squared_distances(self.centres[rows], self.centres)
            neighbour_sq_dists[rows] = np.partition(pairwise, 1, axis=1)[:, 1]
        return neighbour_sq_dists

    def _chunks(self, n_rows: int) -> list[slice]:
        chunk_size = max(1, _CHUNK_CELLS // max(self.centres.shape))
        return [
            slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)
        ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two sets of vectors; exact for integer values."""
    result = left @ (-2 * right.T)
    result += np.einsum("ij,ij->i", left, left)[:, None]
    result += np.einsum("ij,ij->i", right, right)
    return result


def assign_nearest(
    df: DataFrame, vector_col: str, centres: np.ndarray, approximate: bool = False
) -> DataFrame:
    """Replace ``vector_col`` with its nearest ``cluster`` and the ``sq_dist`` to that centre.

    This is map-only: the centres are sent to each task, so the vectors are never shuffled.
    """
    index = CentreIndex(centres)

    def assign_batch(batch: pa.RecordBatch) -> Sequence:
        vectors = to_vectors(batch[vector_col])
        assignments = index.near(vectors) if approximate else index.nearest(vectors)
        return assignments, index.distances(vectors, assignments)

    return add_columns(
        df, assign_batch, "cluster int, sq_dist double", drop=[vector_col]
    )


def bag_of_words(
    items: DataFrame,
    assignments: DataFrame,
    keys: Sequence[str],
    n_clusters: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each item's descriptor count ``n`` and normalised ``histogram`` of ``n_clusters`` bins.

    Each row of ``assignments`` represents one descriptor, or ``count`` descriptors if that column
    exists. The columns in ``sum_cols`` are also summed per item. An item without descriptors gets
    an all-zero histogram and null sums. Counts stay sparse until after the last shuffle.
    """
    sparse_entry = struct(col("cluster").alias("index"), col("count").alias("value"))
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    counts_df = (
        assignments.groupBy(*keys, "cluster")
        .agg(
            F.sum("count" if "count" in assignments.columns else lit(1)).alias("count"),
            *sum_exprs,
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n"),
            collect_list(sparse_entry).alias("counts"),
            *sum_exprs,
        )
    )
    frequencies = transform(
        "counts", lambda entry: entry.withField("value", entry["value"] / col("n"))
    )
    return (
        items.join(counts_df, list(keys), "left")
        .withColumn("histogram", densify(frequencies, n_clusters))
        .drop("counts")
        .fillna({"n": 0})
    )
