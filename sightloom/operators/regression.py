"""Single-pass linear regression without an intercept, using tall-skinny QR (TSQR).

Each task reduces its rows to a small triangular factor R with R^T R = [X y]^T [X y], and factors
merge associatively. R is sufficient for least squares or any number of full-batch gradient descent
steps. Unlike the normal equations, it stays numerically stable when feature scales differ widely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, lit

from sightloom.operators.arrow import to_matrix
from sightloom.session import ship_package

# Number of tasks that merge the per-partition factors before they are collected to the driver.
_NUM_MERGE_TASKS = 4


@dataclass(frozen=True)
class LeastSquaresProblem:
    """A regression problem with ``n`` rows, reduced to an equivalent one with only a few rows."""

    n: int
    features: np.ndarray
    labels: np.ndarray

    def solve(self) -> np.ndarray:
        """Return the least-squares weights, taking the minimum-norm solution if not unique."""
        scale = np.linalg.norm(self.features, axis=0)
        scale[scale == 0] = 1
        return (
            np.linalg.lstsq(self.features / scale, self.labels, rcond=1e-12)[0] / scale
        )

    def descend(self, steps: int, learning_rate: float) -> np.ndarray:
        """Run full-batch gradient descent from zero; step t uses ``learning_rate / sqrt(t)``."""
        weights = np.zeros(self.features.shape[1])
        for step in range(1, steps + 1):
            gradient = (
                self.features.T
                @ (self.features @ weights - self.labels)
                / max(self.n, 1)
            )
            weights -= learning_rate / np.sqrt(step) * gradient
        return weights

    def mse(self, weights: np.ndarray) -> float:
        """Return the mean squared error of ``weights`` on the original rows."""
        return float(np.sum((self.features @ weights - self.labels) ** 2) / self.n)


def reduce_least_squares(points_df: DataFrame, n_features: int) -> LeastSquaresProblem:
    """Reduce rows of ``label`` and ``features`` (length ``n_features``) to an equivalent problem."""
    ship_package(points_df.sparkSession)
    schema = "n bigint, row array<double>"
    augmented_df = points_df.select(
        lit(1), array_append("features", col("label"))
    ).toDF("n", "row")
    factors_df = augmented_df.mapInArrow(_factorize_partition, schema).repartition(
        _NUM_MERGE_TASKS
    )
    factors_table = factors_df.mapInArrow(_factorize_partition, schema).toArrow()
    if not len(factors_table):
        return LeastSquaresProblem(0, np.zeros((1, n_features)), np.zeros(1))
    matrix = to_matrix(factors_table["row"].combine_chunks())
    return LeastSquaresProblem(
        sum(factors_table["n"].to_pylist()), matrix[:, :-1], matrix[:, -1]
    )


def _factorize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a partition's R factor. The first row holds the original row count."""
    n_rows, r_factor = 0, []
    for batch in filter(len, batches):
        n_rows += int(batch["n"].to_numpy().sum())
        r_factor = list(
            np.linalg.qr(np.vstack([*r_factor, to_matrix(batch["row"])]), mode="r")
        )
    if r_factor:
        yield pa.record_batch(
            {"n": [n_rows] + [0] * (len(r_factor) - 1), "row": r_factor}
        )
