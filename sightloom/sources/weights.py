"""Models stored as a table of tensor rows: ``tensor, row_no, row_name, weights``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightloom.operators.arrow import map_batches, create_small_df, to_matrix
from sightloom.operators.joins import collect_small_table
from sightloom.sources import storage
from sightloom.sources.tables import SCHEMAS, read_table

# Spark repeatedly copies rows that are inlined in a query plan, so only small models are inlined.
_MAX_PLANNED_WEIGHTS = 1 << 19
_ROWS_PER_BATCH = 256


class Tensor(NamedTuple):
    """A matrix with optional row names, for rows that represent labels or words."""

    values: np.ndarray
    names: Sequence[str] = ()


def load_weights(
    spark: SparkSession, path: str, *names: str, optional: Sequence[str] = ()
) -> dict[str, Tensor]:
    """Load a saved model's named tensors in the order given, then any optional ones present."""
    return collect_tensors(
        read_table(spark, path, "model_weights"), path, names, optional
    )


def collect_tensors(
    weights_df: DataFrame, path: str, names: Sequence[str], optional: Sequence[str] = ()
) -> dict[str, Tensor]:
    """Collect tensors as ``load_weights`` does, from a DataFrame already read from ``path``."""
    weights_df = weights_df.filter(col("tensor").isin(*names, *optional))
    table = collect_small_table(weights_df, "the model").sort_by("row_no")
    tensors = {}
    for name in (*names, *optional):
        tensor_rows = table.filter(pc.equal(table["tensor"], name))
        if len(tensor_rows):
            values = to_matrix(tensor_rows["weights"].combine_chunks())
            tensors[name] = Tensor(values, tensor_rows["row_name"].to_pylist())
        elif name in names:
            raise ValueError(f"the model at {path} has no tensor {name!r}")
    return tensors


def weights_to_dataframe(
    spark: SparkSession, tensors: Mapping[str, Tensor]
) -> DataFrame:
    """Convert tensors to a DataFrame. Large models are broadcast and expanded to rows in a task."""
    schema = SCHEMAS["model_weights"]
    if sum(tensor.values.size for tensor in tensors.values()) <= _MAX_PLANNED_WEIGHTS:
        return create_small_df(spark, _iter_tensor_rows(tensors), schema)
    broadcast_tensors = spark.sparkContext.broadcast(dict(tensors))

    def generate_batches(_: pa.RecordBatch) -> Iterator[Sequence]:
        rows = _iter_tensor_rows(broadcast_tensors.value)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield list(zip(*batch_rows))

    return map_batches(spark.range(1, numPartitions=1), generate_batches, schema)


def _iter_tensor_rows(tensors: Mapping[str, Tensor]) -> Iterator[tuple]:
    return (
        (
            name,
            row_no,
            tensor.names[row_no] if tensor.names else "",
            weights.astype(np.float64),
        )
        for name, tensor in tensors.items()
        for row_no, weights in enumerate(tensor.values)
    )


def save_weights(spark: SparkSession, path: str, tensors: Mapping[str, Tensor]) -> None:
    """Save a model as a new version of ``path``."""
    storage.write_table(weights_to_dataframe(spark, tensors), path)
