"""Helpers for converting columns between Spark, Arrow and NumPy."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightloom.session import ship_package


@dataclass(frozen=True)
class MapChain:
    """A DataFrame and a sequence of partition-level maps, fused to run in one Python worker.

    Spark runs each ``mapInArrow`` in a separate worker and copies rows through the JVM between
    them. A map-only operator can take a chain in place of a DataFrame and returns the extended
    chain, so each batch passes directly from one map to the next.
    """

    source: DataFrame
    schema: StructType
    steps: tuple[Callable, ...] = ()

    @classmethod
    def over(cls, df: DataFrame) -> MapChain:
        """Create an empty chain with ``df`` as its source."""
        return cls(df, df.schema)

    @property
    def sparkSession(self) -> SparkSession:
        """The source DataFrame's Spark session."""
        return self.source.sparkSession

    @property
    def columns(self) -> list[str]:
        """The output column names of the last map."""
        return self.schema.fieldNames()

    def mapInArrow(self, func: Callable, schema: StructType) -> MapChain:
        """Return a new chain with ``func`` appended and ``schema`` as its output schema."""
        return MapChain(self.source, schema, (*self.steps, func))

    def drop(self, *cols: str) -> MapChain:
        """Return a new chain without the given columns."""
        remaining_cols = [name for name in self.columns if name not in cols]
        schema = StructType([self.schema[name] for name in remaining_cols])
        return self.mapInArrow(
            lambda batches: (batch.select(remaining_cols) for batch in batches), schema
        )

    def to_frame(self) -> DataFrame:
        """Return a DataFrame that applies all steps in a single ``mapInArrow``."""
        steps = self.steps

        def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for step in steps:
                batches = step(batches)
            return batches

        return self.source.mapInArrow(apply_steps, self.schema)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches. It must yield sequences of columns."""
    ship_package(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tune_worker()
        for columns in transform(filter(len, batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each Arrow batch. It must yield batches as sequences of columns."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(transform, batches)), schema
    )


@cache
def tune_worker() -> None:
    """Reduce memory allocation and garbage collection overhead, once per Python worker."""
    # Freeing one large block makes glibc retain NumPy's temporary buffers instead of returning them
    # to the OS. Otherwise page faults take about half the processing time for small images.
    np.empty(30 << 20, np.uint8)
    # Spark runs garbage collection after every task. Exclude the imported modules from those scans.
    gc.freeze()


def extend(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema of ``passthrough_cols`` from ``df``, followed by the ``added_ddl`` fields."""
    return StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(added_ddl).fields
    )


def add_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that ``compute`` returns for each batch, and remove those in ``drop``."""
    passthrough_cols = [name for name in df.columns if name not in drop]

    def append_columns(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield [*batch.select(passthrough_cols).columns, *compute(batch)]

    return map_batches(df, append_columns, extend(df, passthrough_cols, added_ddl))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a model or a log, without starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(spark_schema)
    batch = _to_record_batch(columns, to_arrow_schema(spark_schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema).coalesce(
        1
    )


def to_matrix(lists: pa.ListArray, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of equal-length lists without nulls to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(dtype, copy=False)


def to_vectors(column: pa.Array) -> np.ndarray:
    """Like ``to_matrix``, but preserve the element type. Binary values become uint8 vectors."""
    if pa.types.is_list(column.type):
        return to_matrix(column, column.type.value_type.to_pandas_dtype())
    width = len(column[0].as_py())
    fixed_width = column.cast(pa.binary(width))
    return np.ndarray(
        (len(fixed_width), width),
        np.uint8,
        fixed_width.buffers()[1],
        fixed_width.offset * width,
    )


def pack_bytes(vectors: np.ndarray) -> pa.BinaryArray:
    """Pack each row of integers from 0 to 255 into one binary value."""
    data = pa.py_buffer(vectors.astype(np.uint8).tobytes())
    fixed_width = pa.Array.from_buffers(
        pa.binary(vectors.shape[1]), len(vectors), [None, data]
    )
    return fixed_width.cast(pa.binary())


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the total length."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        to_arrow_array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    """Convert ``values`` to an Arrow array of ``data_type``. A matrix becomes one list per row."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        values = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    return pa.array(values, data_type)
