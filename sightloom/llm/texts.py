"""Helpers for running NumPy and Arrow code over a text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sightloom.operators.arrow import map_partitions

CHUNK_BYTES = 1 << 18

# Fixed overhead added to each row's text size, which also caps the number of rows per chunk.
ROW_BYTES = 128

BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    docs: DataFrame, keep: Sequence[str] | None, output_cols: Iterable[str]
) -> list[str]:
    """Return the columns in ``keep`` (default: all) that no output column overwrites."""
    output_names = {name.lower() for name in output_cols}
    return [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in output_names
    ]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and each value's offsets into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into a binary array without copying the data."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def map_texts(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``map_partitions`` over rows that contain full document texts.

    Each batch is buffered several times on its way to Python, so the Arrow batch size limit is set
    to ``BATCH_BYTES`` unless already configured. The setting persists for the rest of the session.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    return map_partitions(df, transform, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield ``(rows, texts)`` in evenly sized chunks of about ``chunk_bytes``.

    Texts are never split, and nulls become empty strings.
    """
    for batch in batches:
        texts = _sanitise_utf8(batch[text_col].cast(pa.string()).fill_null(""))
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)
        n_chunks = -(-offsets[-1] // chunk_bytes)
        chunk_starts = np.flatnonzero(
            np.diff(offsets[:-1] * n_chunks // offsets[-1], prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:end], texts[start:end]
            # Arrow's memory pool would otherwise retain freed memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()


def add_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.StringArray], Sequence],
    added_ddl: str,
    keep: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns declared in ``added_ddl`` by calling ``compute`` on each text chunk."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = passthrough_columns(docs, keep, added_schema.names)
    input_cols = (
        passthrough_cols if "text" in passthrough_cols else [*passthrough_cols, "text"]
    )
    input_df = docs.select(
        *(named(name).alias(f"_{i}") for i, name in enumerate(input_cols))
    )

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, texts in iter_text_chunks(
            batches, chunk_bytes, f"_{input_cols.index('text')}"
        ):
            yield [*rows.columns[: len(passthrough_cols)], *compute(texts)]

    schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )
    return map_texts(input_df, transform, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def _sanitise_utf8(texts: pa.StringArray) -> pa.StringArray:
    """Replace invalid UTF-8, which Spark allows in strings, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        values = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in values], pa.string()
        )
    return texts
