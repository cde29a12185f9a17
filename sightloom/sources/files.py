"""Distributed reading and writing of directory trees, with one file per row.

Spark's ``binaryFile`` source lists a whole tree in one process and skips empty files and names
such as ``_DSC0001.jpg``. This module lists each level's directories in parallel and skips nothing.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, raise_error, when

from sightloom.functions.common import ColumnOrName, as_column
from sightloom.operators.arrow import map_batches, create_small_df
from sightloom.operators.joins import union_all
from sightloom.session import pin, get_task_count
from sightloom.sources import storage

_BATCH_BYTES = 16 << 20
_LISTING_BATCH_SIZE = 10_000


def is_safe_relative_path(path: ColumnOrName) -> Column:
    """Check that a path is relative and has no empty, ``.`` or ``..`` segment and no NUL."""
    return ~as_column(path).rlike(r"(\A|/)\.{0,2}(/|\z)|\x00")


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``file_path`` under ``root`` and return the manifest.

    Each file is written to a sibling staging directory and then renamed into place, so task
    retries and reruns never leave partial files. A path that could escape ``root`` fails the job.
    """
    spark = files.sparkSession
    root_uri = storage.qualify_path(spark, root)
    staging_suffix = f".staging-{uuid.uuid4().hex}"

    def write_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        file_system, base_path = _resolve_filesystem(root_uri)
        paths = batch["file_path"].to_pylist()
        for directory in {posixpath.dirname(f"{base_path}/{path}") for path in paths}:
            file_system.create_dir(directory)
        for path, content in zip(paths, batch["content"]):
            staging_path = f"{base_path}{staging_suffix}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(staging_path) as stream:
                stream.write(content.as_buffer())
            file_system.move(staging_path, f"{base_path}/{path}")
        yield [paths, [content.as_buffer().size for content in batch["content"]]]

    unsafe_path_error = raise_error(
        concat(lit("path leaves the output folder: "), "file_path")
    )
    validated_path = when(
        is_safe_relative_path("file_path"), col("file_path")
    ).otherwise(unsafe_path_error)
    validated_df = files.filter(col("content").isNotNull()).select(
        validated_path.alias("file_path"), "content"
    )
    storage.make_folder(spark, root_uri)
    storage.make_folder(spark, root_uri + staging_suffix)
    try:
        return pin(
            map_batches(validated_df, write_batch, "file_path string, n_bytes bigint")
        )
    finally:
        storage.remove_owned_folder(spark, root_uri + staging_suffix)


def scan_files(
    spark: SparkSession, root: str, path_filter: Column | None = None
) -> DataFrame:
    """Recursively read files as ``file_path`` (relative to ``root``) and ``content``.

    ``path_filter`` is a predicate on ``file_path``; files that do not match are never opened.
    """
    paths_df = list_files(spark, root)
    return read_files(
        paths_df if path_filter is None else paths_df.filter(path_filter), root
    )


def read_files(
    paths_df: DataFrame, root: str, head_bytes: int | None = None
) -> DataFrame:
    """Read files under ``root`` as ``file_path`` and ``content``, up to ``head_bytes`` if set."""
    root_uri = storage.qualify_path(paths_df.sparkSession, root)

    def read_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        file_system, base_path = _resolve_filesystem(root_uri)
        rows, buffered_bytes = [], 0
        for row_number, path in enumerate(batch["file_path"].to_pylist(), 1):
            with file_system.open_input_file(f"{base_path}/{path}") as stream:
                rows.append((path, stream.read(head_bytes)))
            buffered_bytes += len(rows[-1][1])
            if buffered_bytes >= _BATCH_BYTES or row_number == len(batch):
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0

    repartitioned_df = paths_df.select("file_path").repartition(
        get_task_count(paths_df.sparkSession), "file_path"
    )
    return map_batches(repartitioned_df, read_batch, "file_path string, content binary")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files as ``file_path`` (relative to ``root``) and ``n_bytes``."""
    root_uri = storage.qualify_path(spark, root)

    def list_children(batch: pa.RecordBatch) -> Iterator[Sequence]:
        file_system, base_path = _resolve_filesystem(root_uri)
        entries = (
            (posixpath.join(directory, name), size)
            for directory in batch["file_path"].to_pylist()
            for name, size in _list_directory(file_system, f"{base_path}/{directory}")
        )
        while rows := list(islice(entries, _LISTING_BATCH_SIZE)):
            yield list(zip(*rows))

    listings = []
    pending_dirs = create_small_df(spark, [("",)], "file_path string")
    while True:
        listings.append(
            pin(
                map_batches(
                    pending_dirs, list_children, "file_path string, n_bytes bigint"
                )
            )
        )
        pending_dirs = listings[-1].filter(isnull("n_bytes")).select("file_path")
        n_pending = pending_dirs.count()
        if not n_pending:
            return union_all(*listings).dropna()
        pending_dirs = pending_dirs.repartition(min(n_pending, get_task_count(spark)))


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write named arrays as one NumPy archive, without passing them through the JVM."""
    file_system, resolved_path = _resolve_filesystem(storage.qualify_path(spark, path))
    file_system.create_dir(posixpath.dirname(resolved_path))
    with file_system.open_output_stream(resolved_path) as stream:
        np.savez(stream, **arrays)


def read_arrays(
    spark: SparkSession, path: str, max_bytes: int
) -> dict[str, np.ndarray]:
    """Read an archive written by ``write_arrays``, raising an error if it exceeds ``max_bytes``."""
    file_system, resolved_path = _resolve_filesystem(storage.qualify_path(spark, path))
    with file_system.open_input_file(resolved_path) as stream:
        if stream.size() > max_bytes:
            raise ValueError(f"{path} is larger than {max_bytes} bytes")
        return dict(np.load(stream))


def _list_directory(
    file_system: fs.FileSystem, directory: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each directory entry; the size is None for subdirectories.

    Local and mounted directories are streamed. For other stores, Arrow can only return a
    directory's entire listing at once.
    """
    if not isinstance(file_system, fs.LocalFileSystem):
        entries = file_system.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        )
        yield from (
            (entry.base_name, entry.size if entry.is_file else None)
            for entry in entries
        )
    elif os.path.isdir(directory):
        with os.scandir(directory) as entries:
            for entry in entries:
                yield entry.name, entry.stat().st_size if entry.is_file() else None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
