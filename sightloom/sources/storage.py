"""Versioned output directories on any Hadoop-compatible file system.

Jobs never overwrite or delete earlier results. Each write goes to the next unused ``v00001``,
``v00002``, ... under its path and is committed only once it has a ``_SUCCESS`` marker. Readers use
the latest committed version, so partial output from an interrupted run is never visible.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
_EXPIRED = "_EXPIRED"
_VERSION_GLOB = "v[0-9][0-9][0-9][0-9][0-9]*"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    for status in fs.globStatus(hadoop_path) or ():
        yield status.getPath().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 64 << 20) -> bytes:
    """Read a file's content, failing if it is larger than ``max_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. The caller must have created it earlier in the same run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def version_folder(path: str, version: int) -> str:
    """Return the directory for the given version of ``path``."""
    return f"{path}/v{version:05d}"


def version_number(folder: str) -> int | None:
    """Parse the version number from ``folder``, or return None if it is not a version directory."""
    match = re.search(r"/v([0-9]+)$", folder)
    return int(match[1]) if match else None


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """List the committed, unexpired version directories under ``path``, oldest first."""
    marker_paths = find(spark, path, f"{_VERSION_GLOB}/{{{SUCCESS_MARKER},{_EXPIRED}}}")
    marker_parts = [marker_path.rpartition("/") for marker_path in marker_paths]
    expired_dirs = {folder for folder, _, name in marker_parts if name == _EXPIRED}
    committed_dirs = {folder for folder, _, _ in marker_parts} - expired_dirs
    return sorted(filter(version_number, committed_dirs), key=version_number)


def expire_version(spark: SparkSession, folder: str) -> None:
    """Mark a version as expired, so readers ignore it and its owner may delete it."""
    write_bytes(spark, f"{folder}/{_EXPIRED}", b"")


def get_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version directory under ``path``, or None if there is none."""
    versions = list_committed_versions(spark, path)
    return versions[-1] if versions else None


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed version of ``path``, or ``path`` itself if it is unversioned."""
    latest_dir = get_latest_version(spark, path)
    if latest_dir is None and any(
        map(version_number, find(spark, path, _VERSION_GLOB))
    ):
        raise FileNotFoundError(f"no version of {path} was finished")
    return latest_dir or path


@contextmanager
def new_version(
    spark: SparkSession, path: str, after: int | None = None
) -> Iterator[str]:
    """Yield the next unused version directory and commit it if the block succeeds.

    Pass the latest version number as ``after``, if known, to avoid a directory listing.
    """
    if after is None:
        existing_versions = (
            version_number(folder) or 0 for folder in find(spark, path, _VERSION_GLOB)
        )
        after = max(existing_versions, default=0)
    candidate_dirs = (version_folder(path, version) for version in count(after + 1))
    folder = next(folder for folder in candidate_dirs if not exists(spark, folder))
    yield folder
    if not exists(spark, f"{folder}/{SUCCESS_MARKER}"):
        write_bytes(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet version of ``path`` and return the written rows."""
    spark = df.sparkSession
    with new_version(spark, path) as folder:
        df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder)).select(*df.columns)


def write_lines(
    lines_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> str:
    """Write a single string column as a new text version of ``path`` and return its directory."""
    with new_version(lines_df.sparkSession, path) as folder:
        lines_df.write.partitionBy(*partition_by).text(folder)
    return folder


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn(path)`` unless a committed version exists; return the directory to read."""
    latest_dir = get_latest_version(spark, path)
    if latest_dir:
        return latest_dir
    write_fn(path)
    return resolve_read_path(spark, path)


def materialize(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building it only if not yet committed, so jobs can resume."""
    latest_dir = get_latest_version(spark, path)
    if latest_dir:
        return spark.read.parquet(escape_glob(latest_dir))
    return write_table(build_fn(), path)


def quarantine(rejected_df: DataFrame, output_path: str, name: str) -> None:
    """Write rejected rows under the job's output directory for later inspection."""
    with new_version(
        rejected_df.sparkSession, f"{output_path}/quarantine/{name}"
    ) as folder:
        rejected_df.write.parquet(folder)
