"""Spark session setup, tuning settings, checkpointing and shipping this package to executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from typing import Any

from pyspark import Broadcast, SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # TCP delayed ACKs add about 40 ms per Python task, and training runs hundreds of tasks.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # For long-running streams: clean up each micro-batch's checkpoints and keep state off-heap.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SMALL_TABLE_SETTING = "spark.sightloom.smallTableBytes"
BLOCK_ROWS_SETTING = "spark.sightloom.blockRows"
TABLE_BUCKETS_SETTING = "spark.sightloom.tableBuckets"

# Below this size, serialising a value in the task closure is faster than broadcasting it.
_BROADCAST_BYTES = 1 << 19

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("sightloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(32 << 20)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the per-key row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "2048"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new keyed table."""
    return int(spark.conf.get(TABLE_BUCKETS_SETTING, "16"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count. Use it when results depend on partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: at least one per currently available core."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sightloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shared_with_tasks(
    context: SparkContext, value: Any, n_bytes: int
) -> Iterator[Broadcast | SimpleNamespace]:
    """Yield a wrapper exposing ``value`` to tasks. Large values are broadcast and freed on exit."""
    if n_bytes < _BROADCAST_BYTES:
        yield SimpleNamespace(value=value)
        return
    broadcast_var = context.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive passed with --py-files.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        # Spark itself serves added files to executors for the lifetime of the application.
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        archive_path = Path(SparkFiles.getRootDirectory(), "packages", archive_name)
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        spark.sparkContext.addPyFile(archive_path.as_uri())
        _shipped_app_ids.add(app_id)
