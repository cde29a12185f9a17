"""Readers for video frames stored in a frame table or in one image directory per video."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from sightloom.operators.joins import deduplicate_by_key, estimate_image_tasks
from sightloom.session import get_task_count
from sightloom.sources.files import scan_files
from sightloom.sources.tables import is_parquet_table, read_table

FRAME_KEYS = ("video_id", "frame_no")
KEYPOINT_KEYS = (*FRAME_KEYS, "kp_no")

_FRAME_FILE_PATTERN = r"\A(-?[0-9]+)/[^/0-9-]*(-?[0-9]+)\.[A-Za-z]+\z"


def read_distinct_frame_images(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_frame_images``, but deduplicate and repartition tables for compute-heavy work."""
    images = read_frame_images(spark, path)
    if not is_parquet_table(spark, path):
        return images
    n_partitions = max(get_task_count(spark), estimate_image_tasks(images))
    return deduplicate_by_key(images, FRAME_KEYS).repartition(n_partitions, *FRAME_KEYS)


def read_frame_images(spark: SparkSession, path: str) -> DataFrame:
    """Read frames as ``video_id, frame_no, content``.

    ``path`` is a frame table or a directory of ``<video id>/<name><frame number>.<extension>`` files.
    """
    if is_parquet_table(spark, path):
        return read_table(spark, path, "video_frames").select(*FRAME_KEYS, "content")
    key_cols = (
        regexp_extract("file_path", _FRAME_FILE_PATTERN, group)
        .try_cast("bigint")
        .alias(name)
        for group, name in enumerate(FRAME_KEYS, 1)
    )
    files = scan_files(spark, path, col("file_path").rlike(_FRAME_FILE_PATTERN))
    return files.select(*key_cols, "content")
