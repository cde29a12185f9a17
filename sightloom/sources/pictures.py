"""Read images from a Parquet table or a directory tree."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    regexp_replace,
    translate,
    unhex,
)

from sightloom.functions import paths
from sightloom.operators.arrow import add_columns
from sightloom.operators.joins import lookup_join, estimate_image_tasks, union_all
from sightloom.operators.labels import select_class_photos
from sightloom.session import pin, new_scratch_dir, get_task_count
from sightloom.sources import storage
from sightloom.sources.files import list_files, read_files, write_files
from sightloom.sources.png import encode_png
from sightloom.sources.tables import (
    is_parquet_table,
    read_table,
    repartition_small_scan,
    table_path,
)

# Extensions of the non-PNG formats that Spark's image data source decodes.
_NON_PNG_EXTENSION_PATTERN = r"(?i)\.(jpe?g|gif|bmp)\z"

# Hex-encoded header of a plain PNG file: 8-bit, no palette, non-interlaced.
_PLAIN_PNG_HEADER_PATTERN = r"\A89504E470D0A1A0A.{32}080[0246]000000"
_PNG_HEADER_BYTES = 29

# Target input size per decoding task.
_FILE_BYTES_PER_TASK = 4 << 20

# Paths that Spark's readers skip or cannot open.
_UNSUPPORTED_PATH_PATTERN = r"(\A|/)[_.]|:|\._COPYING_(/|\z)"


def read_images(
    spark: SparkSession, path: str, patterns: Sequence[str] = (), dealt: bool = False
) -> DataFrame:
    """Read ``file_path`` and ``content`` of all files, or only those matching any of ``patterns``.

    A file that matches several patterns is returned once. JPEG, GIF and BMP files in a directory
    are converted to PNG, or to null if they cannot be decoded. Set ``dealt`` to repartition a table
    into small, evenly sized tasks when the per-image work outweighs the cost of the shuffle.
    """
    path_filter = paths.matches_any("file_path", patterns) if patterns else lit(True)
    if is_parquet_table(spark, path):
        table_df = read_table(spark, path, "image_files")
        files_df = (
            (table_df if dealt else repartition_small_scan(table_df))
            .filter(path_filter)
            .select("file_path", "content")
        )
        return (
            files_df.repartition(estimate_image_tasks(files_df)) if dealt else files_df
        )
    return _read_image_directory(
        spark, path, path_filter, col("file_path").rlike(_NON_PNG_EXTENSION_PATTERN)
    )


def read_images_as_png(spark: SparkSession, root: str) -> DataFrame:
    """Read ``file_path`` and PNG ``content`` of every file under ``root``, regardless of extension.

    Spark's image data source decodes everything except plain PNG files; the content is null if
    decoding fails.
    """
    return _read_image_directory(spark, root, lit(True), lit(True))


def _read_image_directory(
    spark: SparkSession, root: str, path_filter: Column, convert_filter: Column
) -> DataFrame:
    if not storage.exists(spark, root):
        raise FileNotFoundError(root)
    listing_df = list_files(spark, root).filter(path_filter)
    should_convert = convert_filter & (col("n_bytes") > 0)
    # Extensions can be wrong, and plain PNGs should go through the same decoder as table input.
    headers_df = read_files(listing_df.filter(should_convert), root, _PNG_HEADER_BYTES)
    headers_df = pin(
        headers_df.select(
            "file_path",
            F.hex("content").rlike(_PLAIN_PNG_HEADER_PATTERN).alias("is_png"),
        )
    )
    is_png = col("is_png")
    is_unsupported_path = col("file_path").rlike(_UNSUPPORTED_PATH_PATTERN)
    png_df = headers_df.filter(is_png).select("file_path")
    non_png_df = headers_df.filter(~is_png)
    n_bytes = listing_df.filter(should_convert).agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(get_task_count(spark), n_bytes // _FILE_BYTES_PER_TASK)
    n_direct, n_unsupported = non_png_df.agg(
        count_if(~is_unsupported_path), count_if(is_unsupported_path)
    ).first()

    dfs = [
        read_files(
            listing_df.filter(~should_convert).select("file_path").union(png_df), root
        )
    ]
    if n_direct:
        decoded_df = _decode_image_directory(
            spark, root, path_filter & convert_filter & ~is_unsupported_path, n_tasks
        )
        dfs.append(lookup_join(decoded_df, png_df, ["file_path"], "anti"))
    if n_unsupported:
        dfs.append(
            _decode_staged_copies(
                read_files(non_png_df.filter(is_unsupported_path), root), n_tasks
            )
        )
    return union_all(*dfs)


def _decode_staged_copies(files_df: DataFrame, n_tasks: int) -> DataFrame:
    """Stage files under hex-encoded paths so that Spark's image data source can decode them."""
    staging_dir = new_scratch_dir(files_df.sparkSession, "renamed-pictures")
    encoded_path = regexp_replace(F.hex("file_path"), "(.{200})(?=.)", "$1-/")
    write_files(files_df.withColumn("file_path", encoded_path), staging_dir)
    original_path = unhex(translate("file_path", "-/", "")).cast("string")
    decoded_df = _decode_image_directory(
        files_df.sparkSession, staging_dir, lit(True), n_tasks
    )
    return decoded_df.withColumn("file_path", original_path)


def _decode_image_directory(
    spark: SparkSession, root: str, path_filter: Column, n_tasks: int
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        def encode_image(image: dict) -> bytes | None:
            if image["height"] < 1:
                return None
            shape = image["height"], image["width"], image["nChannels"]
            rgb_channels = [2, 1, 0] if image["nChannels"] > 1 else [0, 0, 0]
            pixels = np.frombuffer(image["data"], np.uint8).reshape(shape)
            return encode_png(pixels[..., rgb_channels])

        return [[encode_image(image.as_py()) for image in batch["image"]]]

    root = storage.qualify_path(spark, root)
    images_df = spark.read.format("image").load(
        storage.escape_glob(root), recursiveFileLookup=True
    )
    # Filters on file metadata are pushed down to the listing, so excluded files are never opened.
    with_paths_df = images_df.select(
        paths.relative_to(root, "_metadata.file_path").alias("file_path"), "image"
    )
    # Spark's file open cost is several megabytes, so it would otherwise start a task per few images.
    coalesced_df = with_paths_df.filter(path_filter).coalesce(n_tasks)
    return add_columns(coalesced_df, encode_batch, "content binary", drop=["image"])


def load_images(spark: SparkSession, data_dir: str, dealt: bool = False) -> DataFrame:
    """Load the images in a data directory."""
    return read_images(spark, table_path(data_dir, "image_files"), dealt=dealt)


def read_class_photos(
    spark: SparkSession, path: str, split: str, dealt: bool = False
) -> DataFrame:
    """Read the labeled class photos of ``split``, which is ``train`` or ``test``.

    ``path`` is either an image table or the split's directory, with one subdirectory per class.
    """
    files_df = read_images(spark, path, dealt=dealt)
    if not is_parquet_table(spark, path):
        files_df = files_df.withColumn(
            "file_path", concat(lit(f"{split}/"), "file_path")
        )
    return select_class_photos(
        files_df.filter(col("file_path").startswith(f"{split}/"))
    )
