"""Small synthetic images of mixed sizes for the scaling tests."""

import numpy as np
from pyspark.sql.functions import format_string, lit

from sightloom.operators.arrow import create_small_df
from tests import brute_force


def mixed_image_files(spark):
    """Return an image DataFrame spanning several batches, and each decodable file's pixels by path."""
    rng = np.random.default_rng(0)
    sizes = [(1, 1), (5, 90), *rng.integers(40, 120, (30, 2)).tolist()]
    images = [
        brute_force.resize(rng.random((12, 12, 3)) * 255, *size) for size in sizes
    ]
    contents = [
        brute_force.encode(image.astype(np.uint8))
        for image in [*images, np.ones((30, 30, 3))]
    ]
    # Add invalid files: a few among the valid images, and enough at the end to fill a whole batch.
    contents[7:7] = [None, b"no picture"]
    files = {f"{i}.png": content for i, content in enumerate(contents + [b""] * 130)}
    decoded = {path: brute_force.decode(content) for path, content in files.items()}
    df = create_small_df(spark, files.items(), "file_path string, content binary")
    return df, {path: pixels for path, pixels in decoded.items() if pixels is not None}


def write_large_image_table(spark, path):
    """Write an image table with one Parquet file per core, each with 30 identical labelled images."""
    n_cores = spark.sparkContext.defaultParallelism
    pixels = brute_force.resize(
        np.random.default_rng(0).random((8, 8, 3)) * 255, 40, 40
    )
    # Trailing padding inflates the file size without adding pixels to process.
    content = brute_force.encode(pixels.astype(np.uint8)) + bytes(200_000)
    path_col = format_string("train/kind/%d.png", "id").alias("file_path")
    images_df = spark.range(0, 30 * n_cores, 1, n_cores).select(
        path_col, lit(content).alias("content")
    )
    images_df.write.parquet(path)
