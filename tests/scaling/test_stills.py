"""Frame image partitions stay bounded in size as the frame table grows."""

import numpy as np
from pyspark.sql.functions import lit

from sightloom.operators.arrow import create_small_df
from sightloom.operators.joins import estimate_image_tasks
from sightloom.sources.frames import read_distinct_frame_images
from tests import brute_force
from tests.support import group, rows


def test_multi_file_table_is_split_into_small_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = f"{tmp_path}/frames.parquet"
    columns = (
        "1L as video_id",
        "id as frame_no",
        "binary(repeat('x', 20000)) as content",
    )
    spark.range(0, 400 * cores, 1, cores).selectExpr(*columns).write.parquet(path)
    images_df = read_distinct_frame_images(spark, path)
    assignments = rows(images_df.selectExpr("frame_no", "spark_partition_id() as task"))
    assert sorted(row["frame_no"] for row in assignments) == list(range(400 * cores))
    assert max(map(len, group(assignments, "task").values())) * 20000 < 3 << 20


def test_highly_compressed_frames_are_partitioned_by_pixel_count(spark, tmp_path):
    count = 200 * spark.sparkContext.defaultParallelism
    path = f"{tmp_path}/frames.parquet"
    black_image = brute_force.encode(np.zeros((500, 1000, 3), np.uint8))
    frame_keys_df = spark.range(count).selectExpr("1L as video_id", "id as frame_no")
    frame_keys_df.withColumn("content", lit(black_image)).write.parquet(path)
    assignments = rows(
        read_distinct_frame_images(spark, path).selectExpr(
            "spark_partition_id() as task"
        )
    )
    assert len(assignments) == count
    assert max(map(len, group(assignments, "task").values())) * 500_000 < 20_000_000


def test_corrupt_headers_do_not_inflate_task_count(spark):
    valid = brute_force.encode(np.zeros((2, 2, 3), np.uint8))
    # Synthetic corruption: missing and truncated files, and a header declaring the maximum size.
    contents = [
        None,
        b"",
        valid[:16],
        valid[:22],
        valid[:16] + b"\xff" * 8 + valid[24:],
    ]
    files_df = create_small_df(spark, zip(contents), "content binary")
    assert estimate_image_tasks(files_df) == spark.sparkContext.defaultParallelism
