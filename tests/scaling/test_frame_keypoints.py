"""Test that keypoint detection splits a frame table with one file per core into many tasks."""

import numpy as np
from pyspark.sql.functions import lit

from sightloom.plans.video.frames import detect_frame_keypoints
from tests import brute_force


def test_detection_task_count_scales_with_input_bytes(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    path = f"{tmp_path}/frames.parquet"
    pixels = brute_force.resize(
        np.random.default_rng(0).random((8, 8, 3)) * 255, 40, 40
    )
    # Trailing padding inflates the file size without adding pixels to process.
    content = brute_force.encode(pixels.astype(np.uint8)) + bytes(200_000)
    frames_df = spark.range(0, 30 * n_cores, 1, n_cores).selectExpr(
        "1L as video_id", "id as frame_no"
    )
    frames_df.withColumn("content", lit(content)).write.parquet(path)
    keypoints_df = detect_frame_keypoints(spark, path, str(tmp_path))
    assert keypoints_df.filter("kp_no = 0").count() == 30 * n_cores
    assert len(keypoints_df.inputFiles()) > 2 * n_cores
