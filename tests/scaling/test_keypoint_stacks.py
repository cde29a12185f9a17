"""Test that keypoint detection runs in small tasks and is vectorized across same-size images."""

import numpy as np

from sightloom.operators import keypoints
from sightloom.plans.visual_words.photos import keypoint_extraction
from tests import brute_force
from tests.scaling.pictures import write_large_image_table


def test_same_size_images_share_blur_calls_without_changing_keypoints(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = [(31, 35), (40, 24)] * 8
    batch = [brute_force.resize(rng.random((9, 9, 3)) * 255, *size) for size in sizes]
    blur, calls = keypoints._blur, []
    monkeypatch.setattr(keypoints, "_blur", lambda *args: calls.append(blur(*args)))
    unbatched = [keypoints._detect_keypoints(pixels) for pixels in batch]
    n_unbatched_calls = len(calls)
    locations, descriptors, image_indices = keypoints._detect_keypoints(*batch)

    assert len(calls) - n_unbatched_calls == n_unbatched_calls / 8
    assert len(image_indices) > len(batch)
    assert image_indices.tolist() == [
        i for i, result in enumerate(unbatched) for _ in result[0]
    ]
    assert np.array_equal(
        locations, np.concatenate([result[0] for result in unbatched])
    )
    assert np.array_equal(
        descriptors, np.concatenate([result[1] for result in unbatched])
    )


def test_detection_task_count_scales_with_table_size(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    write_large_image_table(spark, f"{tmp_path}/image_files.parquet")
    first_keypoints_df = keypoint_extraction(spark, str(tmp_path)).filter("kp_no = 0")
    partition_ids = [
        pid
        for (pid,) in first_keypoints_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 30 * n_cores
    assert len(set(partition_ids)) > 2 * n_cores
