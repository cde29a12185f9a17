"""Test that batching images does not change their visual word histograms."""

import numpy as np

from sightloom.operators.keypoints import _detect_keypoints, compute_image_histograms
from tests.scaling.pictures import mixed_image_files
from tests.support import index_by, rows


def test_histograms_are_independent_of_other_images_in_batch(spark):
    df, images = mixed_image_files(spark)
    centroids = _detect_keypoints(*images.values())[1][::100].astype(float)
    actual = index_by(rows(compute_image_histograms(df, centroids)), "file_path")
    assert {path for path, row in actual.items() if row["histogram"]} == images.keys()
    for path, pixels in images.items():
        visual_words = (
            ((_detect_keypoints(pixels)[1][:, None] - centroids) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        frequencies = np.bincount(visual_words, minlength=len(centroids)) / max(
            len(visual_words), 1
        )
        assert actual[path]["histogram"] == frequencies.tolist()
