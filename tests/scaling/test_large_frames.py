"""Large images are blurred in strips without artifacts at the strip boundaries."""

import numpy as np
import pytest

from sightloom.operators.keypoints import _blur


@pytest.mark.parametrize("shape", [(40, 50), (601, 515), (13, 21001)])
def test_blur_matches_reference_gaussian(shape):
    image = np.random.default_rng(0).random(shape, np.float32)
    weights = np.exp(-0.5 * (np.arange(-6, 7) / 2) ** 2)
    expected = np.pad(image, 6, "edge")
    actual = np.empty_like(image)
    for axis in (0, 1):
        expected = np.apply_along_axis(
            np.convolve, axis, expected, weights / sum(weights), "valid"
        )
    _blur(image, 2.0, actual)
    assert abs(actual - expected).max() < 1e-6
