"""Video operators: frame matching, motion estimation, key frame selection and template detection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    zip_with,
)

from sightloom.functions import geometry
from sightloom.functions.common import complex_literal
from sightloom.operators.consensus import (
    RansacConfig,
    fit_least_squares_transform,
    fit_transforms,
)
from sightloom.operators.grouping import find_skewed_groups
from sightloom.operators.joins import collect_small_table, lookup_join
from sightloom.operators.keypoints import is_valid_keypoint
from sightloom.operators.matching import Template, match_frames, match_templates
from sightloom.operators.ordering import top_n, with_row_index, with_lag_columns
from sightloom.operators.pictures import filter_decoded, to_greyscale, map_images
from sightloom.session import run_concurrently, pin
from sightloom.sources.frames import FRAME_KEYS
from sightloom.sources.png import decode_png

DETECTION_KEYS = (*FRAME_KEYS, "template_id")

# A frame is a key frame if its inlier count is below this fraction of the video's maximum.
KEY_FRAME_RATIO = 0.01

# RANSAC settings: an affine transform between frames, and a homography from frame to template.
FRAME_MOTION_CRITERIA = RansacConfig(
    perspective=False, tolerance=5.0, min_inliers=4, min_percent=50
)
TEMPLATE_FIT_CRITERIA = RansacConfig(
    perspective=True, tolerance=0.5, min_inliers=5, min_percent=60, max_condition=1e6
)


def build_frame_pairs(frames: DataFrame) -> DataFrame:
    """Pair each frame after a video's first with ``prev_frame_no`` and a zero-based ``pair_no``."""
    indexed = with_row_index(
        frames.select(*FRAME_KEYS).distinct(), ["frame_no"], ["video_id"]
    )
    paired = with_lag_columns(indexed, ["frame_no"], ["video_id"]).filter(
        "position > 0"
    )
    return pin(
        paired.select(
            *FRAME_KEYS, "prev_frame_no", (col("position") - 1).alias("pair_no")
        )
    )


class AdjacentMatches(NamedTuple):
    """Frame pairs, their matches, and whether any frame had too many keypoints for one task."""

    pairs: DataFrame
    matches: DataFrame
    any_crowded: bool


def match_adjacent_frames(frames: DataFrame, keypoints: DataFrame) -> AdjacentMatches:
    """Match the valid keypoints of each frame against those of the previous frame."""
    pairs, skewed_frames = run_concurrently(
        frames.sparkSession,
        lambda: build_frame_pairs(frames),
        lambda: find_skewed_groups(keypoints, FRAME_KEYS),
    )
    matches = match_frames(pairs, keypoints.filter(is_valid_keypoint()), skewed_frames)
    return AdjacentMatches(pairs, matches, skewed_frames is not None)


def estimate_frame_motion(
    frames: DataFrame,
    keypoints: DataFrame,
    config: RansacConfig = FRAME_MOTION_CRITERIA,
) -> DataFrame:
    """Estimate the transform from the earlier to the later frame of each pair.

    Returns the transform as ``map``, along with the ``matches`` and ``inliers`` counts.
    """
    pairs, matches, has_skew = match_adjacent_frames(frames, keypoints)
    renames = {"prev_x": "from_x", "prev_y": "from_y", "x": "to_x", "y": "to_y"}
    fits = fit_transforms(
        matches.withColumnsRenamed(renames), FRAME_KEYS, config, has_skew
    )
    return pairs.join(fits, list(FRAME_KEYS), "left").fillna(
        {"matches": 0, "inliers": 0}
    )


def key_frames(motion: DataFrame, threshold: float = KEY_FRAME_RATIO) -> DataFrame:
    """Select each video's first frame pair and the pairs with an inlier ratio below ``threshold``.

    ``ratio`` is the pair's ``inliers`` divided by the video's maximum, or 0 if the maximum is 0.
    """
    motion = pin(motion.select(*FRAME_KEYS, "pair_no", "inliers"))
    max_inliers = motion.groupBy("video_id").agg(F.max("inliers").alias("peak"))
    ratio = try_divide("inliers", "peak")
    return (
        lookup_join(motion, max_inliers, ["video_id"])
        .filter((col("pair_no") == 0) | (ratio < threshold))
        .select(*FRAME_KEYS, "pair_no", coalesce(ratio, lit(0.0)).alias("ratio"))
    )


def locate_templates(
    keypoints: DataFrame,
    templates: Sequence[Template],
    config: RansacConfig = TEMPLATE_FIT_CRITERIA,
) -> DataFrame:
    """Return one row per frame and detected template, with the object's convex outline."""
    renames = {"x": "from_x", "y": "from_y", "template_x": "to_x", "template_y": "to_y"}
    matches = match_templates(keypoints, templates).withColumnsRenamed(renames)
    fits = fit_transforms(matches, DETECTION_KEYS, config).filter(col("inliers") > 0)

    sizes = {
        template.template_id: (template.width, template.height)
        for template in templates
    }
    size = complex_literal(sizes, "map<string, array<int>>")[
        col("template_id").cast("string")
    ]
    width, height, zero = size[0], size[1], lit(0)
    corners = zip_with(
        array(zero, width, width, zero),
        array(zero, zero, height, height),
        _inverse_transform_point,
    )
    detections = pin(
        fits.select(*DETECTION_KEYS, "matches", "inliers", corners.alias("corners"))
    )
    detections = detections.withColumns(
        {f"corners_{axis}": col("corners")[axis] for axis in "xy"}
    )
    return detections.drop("corners").filter(
        geometry.is_convex("corners_x", "corners_y")
    )


def _inverse_transform_point(u: Column, v: Column) -> Column:
    """Apply the inverse of the row's ``map`` transform to (u, v), using Cramer's rule."""
    m = col("map")
    a, b, c = (m[i] - u * m[6 + i] for i in range(3))
    d, e, f = (m[3 + i] - v * m[6 + i] for i in range(3))
    determinant = a * e - b * d
    return struct(
        try_divide(b * f - c * e, determinant).alias("x"),
        try_divide(c * d - a * f, determinant).alias("y"),
    )


def with_template_correlation(
    detections: DataFrame, frame_images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add ``likeness``, the greyscale correlation between the template and the detected region.

    This exposes false positives: similar local features can fit a transform even when the region
    as a whole does not match the template.
    """
    table = collect_small_table(
        templates.select("template_id", "content"), "the set of templates"
    )
    templates_bc = frame_images.sparkSession.sparkContext.broadcast(
        dict(zip(*table.to_pydict().values()))
    )

    def correlate(
        pixels: np.ndarray, template_id: int, xs: list, ys: list
    ) -> tuple[float]:
        template = to_greyscale(decode_png(templates_bc.value[template_id]))[:, :, 0]
        height, width = template.shape
        corners = np.array([[0, width, width, 0], [0, 0, height, height], xs, ys]).T
        rows, columns = np.indices(template.shape).reshape(2, -1)
        projected = fit_least_squares_transform(corners, TEMPLATE_FIT_CRITERIA) @ [
            columns,
            rows,
            np.ones(template.size),
        ]
        x, y = np.rint(projected[:2] / projected[2])
        in_bounds = (x >= 0) & (y >= 0) & (x < pixels.shape[1]) & (y < pixels.shape[0])
        region = to_greyscale(pixels)[
            y[in_bounds].astype(int), x[in_bounds].astype(int), 0
        ]
        if len(region) < 2 or not (region.std() and template.ravel()[in_bounds].std()):
            return (0.0,)
        return (np.corrcoef(template.ravel()[in_bounds], region)[0, 1],)

    joined = lookup_join(frame_images, detections, FRAME_KEYS, selective=True)
    arg_columns = ["template_id", "corners_x", "corners_y"]
    scored = filter_decoded(
        map_images(joined, correlate, "likeness double", arg_columns)
    )
    return scored.dropDuplicates([*DETECTION_KEYS])


def get_earliest_detections(detections: DataFrame, count: int) -> DataFrame:
    """Return the earliest ``count`` detections of each template in each video."""
    return top_n(detections, count, ["frame_no"], ["video_id", "template_id"]).drop(
        "rank_no"
    )


def filter_keypoints_in_outlines(
    keypoints: DataFrame, detections: DataFrame
) -> DataFrame:
    """Return the distinct keypoints inside each outline, with its corners truncated to integers."""
    outlines = detections.select(
        *DETECTION_KEYS,
        *(
            geometry.truncate_values(f"corners_{axis}").alias(f"{axis}s")
            for axis in "xy"
        ),
    )
    return (
        lookup_join(keypoints, outlines, FRAME_KEYS)
        .filter(geometry.contains("xs", "ys", "x", "y"))
        .select("video_id", "template_id", "frame_no", "kp_no", "descriptor")
        .distinct()
    )
