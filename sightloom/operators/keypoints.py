"""SIFT keypoint detection and descriptors (Lowe, IJCV 2004) for a DataFrame of images."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, inline_outer, lit

from sightloom.functions.vectors import is_complete_array, is_finite
from sightloom.operators.arrow import add_columns, pack_bytes, to_vectors
from sightloom.operators.centres import CentreIndex
from sightloom.operators.pictures import to_greyscale, map_image_batches, resize
from sightloom.sources import storage

DESCRIPTOR_WIDTH = 128

# Standard SIFT settings: blur levels per octave, the first level's sigma, and the thresholds
# for rejecting low-contrast and edge-like extrema.
_LEVELS = 3
_BASE_SIGMA = 1.6
_MIN_CONTRAST = 0.04 / _LEVELS
_MAX_EDGE_RATIO = 10.0
# Minimum side length of an octave in pixels, and gradient sample spacing in sigmas.
_MIN_SIDE = 12
_PATCH_SPACING = 0.75
_NEIGHBOURHOOD = np.array(list(np.ndindex(3, 3, 3))) - 1
# Incremental sigmas: from the 2x upsampled image to the first level, then between levels.
_FIRST_BLUR = np.sqrt(_BASE_SIGMA**2 - 1)
_LATER_BLURS = np.sqrt(
    np.diff((_BASE_SIGMA * 2 ** (np.arange(_LEVELS + 3) / _LEVELS)) ** 2)
)

# Blurring, extremum search and patch sampling run in chunks that fit in the CPU cache.
_BLURRED_AT_ONCE = 1 << 16
_CELLS_AT_ONCE = 1 << 17
_SPOTS_AT_ONCE = 64
_MAX_TRANSPOSED_CELLS = 1 << 18

_KEYPOINT = "kp_no bigint, x float, y float, scale float, angle float"


def is_valid_keypoint() -> Column:
    """Return whether a keypoint has a finite position and a complete descriptor. Never null."""
    has_finite_position = coalesce(is_finite("x") & is_finite("y"), lit(False))
    return has_finite_position & is_complete_array("descriptor", DESCRIPTOR_WIDTH)


def quarantine_invalid_keypoints(keypoints_df: DataFrame, output_path: str) -> None:
    """Write the distinct invalid keypoints to quarantine."""
    storage.quarantine(
        keypoints_df.filter(~is_valid_keypoint()).distinct(), output_path, "keypoints"
    )


def extract_keypoints(images_df: DataFrame, packed: bool = False) -> DataFrame:
    """Return one row per keypoint: ``kp_no, x, y, scale, angle, descriptor`` and other columns.

    All keypoints are kept. An image with no keypoints, or with a ``defect``, produces one row
    with null keypoint columns so that it remains visible to downstream stages.

    With ``packed``, the descriptor is a 128-byte binary value instead of an array. It holds the
    same values, and Spark stores and transfers it many times faster.
    """
    nested_df = extract_keypoint_arrays(images_df, packed).drop("height", "width")
    return nested_df.select("*", inline_outer("keypoints")).drop("keypoints")


def extract_keypoint_arrays(images_df: DataFrame, packed: bool = False) -> DataFrame:
    """Replace each image with its ``height``, ``width`` and array of ``keypoints``."""

    def extract_batch(images: Sequence[np.ndarray]) -> Sequence:
        geometry, descriptors, image_indices = _detect_keypoints(*images)
        image_offsets = image_indices.searchsorted(np.arange(len(images) + 1)).astype(
            np.int32
        )
        descriptor_offsets = (
            np.arange(len(image_indices) + 1, dtype=np.int32) * DESCRIPTOR_WIDTH
        )
        descriptor_lists = pa.ListArray.from_arrays(
            descriptor_offsets, descriptors.ravel()
        )
        fields = {
            "kp_no": np.arange(len(image_indices)) - image_offsets[image_indices],
            **dict(zip(("x", "y", "scale", "angle"), geometry.T)),
            "descriptor": pack_bytes(descriptors) if packed else descriptor_lists,
        }
        keypoints = pa.StructArray.from_arrays([*fields.values()], [*fields])
        heights, widths = zip(*(pixels.shape[:2] for pixels in images))
        return heights, widths, pa.ListArray.from_arrays(image_offsets, keypoints)

    descriptor_type = "binary" if packed else "array<smallint>"
    added_schema = f"height int, width int, keypoints array<struct<{_KEYPOINT}, descriptor {descriptor_type}>>"
    return map_image_batches(images_df, extract_batch, added_schema)


def format_descriptors(keypoints_df: DataFrame) -> DataFrame:
    """Format each packed ``descriptor`` as a string of space-separated values."""
    spaced_tokens, final_tokens = (
        np.array([f"{n}{sep}" for n in range(256)], "S4") for sep in (" ", "")
    )

    def format_batch(batch: pa.RecordBatch) -> Sequence:
        values = to_vectors(batch["descriptor"])
        tokens = spaced_tokens.take(values)
        tokens[:, -1] = final_tokens.take(values[:, -1])
        offsets = np.append(0, np.count_nonzero(tokens.view(np.uint8), axis=1).cumsum())
        buffers = map(pa.py_buffer, (offsets, tokens.tobytes().translate(None, b"\0")))
        return [pa.LargeStringArray.from_buffers(len(values), *buffers)]

    return add_columns(
        keypoints_df, format_batch, "descriptor string", drop=["descriptor"]
    )


def compute_image_histograms(images_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Replace each image with ``histogram``, the fraction of its descriptors nearest each centre.

    Keypoints never leave the task, which suits scoring, where no other stage needs them.
    """
    index = CentreIndex(centres)

    def compute_histograms(images: Sequence[np.ndarray]) -> Sequence:
        _, descriptors, image_indices = _detect_keypoints(*images)
        counts = np.zeros((len(images), len(centres)))
        np.add.at(counts, (image_indices, index.nearest(descriptors)), 1)
        return [counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)]

    return map_image_batches(images_df, compute_histograms, "histogram array<double>")


def _detect_keypoints(*images: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each keypoint's ``x, y, scale, angle``, descriptor and image index, in image order."""
    space = _ScaleSpace(images)
    octaves, points = _refine_extrema(space)
    point_indices, angles = _assign_orientations(space, octaves, points)
    octaves = octaves[point_indices]
    points = points[point_indices]
    xy_sigma = np.column_stack([points[:, 2], points[:, 1], _keypoint_sigma(points)])
    geometry = np.column_stack([xy_sigma * space.pixel_sizes[octaves, None], angles])
    descriptors = _compute_descriptors(space, octaves, points, angles)
    return (
        geometry.astype(np.float32),
        descriptors.astype(np.int16),
        space.owners[octaves],
    )


class _ScaleSpace:
    """Gaussian pyramids for images of any size, stored as contiguous stacks in ``values``.

    A single octave is too small to vectorise efficiently, so all are processed together. A stack
    holds one octave of all images of the same size; each level is one vertically stacked plane.
    """

    def __init__(self, images: Sequence[np.ndarray]):
        indices_by_size, stacks = defaultdict(list), []
        for image_index, pixels in enumerate(images):
            indices_by_size[pixels.shape[:2]].append(image_index)
        for size, image_indices in indices_by_size.items():
            height, width, depth = 2 * size[0], 2 * size[1], 0
            while min(height, width) >= _MIN_SIDE:
                stacks.append((image_indices, height, width, depth))
                height, width, depth = (height + 1) // 2, (width + 1) // 2, depth + 1
        plane_sizes = (
            len(image_indices) * height * width
            for image_indices, height, width, _ in stacks
        )
        self.stack_starts = (_LEVELS + 3) * np.cumsum([0, *plane_sizes])
        self.first_octaves = np.cumsum(
            [0, *(len(image_indices) for image_indices, *_ in stacks)]
        )
        self.values = np.empty(self.stack_starts[-1], np.float32)

        base, layout = None, []
        for (image_indices, height, width, depth), span in zip(
            stacks, pairwise(self.stack_starts)
        ):
            stack = self.values[slice(*span)].reshape(
                -1, len(image_indices), height, width
            )
            chunk_size = max(1, _BLURRED_AT_ONCE // (height * width))
            for chunk_start in range(0, len(image_indices), chunk_size):
                chunk = slice(chunk_start, chunk_start + chunk_size)
                if depth:
                    stack[0, chunk] = base[chunk]
                else:
                    upsampled = np.array(
                        [
                            _upsample_grey(images[image_index])
                            for image_index in image_indices[chunk]
                        ]
                    )
                    _blur(upsampled, _FIRST_BLUR, stack[0, chunk])
                for level, sigma in enumerate(_LATER_BLURS):
                    _blur(stack[level, chunk], sigma, stack[level + 1, chunk])
            base = stack[_LEVELS, :, ::2, ::2]
            layout += [
                (
                    image_index,
                    height,
                    width,
                    span[0] + slot * height * width,
                    stack[0].size,
                    depth,
                )
                for slot, image_index in enumerate(image_indices)
            ]
        octaves = np.array(layout, np.intp).reshape(-1, 6)
        self.owners, self.heights, self.widths, self.starts, self.planes, depths = (
            octaves.T
        )
        self.pixel_sizes = 0.5 * 2**depths


def _upsample_grey(pixels: np.ndarray) -> np.ndarray:
    height, width, _ = pixels.shape
    return resize(
        (to_greyscale(pixels) / 255).astype(np.float32), 2 * height, 2 * width
    )[:, :, 0]


@cache
def _gaussian_band_matrix(sigma: float, strip: int = 32) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    offsets = np.arange(strip + 2 * radius) - radius - np.arange(strip)[:, None]
    weights = np.exp(-0.5 * (offsets / sigma) ** 2) * (abs(offsets) <= radius)
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


@lru_cache(maxsize=1024)
def _strip_row_indices(size: int, strip: int, reach: int) -> np.ndarray:
    rows = np.arange(0, size, strip)[:, None] + np.arange(reach) - (reach - strip) // 2
    return rows.clip(0, size - 1)


def _blur(images: np.ndarray, sigma: float, out: np.ndarray) -> None:
    """Gaussian-blur the last two axes using matrix products over strips of rows, then columns."""
    band, (*batch_shape, height, width) = _gaussian_band_matrix(sigma), images.shape
    if height * width > _MAX_TRANSPOSED_CELLS:
        for index in np.ndindex(*batch_shape):
            _blur_by_strips(
                images[index], band[: len(band) // 2, : -len(band) // 2], out[index]
            )
        return
    for size, length in ((height, width), (width, height)):
        strips = band @ images.take(_strip_row_indices(size, *band.shape), axis=-2)
        images = strips.reshape(*batch_shape, -1, length)[..., :size, :].mT
    out[...] = images


def _blur_by_strips(image: np.ndarray, band: np.ndarray, out: np.ndarray) -> None:
    """Blur along both axes in chunks of rows, without transposing the image."""
    (height, width), (strip, reach) = image.shape, band.shape
    radius = (reach - strip) // 2
    n_tiles = -(-width // strip)
    rows = _strip_row_indices(height, strip, reach)
    band_transposed = np.ascontiguousarray(band.T)
    chunk_size = max(1, _CELLS_AT_ONCE // (reach * width))
    padded = np.zeros((chunk_size, strip, n_tiles * strip + 2 * radius), np.float32)
    tiles = sliding_window_view(padded.reshape(chunk_size * strip, -1), reach, axis=1)[
        :, ::strip
    ]
    blurred = np.empty((chunk_size * strip, n_tiles, strip), np.float32)
    for chunk_start in range(0, len(rows), chunk_size):
        chunk = image.take(rows[chunk_start : chunk_start + chunk_size], axis=0)
        np.matmul(band, chunk, out=padded[: len(chunk), :, radius : radius + width])
        padded[..., :radius] = padded[..., radius, None]
        padded[..., radius + width :] = padded[..., radius + width - 1, None]
        np.matmul(tiles.swapaxes(0, 1), band_transposed, out=blurred.swapaxes(0, 1))
        out_chunk = out[chunk_start * strip : (chunk_start + chunk_size) * strip]
        out_chunk[...] = blurred.reshape(len(blurred), -1)[: len(out_chunk), :width]


def _find_candidate_extrema(space: _ScaleSpace) -> np.ndarray:
    """Return flat indices of difference-of-Gaussians (DoG) turning points with enough contrast.

    A candidate must be a turning point along all three axes. Nearly all samples are monotonic
    along some axis, so they are rejected before any neighbourhoods are gathered.
    """
    candidates = [np.empty(0, np.intp)]
    octaves = np.column_stack([space.starts, space.planes, space.widths])
    for start, plane_size, width in octaves[space.first_octaves[:-1]].tolist():
        levels = space.values[start : start + (_LEVELS + 3) * plane_size].reshape(
            -1, plane_size
        )
        chunk_size = _CELLS_AT_ONCE // len(levels)
        for chunk_start in range(width, plane_size - width, chunk_size):
            chunk = levels[:, chunk_start - width : chunk_start + chunk_size + width]
            dog = chunk[1:] - chunk[:-1]
            inner_levels = dog[1:-1]
            inner_rows = dog[:, width:-width]
            rising_scale = inner_rows[1:] > inner_rows[:-1]
            rising_y = inner_levels[:, width:] > inner_levels[:, :-width]
            rising_x = (
                inner_levels[:, width : 1 - width] > inner_levels[:, width - 1 : -width]
            )
            is_turning = (rising_scale[:-1] != rising_scale[1:]) & (
                rising_y[:, :-width] != rising_y[:, width:]
            )
            is_turning &= rising_x[:, :-1] != rising_x[:, 1:]
            level, offset = np.divmod(
                np.flatnonzero(is_turning) + inner_rows.shape[1], inner_rows.shape[1]
            )
            has_contrast = abs(inner_rows[level, offset]) > _MIN_CONTRAST / 2
            candidates.append(
                (start + chunk_start + level * plane_size + offset)[has_contrast]
            )
    return np.sort(np.concatenate(candidates))


def _find_local_extrema(
    space: _ScaleSpace,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find interior samples with enough contrast that are extrema among their 26 neighbours.

    Returns each extremum's octave, its ``level, y, x`` and the DoG values in its
    ``_NEIGHBOURHOOD``.
    """
    candidates = _find_candidate_extrema(space)
    first_octaves = space.first_octaves[
        space.stack_starts.searchsorted(candidates, "right") - 1
    ]
    plane_sizes = space.planes[first_octaves]
    heights = space.heights[first_octaves]
    widths = space.widths[first_octaves]
    level, plane_offset = np.divmod(
        candidates - space.starts[first_octaves], plane_sizes
    )
    row, x = np.divmod(plane_offset, widths)
    slot, y = np.divmod(row, heights)
    octaves = first_octaves + slot
    window_indices = (
        candidates + _NEIGHBOURHOOD[:9, 1:2] * widths + _NEIGHBOURHOOD[:9, 2:]
    )
    blurred = space.values.take(
        window_indices + np.arange(-1, 3)[:, None, None] * plane_sizes, mode="clip"
    )
    neighbours = np.diff(blurred, axis=0).reshape(len(_NEIGHBOURHOOD), -1)
    centre = neighbours[len(neighbours) // 2]
    keep = (centre == neighbours.max(axis=0)) | (centre == neighbours.min(axis=0))
    keep = np.flatnonzero(
        keep & (x > 0) & (x + 1 < widths) & (y > 0) & (y + 1 < heights)
    )
    keep = keep[space.owners[octaves[keep]].argsort(kind="stable")]
    return octaves[keep], np.column_stack([level, y, x])[keep], neighbours.T[keep]


def _refine_extrema(space: _ScaleSpace) -> tuple[np.ndarray, np.ndarray]:
    """Return octave and sub-pixel ``level, y, x`` of extrema passing contrast and edge tests."""
    octaves, coords, neighbours = _find_local_extrema(space)

    # Fit a quadratic to each neighbourhood and solve for the offset of its extremum.
    mid = len(_NEIGHBOURHOOD) // 2
    strides = np.array([9, 3, 1])
    centre = neighbours[:, [mid]]
    forward = neighbours[:, mid + strides]
    backward = neighbours[:, mid - strides]
    gradient = (forward - backward) / 2
    diag = strides + strides[:, None]
    anti_diag = strides - strides[:, None]
    corners = [
        neighbours.take(mid + step, 1, mode="clip")
        for step in (diag, -diag, anti_diag, -anti_diag)
    ]
    hessian = (corners[0] + corners[1] - corners[2] - corners[3]).astype(np.float64) / 4
    hessian[:, range(3), range(3)] = forward + backward - 2 * centre
    is_invertible = abs(np.linalg.det(hessian)) > 1e-18
    hessian[~is_invertible] = np.eye(3)
    offset = -np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]

    has_contrast = (
        abs(centre[:, 0] + (gradient * offset).sum(axis=1) / 2) >= _MIN_CONTRAST
    )
    trace = hessian[:, 1, 1] + hessian[:, 2, 2]
    determinant = np.linalg.det(hessian[:, 1:, 1:])
    is_not_edge = trace**2 * _MAX_EDGE_RATIO < determinant * (_MAX_EDGE_RATIO + 1) ** 2
    keep = (
        is_invertible
        & has_contrast
        & is_not_edge
        & (abs(offset).max(axis=1, initial=0) < 1)
    )
    return octaves[keep], (coords + offset)[keep].astype(np.float32)


def _keypoint_sigma(points: np.ndarray) -> np.ndarray:
    return _BASE_SIGMA * 2 ** (points[:, 0] / _LEVELS)


def _sample_patches(
    space: _ScaleSpace,
    octaves: np.ndarray,
    points: np.ndarray,
    angles: np.ndarray,
    side: int,
) -> Iterator[np.ndarray]:
    """Yield batches of bilinearly sampled square patches, rotated and scaled to each keypoint."""
    heights = space.heights[octaves, None]
    widths = space.widths[octaves, None]
    max_y = (heights - 1.01).astype(np.float32)
    max_x = (widths - 1.01).astype(np.float32)
    levels = np.rint(points[:, :1]).astype(np.intp)
    starts = space.starts[octaves, None] + levels * space.planes[octaves, None]
    offsets = np.arange(side, dtype=np.float32) - (side - 1) / 2
    unit_grid = (offsets + 1j * offsets[:, None]).ravel()
    transforms = (
        _PATCH_SPACING * _keypoint_sigma(points) * np.exp(1j * angles)
    ).astype(np.complex64)
    for chunk_start in range(0, len(points), _SPOTS_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SPOTS_AT_ONCE)
        grid = transforms[chunk, None] * unit_grid
        y = np.minimum((grid.imag + points[chunk, 1:2]).clip(0, np.inf), max_y[chunk])
        x = np.minimum((grid.real + points[chunk, 2:3]).clip(0, np.inf), max_x[chunk])
        top, left = np.floor(y), np.floor(x)
        y -= top
        x -= left
        indices = top.astype(np.intp)
        indices *= widths[chunk]
        indices += starts[chunk]
        indices += left.astype(np.intp)
        top_left = space.values.take(indices)
        top_right = space.values[1:].take(indices)
        indices += widths[chunk]
        bottom_left = space.values.take(indices)
        bottom_right = space.values[1:].take(indices)
        upper = top_left + (top_right - top_left) * x
        lower = bottom_left + (bottom_right - bottom_left) * x
        yield (upper + (lower - upper) * y).reshape(-1, side, side)


def _batched_orientation_histograms(
    batches: Iterator[np.ndarray], weights: np.ndarray, n_bins: int
) -> np.ndarray:
    histograms = (
        _orientation_histograms(patches, weights, n_bins) for patches in batches
    )
    return np.concatenate(
        [np.empty((0, len(weights), n_bins), np.float32), *histograms]
    )


def _orientation_histograms(
    patches: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Sum gradient magnitude by orientation over each patch's interior, per row of ``weights``."""
    dy = (patches[:, 2:, 1:-1] - patches[:, :-2, 1:-1]).ravel()
    dx = (patches[:, 1:-1, 2:] - patches[:, 1:-1, :-2]).ravel()
    magnitude = np.sqrt(dx * dx + dy * dy)
    orientation = (np.arctan2(-dy, -dx) + np.pi) * (n_bins / (2 * np.pi))
    # Interpolate each gradient between its two nearest bins. An extra bin wraps to the first.
    lower_bin = np.minimum(np.floor(orientation), n_bins - 1)
    votes = np.zeros((len(patches), weights.shape[1], n_bins + 1), np.float32)
    indices = np.arange(0, votes.size, n_bins + 1) + lower_bin.astype(np.intp)
    votes.ravel()[indices] = magnitude * (1 - orientation + lower_bin)
    votes.ravel()[1:][indices] = magnitude * (orientation - lower_bin)
    histograms = weights @ votes
    histograms[..., 0] += histograms[..., n_bins]
    return histograms[..., :n_bins]


@cache
def _cell_weights(side: int, cells: int, sigma: float) -> np.ndarray:
    """Return the weight of each grid point in each of the ``cells`` x ``cells`` histograms."""
    offsets = np.arange(side) - (side - 1) / 2
    axis_weights = np.exp(-0.5 * (offsets / sigma) ** 2)[None]
    if cells > 1:
        centres = np.arange(cells)[:, None] - (cells - 1) / 2
        axis_weights = axis_weights * np.maximum(
            0, 1 - abs(offsets * cells / side - centres)
        )
    return np.kron(axis_weights, axis_weights).astype(np.float32)


def _assign_orientations(
    space: _ScaleSpace, octaves: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a keypoint index and angle for each dominant gradient orientation of each keypoint."""
    n_bins = 36
    upright_patches = _sample_patches(space, octaves, points, np.zeros(len(points)), 13)
    weights = _cell_weights(11, 1, 1.5 / _PATCH_SPACING)
    histogram = _batched_orientation_histograms(upright_patches, weights, n_bins)[:, 0]
    prev_bins = np.arange(n_bins) - 1
    next_bins = (np.arange(n_bins) + 1) % n_bins
    for _ in range(2):
        histogram = (
            histogram[:, prev_bins] + 2 * histogram + histogram[:, next_bins]
        ) / 4
    rise = histogram - histogram[:, prev_bins]
    fall = histogram - histogram[:, next_bins]
    is_dominant = histogram >= 0.8 * histogram.max(axis=1, keepdims=True)
    peaks = np.nonzero(is_dominant & (rise > 0) & (fall >= 0))
    peak_offsets = (rise[peaks] - fall[peaks]) / (2 * (rise[peaks] + fall[peaks]))
    return peaks[0], (peaks[1] + peak_offsets) % n_bins * (2 * np.pi / n_bins)


def _compute_descriptors(
    space: _ScaleSpace, octaves: np.ndarray, points: np.ndarray, angles: np.ndarray
) -> np.ndarray:
    """Compute 4 x 4 histograms of 8 orientations, illumination-normalised and scaled to 0-255."""
    patches = _sample_patches(space, octaves, points, angles, 18)
    weights = _cell_weights(16, 4, 8.0)
    descriptors = _batched_orientation_histograms(patches, weights, 8).reshape(
        -1, DESCRIPTOR_WIDTH
    )
    for target_norm, max_value in ((1, 0.2), (512, 255)):
        norms = np.linalg.norm(descriptors, axis=1, keepdims=True)
        descriptors = np.minimum(
            descriptors * target_norm / np.maximum(norms, 1e-12), max_value
        )
    return np.rint(descriptors)
