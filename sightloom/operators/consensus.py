"""Robust estimation of an affine transform or homography for each group of keypoint matches.

Uses RANSAC (Fischler and Bolles, CACM 1981), then refits the best hypothesis to its inliers by
least squares. A transform is a 3 x 3 matrix defined up to scale, stored in row-major order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from sightloom.operators.arrow import add_columns, list_offsets
from sightloom.operators.grouping import find_skewed_groups, collect_group_members
from sightloom.operators.joins import lookup_join
from sightloom.operators.ordering import with_row_index
from sightloom.session import pin, get_task_count

_COORDINATE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")
# Most groups need only a few trials, so only unsolved groups continue past each of these counts.
_TRIAL_STAGES = (24, 200)
_N_STAGES = len(_TRIAL_STAGES) + 1
# Each refit uses the matches within this multiple of the tolerance under the previous transform.
_REFINEMENT_MULTIPLIERS = (4, 2, 1, 1)
_MIN_SCALE = 1e-6
# Groups are batched together up to about this many inlier tests (one match against one transform).
_INLIER_TEST_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class RansacConfig:
    """RANSAC settings, including the inlier tolerance and the criteria for accepting a fit."""

    perspective: bool
    tolerance: float
    min_inliers: int
    min_percent: int
    max_condition: float | None = None
    trials: int = 1500

    @property
    def unknowns(self) -> int:
        """The degrees of freedom of the transform."""
        return 8 if self.perspective else 6

    def accepts(self, n_inliers, n_matches):
        """Return whether the inlier count and ratio are high enough. Takes numbers or columns."""
        return (n_inliers >= self.min_inliers) & (
            n_inliers * 100 >= n_matches * self.min_percent
        )


def fit_transforms(
    matches: DataFrame, keys: Sequence[str], rule: RansacConfig, check_skew: bool = True
) -> DataFrame:
    """Fit a transform per group and return it as ``map``, with ``matches`` and ``inliers`` counts.

    ``map`` is null if no transform is accepted. Each match has a ``kp_no`` that is unique within
    its group and the coordinates ``from_x, from_y, to_x, to_y``. If no group can exceed the block
    size, set ``check_skew`` to false to skip the job that counts group sizes.
    """

    def fit_batch(batch: pa.RecordBatch) -> Sequence:
        coords = _ends(batch)
        offsets = list_offsets(batch["members"])
        sizes = np.diff(offsets)
        inliers = np.zeros(len(batch), np.int64)
        transforms = np.zeros((len(batch), 3, 3))
        for size in np.unique(sizes[sizes >= rule.min_inliers]):
            group_idx = np.flatnonzero(sizes == size)
            inliers[group_idx], transforms[group_idx] = _run_ransac(
                coords[offsets[group_idx, None] + np.arange(size)], rule
            )
        return sizes, inliers, transforms.reshape(-1, 9)

    skewed_groups = None
    if check_skew:
        matches = pin(matches)
        skewed_groups = find_skewed_groups(matches, keys)
    blocks = collect_group_members(
        matches, keys, ["kp_no", *_COORDINATE_COLUMNS], skewed_groups
    )
    blocks = blocks.repartition(get_task_count(matches.sparkSession), *keys, "piece")
    small_groups = blocks.filter("n_pieces = 1").select(*keys, "members")
    fit_schema = "matches bigint, inliers bigint, map array<double>"
    fits = add_columns(small_groups, fit_batch, fit_schema, drop=["members"])
    if skewed_groups is not None:
        fits = fits.unionByName(
            _fit_large_groups(blocks.filter("n_pieces > 1"), keys, rule)
        )
    is_accepted = rule.accepts(col("inliers"), col("matches"))
    return fits.select(
        *keys,
        col("matches").cast("int"),
        when(is_accepted, col("inliers")).otherwise(0).cast("int").alias("inliers"),
        when(is_accepted, col("map")).alias("map"),
    )


def _fit_large_groups(
    blocks: DataFrame, keys: Sequence[str], rule: RansacConfig
) -> DataFrame:
    """Run the distributed equivalent of ``_run_ransac`` on groups too large for one task.

    Trials are sampled by position in the whole group. Every other step needs only sums over the
    matches, of either inlier counts or normal equations, so each block contributes a partial sum.
    All trial stages are refined together, and the first accepted stage is returned.
    """
    keys = list(keys)

    def aggregate_blocks(
        groups: DataFrame, partial_fn: Callable, finalise_fn: Callable
    ) -> DataFrame:
        """Sum ``partial_fn`` over each group's blocks, then update its fit with ``finalise_fn``."""

        def compute_partials(batch: pa.RecordBatch) -> Sequence:
            pairs = zip(_GroupState.of(batch), _split_by_group(batch))
            return [
                [
                    partial_fn(group, coords).ravel().astype(float)
                    for group, coords in pairs
                ]
            ]

        def finalise_groups(batch: pa.RecordBatch) -> Sequence:
            pairs = zip(
                _GroupState.of(batch), batch["sums"].to_numpy(zero_copy_only=False)
            )
            inliers, transforms = zip(
                *(finalise_fn(group, sums.copy()) for group, sums in pairs)
            )
            return inliers, [matrices.ravel() for matrices in transforms]

        blocks_with_state = lookup_join(blocks.select(*keys, "members"), groups, keys)
        sums = (
            add_columns(
                blocks_with_state,
                compute_partials,
                "parts array<double>",
                drop=["members", "maps"],
            )
            .select(*keys, posexplode("parts").alias("place", "part"))
            .groupBy(*keys, "place")
            .agg(F.sum("part").alias("total"))
            .groupBy(*keys)
            .agg(
                sort_array(collect_list(struct("place", "total")))["total"].alias(
                    "sums"
                )
            )
        )
        fit_schema = "inliers bigint, maps array<double>"
        drop_cols = ["sums", "inliers", "maps"]
        return pin(
            add_columns(groups.join(sums, keys), finalise_groups, fit_schema, drop_cols)
        )

    def count_block_inliers(group: _GroupState, coords: np.ndarray) -> np.ndarray:
        return _count_inliers(group.maps[None], coords, rule)

    def select_best_per_stage(
        group: _GroupState, sums: np.ndarray
    ) -> tuple[int, np.ndarray]:
        inlier_counts = _reject_degenerate(sums, group.maps, rule)
        stages = np.split(np.arange(len(inlier_counts)), _TRIAL_STAGES)
        best = [stage[inlier_counts[stage].argmax()] for stage in stages if len(stage)]
        return 0, group.maps[np.pad(best, (0, _N_STAGES - len(best)), "edge")]

    def build_equations(
        multiplier: int, group: _GroupState, coords: np.ndarray
    ) -> np.ndarray:
        inlier_mask = (
            _squared_residuals(group.maps[None, :_N_STAGES], coords)
            <= (multiplier * rule.tolerance) ** 2
        )
        normalised = ((coords - group.centre) / group.scale).repeat(_N_STAGES, axis=0)
        return _normal_equations(normalised, rule, inlier_mask)

    def refit(group: _GroupState, sums: np.ndarray) -> tuple[int, np.ndarray]:
        equations = sums.reshape(_N_STAGES, rule.unknowns, -1)
        return 0, np.vstack(
            [
                _solve_normal_equations(
                    equations, group.matches, group.centre, group.scale
                ),
                group.maps,
            ]
        )

    def select_final_transform(
        group: _GroupState, sums: np.ndarray
    ) -> tuple[int, np.ndarray]:
        inlier_counts = _reject_degenerate(sums, group.maps, rule).reshape(
            -1, _N_STAGES
        )
        stage = rule.accepts(inlier_counts.max(axis=0), group.matches).argmax()
        fit_idx = inlier_counts[:, stage].argmax()
        return (
            int(inlier_counts[fit_idx, stage]),
            group.maps[fit_idx * _N_STAGES + stage],
        )

    groups = aggregate_blocks(
        _fit_trial_transforms(blocks, keys, rule),
        count_block_inliers,
        select_best_per_stage,
    )
    for multiplier in _REFINEMENT_MULTIPLIERS:
        groups = aggregate_blocks(groups, partial(build_equations, multiplier), refit)
    groups = aggregate_blocks(groups, count_block_inliers, select_final_transform)
    return groups.select(*keys, "matches", "inliers", col("maps").alias("map"))


class _GroupState(NamedTuple):
    """A large group's match count, coordinate centre and scale, and transforms (newest first)."""

    matches: int
    centre: np.ndarray
    scale: float
    maps: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Iterator[_GroupState]:
        columns = (batch[name].to_numpy(zero_copy_only=False) for name in cls._fields)
        for n_matches, centre, scale, transforms in zip(*columns):
            yield cls(
                n_matches, centre.reshape(1, 1, 4), scale, transforms.reshape(-1, 3, 3)
            )


def _fit_trial_transforms(
    blocks: DataFrame, keys: list[str], rule: RansacConfig
) -> DataFrame:
    """Return the ``_GroupState`` columns for each group, with one transform per trial.

    Only the sampled matches are collected into each group's row.
    """

    def sample_positions(batch: pa.RecordBatch) -> Sequence:
        return [
            [
                np.unique(_sample_trial_indices(count, rule))
                for count in batch["matches"].to_pylist()
            ]
        ]

    def fit_batch(batch: pa.RecordBatch) -> Sequence:
        def fit_group(count: int, coords: np.ndarray) -> np.ndarray:
            samples = _sample_trial_indices(count, rule)
            return fit_least_squares_transform(
                coords[:, np.unique(samples).searchsorted(samples)], rule
            ).ravel()

        return [
            list(map(fit_group, batch["matches"].to_pylist(), _split_by_group(batch)))
        ]

    matches = with_row_index(blocks.select(*keys, inline("members")), ["kp_no"], keys)
    pooled_stddev = sqrt(
        sum(map(var_pop, _COORDINATE_COLUMNS)) / len(_COORDINATE_COLUMNS)
    )
    groups = matches.groupBy(*keys).agg(
        F.count("*").alias("matches"),
        array(*map(avg, _COORDINATE_COLUMNS)).alias("centre"),
        greatest(pooled_stddev, lit(_MIN_SCALE)).alias("scale"),
    )
    positions = add_columns(
        groups.select(*keys, "matches"), sample_positions, "positions array<bigint>"
    )
    positions = positions.select(*keys, explode("positions").alias("position"))
    members = sort_array(collect_list(struct("position", *_COORDINATE_COLUMNS))).alias(
        "members"
    )
    sampled = (
        matches.join(positions, [*keys, "position"], "semi").groupBy(*keys).agg(members)
    )
    return pin(
        add_columns(
            groups.join(sampled, keys), fit_batch, "maps array<double>", ["members"]
        )
    )


def _ends(batch: pa.RecordBatch) -> np.ndarray:
    members = batch["members"].flatten()
    return np.column_stack(
        [members.field(name).to_numpy() for name in _COORDINATE_COLUMNS]
    ).astype(np.float64)


def _split_by_group(batch: pa.RecordBatch) -> list[np.ndarray]:
    return np.split(_ends(batch)[None], list_offsets(batch["members"])[1:-1], axis=1)


def _run_ransac(
    coords: np.ndarray, rule: RansacConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's inlier count and best transform. ``coords`` is groups x matches x 4."""
    n_groups, n_matches, _ = coords.shape
    inliers = np.zeros(n_groups, np.int64)
    transforms = np.zeros((n_groups, 3, 3))
    for samples in filter(
        len, np.split(_sample_trial_indices(n_matches, rule), _TRIAL_STAGES)
    ):
        unsolved = np.flatnonzero(~rule.accepts(inliers, n_matches))
        batch_size = max(1, _INLIER_TEST_BATCH_SIZE // (len(samples) * n_matches))
        for start in range(0, len(unsolved), batch_size):
            group_idx = unsolved[start : start + batch_size]
            hypotheses = fit_least_squares_transform(
                coords[group_idx][:, samples], rule
            )
            inliers[group_idx], transforms[group_idx] = _refine_best(
                hypotheses, coords[group_idx], rule
            )
    return inliers, transforms


@lru_cache(maxsize=512)
def _sample_trial_indices(count: int, rule: RansacConfig) -> np.ndarray:
    """Return the match indices for each trial, using all subsets if they fit the trial budget."""
    sample_size = min(count, 4 if rule.perspective else 3)
    rng = np.random.default_rng(count)
    if math.comb(count, sample_size) <= rule.trials:
        return rng.permutation(list(combinations(range(count), sample_size)))
    draws = np.sort(
        rng.integers(count - sample_size + 1, size=(rule.trials, sample_size)), axis=1
    )
    return draws + np.arange(sample_size)


def fit_least_squares_transform(
    coords: np.ndarray, rule: RansacConfig, mask: np.ndarray | None = None
) -> np.ndarray:
    """Fit a least-squares transform to each set of matches, optionally restricted to ``mask``."""
    *batch_shape, count, _ = coords.shape
    coords = coords.reshape(-1, count, 4)
    centre = coords.mean(axis=1, keepdims=True)
    centred = coords - centre
    scale = np.maximum(
        np.sqrt((centred**2).mean(axis=(1, 2), keepdims=True)), _MIN_SCALE
    )
    equations = _normal_equations(centred / scale, rule, mask)
    return _solve_normal_equations(equations, count, centre, scale).reshape(
        *batch_shape, 3, 3
    )


def _normal_equations(
    coords: np.ndarray, rule: RansacConfig, mask: np.ndarray | None
) -> np.ndarray:
    """Build the normal equations for each set of normalised matches, as an augmented matrix."""
    source, target = np.split(coords, 2, axis=2)
    system = np.zeros((*source.shape, rule.unknowns + 1))
    system[:, :, 0, 0:2] = system[:, :, 1, 3:5] = source
    system[:, :, 0, 2] = system[:, :, 1, 5] = 1
    system[..., -1] = target
    if rule.perspective:
        system[..., 6:8] = -target[..., None] * source[:, :, None]
    if mask is not None:
        system *= mask.reshape(len(coords), -1, 1, 1)
    system = system.reshape(len(coords), -1, rule.unknowns + 1)
    return (system.mT @ system)[:, :-1]


def _solve_normal_equations(
    equations: np.ndarray, count: int, centre: np.ndarray, scale: np.ndarray | float
) -> np.ndarray:
    """Solve for pixel-space transforms. A small ridge term handles duplicate or collinear points."""
    n_unknowns = equations.shape[1]
    normal_matrix = equations[..., :-1] + 1e-10 * count * np.eye(n_unknowns)
    transforms = np.tile(np.eye(3), (len(equations), 1, 1))
    transforms.reshape(-1, 9)[:, :n_unknowns] = np.linalg.solve(
        normal_matrix, equations[..., -1:]
    )[..., 0]
    # Denormalise to pixel coordinates: first on the source side, then on the target side.
    transforms[:, :, :2] /= scale
    transforms[:, :, 2] -= (transforms[:, :, :2] * centre[..., :2]).sum(axis=2)
    transforms[:, :2] = (
        transforms[:, :2] * scale + centre[..., 2:].mT * transforms[:, 2:]
    )
    return transforms


def _squared_residuals(transforms: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Return the squared reprojection error of each match under each of its group's transforms."""
    source, target = np.split(coords.mT[:, None], 2, axis=2)
    projected = transforms[..., :2] @ source + transforms[..., 2:]
    with np.errstate(all="ignore"):
        return ((projected[:, :, :2] / projected[:, :, 2:] - target) ** 2).sum(axis=2)


def _count_inliers(
    transforms: np.ndarray, coords: np.ndarray, rule: RansacConfig
) -> np.ndarray:
    """Count the inliers of each of a group's transforms."""
    return (_squared_residuals(transforms, coords) <= rule.tolerance**2).sum(axis=2)


def _reject_degenerate(
    inlier_counts: np.ndarray, transforms: np.ndarray, rule: RansacConfig
) -> np.ndarray:
    """Zero the inlier counts of ill-conditioned candidate transforms, in place."""
    is_candidate = inlier_counts >= rule.min_inliers
    if rule.max_condition and is_candidate.any():
        inlier_counts[is_candidate] *= (
            np.linalg.cond(transforms[is_candidate]) < rule.max_condition
        )
    return inlier_counts


def _select_best_transform(
    transforms: np.ndarray, coords: np.ndarray, rule: RansacConfig
) -> tuple[np.ndarray, np.ndarray]:
    inlier_counts = _reject_degenerate(
        _count_inliers(transforms, coords, rule), transforms, rule
    )
    return (
        inlier_counts.max(axis=1),
        transforms[np.arange(len(transforms)), inlier_counts.argmax(axis=1)],
    )


def _refine_best(
    hypotheses: np.ndarray, coords: np.ndarray, rule: RansacConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively refit each group's best hypothesis to its inliers with a decreasing threshold.

    Returns the inlier count and transform of the fit with the most inliers. Ties go to the last fit.
    """
    fits = [_select_best_transform(hypotheses, coords, rule)[1]]
    for multiplier in _REFINEMENT_MULTIPLIERS:
        inlier_mask = (
            _squared_residuals(fits[-1][:, None], coords)
            <= (multiplier * rule.tolerance) ** 2
        )
        fits.append(fit_least_squares_transform(coords, rule, inlier_mask))
    return _select_best_transform(np.stack(fits[::-1], axis=1), coords, rule)
