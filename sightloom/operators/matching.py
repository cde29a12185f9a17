"""Nearest-neighbour descriptor matching with Lowe's ratio test."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    sort_array,
    struct,
)

from sightloom.operators.arrow import extend, list_offsets, map_batches, to_matrix
from sightloom.operators.centres import CentreIndex, squared_distances
from sightloom.operators.grouping import collect_group_members
from sightloom.operators.joins import collect_small_table, lookup_join, salted_join
from sightloom.operators.ordering import top_n
from sightloom.session import pin, get_task_count
from sightloom.sources.frames import FRAME_KEYS, KEYPOINT_KEYS

_FRAME_PAIR_KEYS = (*FRAME_KEYS, "prev_frame_no")
_PREV_FRAME_KEYS = ("video_id", "prev_frame_no")

# A match passes if its distance is below 0.8 times the second-nearest distance (64/100 squared).
_LOWE_RATIO_SQUARED = (64, 100)
# Sentinel squared distance used when there is no second-nearest neighbour.
_NO_SECOND_NEIGHBOUR_DISTANCE = 1 << 50
_NUM_CANDIDATES = 4


class Template(NamedTuple):
    """An object to detect, with the positions and descriptors of its keypoints."""

    template_id: int
    width: int
    height: int
    positions: np.ndarray
    descriptors: np.ndarray


def collect_templates(templates_df: DataFrame) -> list[Template]:
    """Collect templates in id order. Skip those with under two keypoints, which can never match."""
    rows = (
        collect_small_table(templates_df, "the set of templates")
        .sort_by("template_id")
        .to_pylist()
    )
    return [
        Template(
            row["template_id"],
            row["width"],
            row["height"],
            np.array(
                [(point["x"], point["y"]) for point in row["keypoints"]], np.float32
            ),
            np.array([point["descriptor"] for point in row["keypoints"]], np.float64),
        )
        for row in rows
        if len(row["keypoints"]) > 1
    ]


def match_templates(
    keypoints_df: DataFrame, templates: Sequence[Template], approximate: bool = False
) -> DataFrame:
    """Match valid keypoints against each template.

    Templates are shipped to the executors, so only the few matches are shuffled for deduplication.
    With ``approximate``, distances are computed only for candidates selected along each template's
    principal axes.
    """
    passthrough_cols = [*KEYPOINT_KEYS, "x", "y"]
    indexes = [CentreIndex(template.descriptors) for template in templates]

    def match_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for start in range(0, len(batch), 2048):
            chunk = batch.slice(start, 2048)
            vectors = to_matrix(chunk["descriptor"])
            for template, index in zip(templates, indexes):
                nearest, best_dist, second_dist = _search_template(
                    index, vectors, approximate
                )
                matched = np.flatnonzero(_passes_ratio_test(best_dist, second_dist))
                template_ids = np.full(len(matched), template.template_id)
                match_arrays = [
                    nearest[matched],
                    *template.positions[nearest[matched]].T,
                    best_dist[matched],
                ]
                yield [
                    *chunk.select(passthrough_cols).take(matched).columns,
                    template_ids,
                    *match_arrays,
                ]

    added_schema = "template_id bigint, template_kp int, template_x float, template_y float, sq_dist bigint"
    input_df = keypoints_df.select(*passthrough_cols, "descriptor")
    return map_batches(
        input_df, match_batch, extend(keypoints_df, passthrough_cols, added_schema)
    ).distinct()


def match_frames(
    pairs_df: DataFrame, keypoints_df: DataFrame, skewed_frames_df: DataFrame | None
) -> DataFrame:
    """Match the valid keypoints of each ``frame_no`` in ``pairs_df`` against its ``prev_frame_no``.

    Each frame's keypoints are collected into one array, so a pair takes one matrix multiplication.
    Frames in ``skewed_frames_df`` are split into chunks. Every chunk of the current frame is
    matched against every chunk of the previous frame, and the top two candidates from each chunk
    pair are merged, so the result is still exact.
    """
    chunks_df = collect_group_members(
        keypoints_df, FRAME_KEYS, ["kp_no", "x", "y", "descriptor"], skewed_frames_df
    )
    pairs_df = pairs_df.select(*_FRAME_PAIR_KEYS)
    curr_df, prev_df = _alias_pair_sides(chunks_df.filter("n_pieces = 1"))
    matches_df = _match_tiles(
        pairs_df.join(prev_df, [*_PREV_FRAME_KEYS]).join(curr_df, [*FRAME_KEYS])
    )
    if skewed_frames_df is not None:
        matches_df = matches_df.unionByName(
            _merge_chunk_matches(
                _match_tiles(_join_chunk_pairs(pairs_df, chunks_df, skewed_frames_df))
            )
        )
    best_dist = col("sq_dist")
    second_dist = col("second_sq_dist")
    return matches_df.filter(
        _passes_ratio_test(best_dist, second_dist)
        & (second_dist < _NO_SECOND_NEIGHBOUR_DISTANCE)
    )


def _alias_pair_sides(chunks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the chunks aliased as the current-frame and previous-frame sides of a self-join."""
    # Spark's size estimate counts an array as one element, so hint a merge join to avoid a broadcast.
    curr_df = chunks_df.drop("n_pieces").hint("merge")
    rename_map = {name: f"prev_{name}" for name in ("frame_no", "piece", "members")}
    return curr_df, curr_df.withColumnsRenamed(rename_map)


def _join_chunk_pairs(
    pairs_df: DataFrame, chunks_df: DataFrame, skewed_frames_df: DataFrame
) -> DataFrame:
    """Cross join current and previous chunks within each pair that includes a skewed frame."""
    join_keys = ["video_id", "either"]
    exploded_df = pairs_df.withColumn(
        "either", explode(array("frame_no", "prev_frame_no"))
    )
    skewed_pairs_df = lookup_join(
        exploded_df,
        skewed_frames_df.select(*FRAME_KEYS).toDF(*join_keys),
        join_keys,
        "semi",
    )
    skewed_pairs_df = pin(skewed_pairs_df.select(*_FRAME_PAIR_KEYS).distinct())
    curr_df, prev_df = _alias_pair_sides(chunks_df)
    curr_df = pin(lookup_join(curr_df, skewed_pairs_df, FRAME_KEYS))
    prev_df = pin(lookup_join(prev_df, skewed_pairs_df, _PREV_FRAME_KEYS))

    # Pair up the chunk ids first, so a frame pair's arrays are never shuffled under one hot key.
    chunk_keys = [*_FRAME_PAIR_KEYS, "piece"]
    prev_chunk_keys = [*_FRAME_PAIR_KEYS, "prev_piece"]
    chunk_ids_df = lookup_join(
        curr_df.select(*chunk_keys), prev_df.select(*prev_chunk_keys), _FRAME_PAIR_KEYS
    )
    chunk_ids_df = pin(chunk_ids_df.repartition(get_task_count(pairs_df.sparkSession)))
    with_curr_df = salted_join(chunk_ids_df, curr_df.hint("merge"), chunk_keys)
    with_prev_df = salted_join(chunk_ids_df, prev_df.hint("merge"), prev_chunk_keys)
    return with_curr_df.join(with_prev_df.hint("merge"), chunk_ids_df.columns)


def _match_tiles(tiles_df: DataFrame) -> DataFrame:
    """For each of ``members``, find the nearest of ``prev_members`` and the second-best distance."""
    added_schema = (
        "kp_no bigint, x float, y float,"
        " sq_dist bigint, prev_kp_no bigint, prev_x float, prev_y float, second_sq_dist bigint"
    )
    input_df = tiles_df.select(*_FRAME_PAIR_KEYS, "members", "prev_members")
    return map_batches(
        input_df, _search_tiles, extend(tiles_df, _FRAME_PAIR_KEYS, added_schema)
    )


def _merge_chunk_matches(matches_df: DataFrame) -> DataFrame:
    """Merge per-chunk matches into each keypoint's best match and second-nearest distance.

    The two nearest neighbours always lie within the two chunks with the closest matches.
    """
    keypoint_cols = [*_FRAME_PAIR_KEYS, "kp_no", "x", "y"]
    match_cols = ["sq_dist", "prev_kp_no", "prev_x", "prev_y"]
    distances = sort_array(flatten(collect_list(array("sq_dist", "second_sq_dist"))))
    return (
        top_n(matches_df, 2, match_cols, keypoint_cols)
        .groupBy(*keypoint_cols)
        .agg(
            F.min(struct(*match_cols)).alias("best"),
            distances[1].alias("second_sq_dist"),
        )
        .select(*keypoint_cols, "best.*", "second_sq_dist")
    )


def _passes_ratio_test(best_dist, second_dist):
    return best_dist * _LOWE_RATIO_SQUARED[1] < second_dist * _LOWE_RATIO_SQUARED[0]


def _find_two_nearest(
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's argmin, smallest distance and second-smallest distance."""
    best_idx = (np.arange(len(distances)), distances.argmin(axis=1))
    best_dist = distances[best_idx]
    distances[best_idx] = _NO_SECOND_NEIGHBOUR_DISTANCE
    return (
        best_idx[1],
        best_dist.astype(np.int64),
        distances.min(axis=1).astype(np.int64),
    )


def _search_template(
    index: CentreIndex, vectors: np.ndarray, approximate: bool
) -> tuple:
    if not approximate:
        return _find_two_nearest(squared_distances(vectors, index.centres))
    candidates = index.shortlist(vectors, _NUM_CANDIDATES)
    distances = np.column_stack(
        [index.distances(vectors, candidate_ids) for candidate_ids in candidates.T]
    )
    best_idx, best_dist, second_dist = _find_two_nearest(distances)
    return candidates[np.arange(len(best_idx)), best_idx], best_dist, second_dist


def _search_tiles(batch: pa.RecordBatch) -> Iterator[Sequence]:
    keypoints = batch["members"].flatten()
    prev_keypoints = batch["prev_members"].flatten()
    offsets = list_offsets(batch["members"])
    prev_offsets = list_offsets(batch["prev_members"])
    vectors = to_matrix(keypoints.field("descriptor"), np.int16)
    prev_vectors = to_matrix(prev_keypoints.field("descriptor"), np.int16)
    results = []
    for tile in range(len(batch)):
        queries = vectors[offsets[tile] : offsets[tile + 1]].astype(np.float64)
        candidates = prev_vectors[prev_offsets[tile] : prev_offsets[tile + 1]].astype(
            np.float64
        )
        nearest, best_dist, second_dist = _find_two_nearest(
            squared_distances(queries, candidates)
        )
        results.append((prev_offsets[tile] + nearest, best_dist, second_dist))
    nearest, best_dist, second_dist = map(np.concatenate, zip(*results))
    tile_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    yield [
        *batch.drop_columns(["members", "prev_members"]).take(tile_indices).columns,
        *(keypoints.field(name) for name in ("kp_no", "x", "y")),
        best_dist,
        *(prev_keypoints.field(name).take(nearest) for name in ("kp_no", "x", "y")),
        second_dist,
    ]
