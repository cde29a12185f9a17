"""Frame sequence export, motion estimation between adjacent frames, and key frame extraction."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    format_string,
    isnull,
    posexplode,
    when,
)

from sightloom.functions.tags import rank_tags
from sightloom.functions.vectors import is_finite
from sightloom.operators import video
from sightloom.operators.joins import lookup_join
from sightloom.operators.keypoints import (
    extract_keypoints,
    quarantine_invalid_keypoints,
)
from sightloom.operators.ordering import top_n, with_row_index
from sightloom.operators.pictures import (
    compute_image_metrics,
    filter_and_quarantine_corrupt,
)
from sightloom.session import run_concurrently, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.files import write_files
from sightloom.sources.frames import (
    FRAME_KEYS,
    KEYPOINT_KEYS,
    read_distinct_frame_images,
    read_frame_images,
)
from sightloom.sources.tables import read_table, table_path, table_paths

# The standard table stores thumbnails, where the default 5-pixel tolerance admits false matches.
_STILL_MOTION_TOLERANCE = 2.0


def export_frames(spark: SparkSession, frames_path: str, output_path: str) -> DataFrame:
    """Write each video's frames as numbered files and read them back as a timestamped sequence."""
    frames = read_table(spark, frames_path, "video_frames")
    file_path = format_string("%d/frame%d.png", *FRAME_KEYS).alias("file_path")
    images = read_distinct_frame_images(spark, frames_path)
    write_files(images.select(file_path, "content"), f"{output_path}/frames")

    metric_cols = ("height", "width", "mean_grey")
    metrics_df = compute_image_metrics(
        read_frame_images(spark, f"{output_path}/frames"), *metric_cols
    )
    joined_df = (
        frames.select(*FRAME_KEYS, "fps")
        .distinct()
        .join(metrics_df, list(FRAME_KEYS), "left")
    )
    missing_file_defect = when(isnull("height"), "no content")
    joined_df = joined_df.withColumn("defect", coalesce("defect", missing_file_defect))
    valid_df = filter_and_quarantine_corrupt(joined_df, output_path, FRAME_KEYS)
    fps = when(is_finite("fps") & (col("fps") > 0), col("fps"))
    ts_ms = floor((col("frame_no") - 1) * 1000 / fps).alias("ts_ms")
    indexed_df = with_row_index(valid_df, ["frame_no"], ["video_id"], "seq_no")
    return indexed_df.select(*FRAME_KEYS, "seq_no", ts_ms, *metric_cols)


def detect_frame_keypoints(
    spark: SparkSession, frames_path: str, output_path: str
) -> DataFrame:
    """Detect keypoints in the frame images and write the table that the other video jobs read."""
    detected_df = _extract_frame_keypoints(spark, frames_path, output_path).dropna(
        subset=["kp_no"]
    )
    keypoints = detected_df.select(*KEYPOINT_KEYS, "x", "y", "descriptor")
    return storage.write_table(keypoints, f"{output_path}/keypoints")


def extract_key_frames(
    spark: SparkSession,
    frames_path: str,
    keypoints_path: str,
    output_path: str,
    threshold: float = video.KEY_FRAME_RATIO,
) -> DataFrame:
    """Find key frames from precomputed keypoints and write their images to a directory per video."""
    frames, keypoints = _read_video_tables(spark, frames_path, keypoints_path)
    key_frames, _ = run_concurrently(
        spark,
        lambda: video.key_frames(
            video.estimate_frame_motion(frames, keypoints), threshold
        ),
        lambda: quarantine_invalid_keypoints(keypoints, output_path),
    )
    _write_key_frames(frames, key_frames, output_path)
    return key_frames


def extract_key_frames_from_pixels(
    spark: SparkSession,
    frames_path: str,
    output_path: str,
    threshold: float = video.KEY_FRAME_RATIO,
    tolerance: float = video.FRAME_MOTION_CRITERIA.tolerance,
) -> DataFrame:
    """Find and write the key frames, detecting keypoints directly in the frame images.

    Frames that cannot be decoded are quarantined so that they are not mistaken for scene cuts.
    """
    keypoints = _extract_frame_keypoints(spark, frames_path, output_path)
    criteria = replace(video.FRAME_MOTION_CRITERIA, tolerance=tolerance)
    key_frames = video.key_frames(
        video.estimate_frame_motion(keypoints, keypoints, criteria), threshold
    )
    _write_key_frames(read_frame_images(spark, frames_path), key_frames, output_path)
    return key_frames


def annotate_key_frames(
    spark: SparkSession, frames_path: str, keypoints_path: str, output_path: str
) -> DataFrame:
    """Write the tags of every key frame, ranked by descending confidence."""
    annotations = _build_annotations(spark, frames_path, keypoints_path)
    return storage.write_table(annotations, f"{output_path}/annotations")


def frame_file_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decodable frame's sequence number and timestamp after a file round trip."""
    return export_frames(
        spark, table_path(data_dir, "video_frames"), new_scratch_dir(spark, "frames")
    )


def adjacent_frame_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keypoints whose nearest neighbour in the previous frame passes the ratio test."""
    matches = video.match_adjacent_frames(
        *_read_video_tables(spark, *_video_table_paths(data_dir))
    ).matches
    return matches.select(
        *KEYPOINT_KEYS, "prev_frame_no", "prev_kp_no", "sq_dist", "second_sq_dist"
    )


def adjacent_frame_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affine transform between adjacent frames, with match and inlier counts."""
    motion = video.estimate_frame_motion(
        *_read_video_tables(spark, *_video_table_paths(data_dir))
    )
    return motion.select(
        *FRAME_KEYS, "matches", "inliers", F.slice("map", 1, 6).alias("affine")
    )


def key_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's key frames: those with few keypoint matches to the previous frame."""
    key_frames = extract_key_frames(
        spark, *_video_table_paths(data_dir), new_scratch_dir(spark, "key-frames")
    )
    return key_frames.drop("ratio")


def key_frames_from_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's key frames and their match ratios, using only the frame images."""
    frames_path = table_path(data_dir, "video_frames")
    output_path = new_scratch_dir(spark, "key-frames")
    return extract_key_frames_from_pixels(
        spark, frames_path, output_path, tolerance=_STILL_MOTION_TOLERANCE
    )


def frame_keypoint_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keypoints of every frame image, using the keypoint table's schema."""
    frames_path = table_path(data_dir, "video_frames")
    return detect_frame_keypoints(
        spark, frames_path, new_scratch_dir(spark, "frame-keypoints")
    )


def key_frame_annotation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked tags of every key frame."""
    return annotate_key_frames(
        spark, *_video_table_paths(data_dir), new_scratch_dir(spark, "annotations")
    )


def video_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent key frame tags for each video."""
    aggregations = {
        "n_frames": count("*"),
        "best_score": F.max("score"),
        "first_frame_no": F.min("frame_no"),
    }
    grouped_tags = _build_annotations(spark, *_video_table_paths(data_dir)).groupBy(
        "video_id", "tag"
    )
    tag_stats = grouped_tags.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    top_tags = top_n(
        tag_stats, 5, [desc("n_frames"), desc("best_score"), "tag"], ["video_id"]
    )
    return top_tags.select("video_id", "rank_no", "tag", *aggregations)


def _video_table_paths(data_dir: str) -> list[str]:
    return table_paths(data_dir, "video_frames", "frame_keypoints")


def _read_video_tables(
    spark: SparkSession, frames_path: str, keypoints_path: str
) -> tuple[DataFrame, DataFrame]:
    frames = read_table(spark, frames_path, "video_frames")
    return frames, read_table(spark, keypoints_path, "frame_keypoints")


def _extract_frame_keypoints(
    spark: SparkSession, frames_path: str, output_path: str
) -> DataFrame:
    images = read_distinct_frame_images(spark, frames_path)
    return filter_and_quarantine_corrupt(
        extract_keypoints(images), output_path, FRAME_KEYS
    )


def _write_key_frames(
    frames: DataFrame, key_frames: DataFrame, output_path: str
) -> None:
    file_path = format_string("%d/%d_%s.png", "video_id", "pair_no", "ratio").alias(
        "file_path"
    )
    images = lookup_join(
        frames.select(*FRAME_KEYS, "content"), key_frames, FRAME_KEYS
    ).select(file_path, "content")
    write_files(images.distinct(), f"{output_path}/key_frames")


def _build_annotations(
    spark: SparkSession, frames_path: str, keypoints_path: str
) -> DataFrame:
    frames, keypoints = _read_video_tables(spark, frames_path, keypoints_path)
    key_frames = video.key_frames(video.estimate_frame_motion(frames, keypoints))
    concepts_df = lookup_join(
        frames.select(*FRAME_KEYS, "concepts"),
        key_frames.select(*FRAME_KEYS),
        FRAME_KEYS,
        "semi",
    )
    exploded_tags = posexplode(rank_tags("concepts")).alias("place", "entry")
    ranked_df = concepts_df.dropDuplicates([*FRAME_KEYS]).select(
        *FRAME_KEYS, exploded_tags
    )
    return ranked_df.select(*FRAME_KEYS, "entry.*", (col("place") + 1).alias("rank_no"))
