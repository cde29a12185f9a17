"""Visual word codebooks for video frame keypoints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from sightloom.functions.numeric_lines import format_vector_line
from sightloom.operators.arrow import create_small_df
from sightloom.operators.centres import assign_nearest, bag_of_words
from sightloom.operators.keypoints import is_valid_keypoint
from sightloom.operators.kmeans import fit_kmeans, refine_centres
from sightloom.session import pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.frames import FRAME_KEYS, KEYPOINT_KEYS
from sightloom.sources.tables import load, read_table, table_path
from sightloom.sources.weights import (
    Tensor,
    load_weights,
    save_weights,
    weights_to_dataframe,
)


def load_codebook(spark: SparkSession, path: str) -> np.ndarray:
    """Load the cluster centres of a saved codebook."""
    return load_weights(spark, path, "codebook")["codebook"].values


def load_or_fit_codebook(
    descriptors: DataFrame, words: int, model_path: str
) -> np.ndarray:
    """Load the codebook under ``model_path``, fitting it first if no earlier run completed one."""
    spark = descriptors.sparkSession

    def fit_and_save(path: str) -> None:
        model = {"codebook": Tensor(fit_kmeans(descriptors, "descriptor", words))}
        lines = weights_to_dataframe(spark, model).select(format_vector_line("weights"))
        storage.write_lines(lines, f"{model_path}/centre_lines")
        save_weights(spark, path, model)

    return load_codebook(
        spark, storage.write_if_absent(spark, f"{model_path}/codebook", fit_and_save)
    )


def train_codebook(
    spark: SparkSession, keypoints_path: str, model_path: str, words: int = 400
) -> DataFrame:
    """Train a codebook on all valid keypoints and return each cluster's size and cost."""
    keypoints = pin(_read_descriptors(spark, keypoints_path).distinct())
    if keypoints.isEmpty():
        return create_small_df(
            spark, [], "cluster int, center array<double>, n bigint, cost double"
        )
    centres = load_or_fit_codebook(keypoints, words, model_path)
    cluster_stats = (
        assign_nearest(keypoints.select("descriptor"), "descriptor", centres)
        .groupBy("cluster")
        .agg(count("*").alias("n"), F.sum("sq_dist").alias("cost"))
    )
    centres_df = create_small_df(
        spark, enumerate(centres), "cluster int, center array<double>"
    )
    return centres_df.join(cluster_stats, "cluster", "left").fillna(0)


def codebook_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a codebook of 400 visual words on the video descriptors."""
    keypoints_path = table_path(data_dir, "frame_keypoints")
    return train_codebook(spark, keypoints_path, new_scratch_dir(spark, "codebook"))


def codebook_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the pretrained codebook with 20 k-means iterations on the video descriptors."""
    keypoints = pin(
        _read_descriptors(spark, table_path(data_dir, "frame_keypoints")).distinct()
    )
    centres, cluster_sizes = refine_centres(
        keypoints, "descriptor", _load_pretrained_codebook(spark, data_dir)
    )
    rows = zip(range(len(centres)), centres, cluster_sizes)
    return create_small_df(spark, rows, "cluster int, center array<double>, n bigint")


def nearest_visual_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid keypoint to its nearest centre in the pretrained codebook."""
    return _assign_visual_words(
        spark, data_dir, _load_pretrained_codebook(spark, data_dir)
    )


def nearest_visual_word_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid keypoint to a centre by approximate search, which may miss the nearest."""
    return _assign_visual_words(
        spark, data_dir, _load_pretrained_codebook(spark, data_dir), approximate=True
    )


def frame_word_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised visual word histogram of each video frame."""
    centres = _load_pretrained_codebook(spark, data_dir)
    frames = load(spark, data_dir, "video_frames").select(*FRAME_KEYS).distinct()
    return bag_of_words(
        frames, _assign_visual_words(spark, data_dir, centres), FRAME_KEYS, len(centres)
    )


def codebook_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's distinct word count and sum of squared keypoint-to-centre distances."""
    return (
        nearest_visual_word(spark, data_dir)
        .groupBy("video_id")
        .agg(
            count("*").alias("n"),
            count_distinct("cluster").alias("words_used"),
            F.sum("sq_dist").alias("cost"),
        )
    )


def _load_pretrained_codebook(spark: SparkSession, data_dir: str) -> np.ndarray:
    return load_codebook(spark, table_path(data_dir, "model_weights"))


def _read_descriptors(spark: SparkSession, keypoints_path: str) -> DataFrame:
    keypoints = read_table(spark, keypoints_path, "frame_keypoints")
    return keypoints.filter(is_valid_keypoint()).select(*KEYPOINT_KEYS, "descriptor")


def _assign_visual_words(
    spark: SparkSession, data_dir: str, centres: np.ndarray, approximate: bool = False
) -> DataFrame:
    """Assign keypoints to centres, deduplicating afterwards to avoid shuffling descriptors."""
    keypoints = _read_descriptors(spark, table_path(data_dir, "frame_keypoints"))
    return assign_nearest(keypoints, "descriptor", centres, approximate).dropDuplicates(
        [*KEYPOINT_KEYS]
    )
