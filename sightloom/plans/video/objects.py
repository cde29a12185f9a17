"""Template-based object detection in videos, and classifier training on the detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count, lit, substring_index, transform

from sightloom.functions.numeric_lines import LineLayout, format_labelled_line
from sightloom.operators.classifiers import fit_tree
from sightloom.operators.joins import lookup_join
from sightloom.operators.keypoints import (
    DESCRIPTOR_WIDTH,
    extract_keypoints,
    is_valid_keypoint,
    extract_keypoint_arrays,
    quarantine_invalid_keypoints,
)
from sightloom.operators.matching import collect_templates, match_templates
from sightloom.operators.metrics import write_classification_report, majority_vote
from sightloom.operators.ordering import with_row_index
from sightloom.operators.pictures import filter_and_quarantine_corrupt
from sightloom.operators.video import (
    DETECTION_KEYS,
    get_earliest_detections,
    filter_keypoints_in_outlines,
    locate_templates,
    with_template_correlation,
)
from sightloom.session import run_concurrently, pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.frames import (
    FRAME_KEYS,
    KEYPOINT_KEYS,
    read_distinct_frame_images,
    read_frame_images,
)
from sightloom.sources.pictures import read_images
from sightloom.sources.tables import (
    load,
    read_table,
    repartition_small_scan,
    table_paths,
)
from sightloom.sources.text_files import parse_valid_lines

MAX_HARVEST_FRAMES = 11

_HARVEST_LAYOUT = LineLayout(DESCRIPTOR_WIDTH, label="-?[0-9]+")


def build_templates(
    spark: SparkSession, pictures_path: str, output_path: str
) -> DataFrame:
    """Write a template table from one image per object, assigning IDs in file path order."""
    features_df = _extract_image_features(
        read_images(spark, pictures_path), output_path, "file_path"
    )
    templates = with_row_index(features_df, ["file_path"], name="template_id").select(
        "template_id",
        col("file_path").alias("object_name"),
        "width",
        "height",
        "keypoints",
    )
    return storage.write_table(templates, f"{output_path}/templates")


def detect_objects_from_pixels(
    spark: SparkSession,
    frames_path: str,
    template_pictures_path: str,
    output_path: str,
    min_likeness: float = 0.6,
) -> DataFrame:
    """Detect and outline template objects in each frame, using the frame and template images.

    Detections whose pixel correlation with the template is below ``min_likeness`` are dropped
    as false positives.
    """
    template_images = read_table(spark, template_pictures_path, "template_pictures")
    frame_images = read_distinct_frame_images(spark, frames_path)
    templates, keypoints = run_concurrently(
        spark,
        lambda: collect_templates(
            _extract_image_features(
                template_images, f"{output_path}/templates", "template_id"
            )
        ),
        lambda: filter_and_quarantine_corrupt(
            extract_keypoints(frame_images), output_path, FRAME_KEYS
        ),
    )
    detections = locate_templates(keypoints.dropna(subset=["kp_no"]), templates)
    scored_df = with_template_correlation(
        detections, read_frame_images(spark, frames_path), template_images
    )
    confirmed_df = scored_df.filter(col("likeness") >= min_likeness).select(
        *detections.columns
    )
    return storage.write_table(confirmed_df, f"{output_path}/detections")


def harvest_descriptors(
    spark: SparkSession,
    keypoints_path: str,
    templates_path: str,
    output_path: str,
    frames: int = MAX_HARVEST_FRAMES,
) -> DataFrame:
    """Write the descriptors inside each object's earliest detections, labelled by template."""
    keypoints, detections = _detect_objects(
        spark, keypoints_path, templates_path, output_path
    )
    training_keypoints = pin(
        filter_keypoints_in_outlines(
            keypoints, get_earliest_detections(detections, frames)
        )
    )
    _write_labelled_descriptors(training_keypoints, output_path)
    return training_keypoints


def recognise_objects(
    spark: SparkSession,
    keypoints_path: str,
    templates_path: str,
    output_path: str,
    frames: int = MAX_HARVEST_FRAMES,
) -> DataFrame:
    """Train a decision tree on the earliest detections, then classify all by majority vote."""
    keypoints, detections = _detect_objects(
        spark, keypoints_path, templates_path, output_path
    )
    detection_keypoints = pin(filter_keypoints_in_outlines(keypoints, detections))
    earliest_df = pin(
        get_earliest_detections(detections, frames).select(*DETECTION_KEYS)
    )
    earliest_df = earliest_df.withColumn("harvested", lit(True))
    train_path = _write_labelled_descriptors(
        lookup_join(detection_keypoints, earliest_df, DETECTION_KEYS, "semi"),
        output_path,
    )

    results = detections.select(*DETECTION_KEYS).join(
        earliest_df, list(DETECTION_KEYS), "left"
    )
    results = results.join(
        _classify_detections(spark, train_path, detection_keypoints),
        list(DETECTION_KEYS),
        "left",
    )
    results = pin(results.fillna({"harvested": False, "n": 0}))
    column_mapping = {"template_id": "label", "winner": "prediction"}
    write_classification_report(
        results.filter("n > 0").withColumnsRenamed(column_mapping), output_path
    )
    return results


def template_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outline of every template object detected in each frame."""
    templates = collect_templates(load(spark, data_dir, "object_templates"))
    return locate_templates(
        load(spark, data_dir, "frame_keypoints").filter(is_valid_keypoint()), templates
    )


def template_detections_from_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outline of every template image detected in each full-size frame."""
    input_paths = table_paths(data_dir, "full_frames", "template_pictures")
    return detect_objects_from_pixels(
        spark, *input_paths, new_scratch_dir(spark, "detections")
    )


def template_matches_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match frame keypoints to template keypoints using approximate nearest neighbour search."""
    templates = collect_templates(load(spark, data_dir, "object_templates"))
    keypoints = load(spark, data_dir, "frame_keypoints").filter(is_valid_keypoint())
    matches = match_templates(keypoints, templates, approximate=True)
    return matches.select(*KEYPOINT_KEYS, "template_id", "template_kp", "sq_dist")


def template_harvest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled descriptors from each object's first eleven detections in each video."""
    return harvest_descriptors(
        spark, *_object_table_paths(data_dir), new_scratch_dir(spark, "harvest")
    )


def harvest_train_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every detection with the template predicted by a majority vote of its keypoints."""
    return recognise_objects(
        spark, *_object_table_paths(data_dir), new_scratch_dir(spark, "recognition")
    )


def _extract_image_features(
    images: DataFrame, output_path: str, key_col: str
) -> DataFrame:
    """Replace each decodable image with its size and keypoints, in the template table's schema."""
    features_df = filter_and_quarantine_corrupt(
        extract_keypoint_arrays(images), output_path, [key_col]
    )
    keypoints = transform(
        "keypoints", lambda keypoint: keypoint.dropFields("kp_no", "scale", "angle")
    )
    return features_df.withColumn("keypoints", keypoints)


def _object_table_paths(data_dir: str) -> list[str]:
    return table_paths(data_dir, "frame_keypoints", "object_templates")


def _detect_objects(
    spark: SparkSession, keypoints_path: str, templates_path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    templates = collect_templates(read_table(spark, templates_path, "object_templates"))
    keypoints = read_table(spark, keypoints_path, "frame_keypoints")
    valid_keypoints = keypoints.filter(is_valid_keypoint())
    detections, _ = run_concurrently(
        spark,
        lambda: locate_templates(valid_keypoints, templates),
        lambda: quarantine_invalid_keypoints(keypoints, output_path),
    )
    return valid_keypoints, detections


def _write_labelled_descriptors(training_keypoints: DataFrame, output_path: str) -> str:
    lines = training_keypoints.select(format_labelled_line("template_id", "descriptor"))
    return storage.write_lines(lines, f"{output_path}/descriptors")


def _classify_detections(
    spark: SparkSession, train_path: str, detection_keypoints: DataFrame
) -> DataFrame:
    """Return ``n, winner, pct`` per detection, using a decision tree trained on ``train_path``."""
    lines = repartition_small_scan(
        spark.read.text(storage.escape_glob(train_path))
    ).toDF("line")
    # Parse template IDs from the text, because a double cannot represent every 64-bit ID.
    lines = lines.withColumn(
        "template_id", substring_index("line", ",", 1).cast("bigint")
    )
    examples = parse_valid_lines(lines, _HARVEST_LAYOUT)
    examples = pin(examples.select(col("template_id").alias("label"), "features"))
    if examples.isEmpty():
        keypoint_counts = detection_keypoints.groupBy(*DETECTION_KEYS).agg(
            count("*").alias("n")
        )
        return keypoint_counts.selectExpr(
            "*", "cast(null as bigint) winner", "cast(null as double) pct"
        )
    tree = fit_tree(examples)
    votes = majority_vote(
        tree.predict(detection_keypoints, "descriptor"), DETECTION_KEYS, tree.labels
    )
    return votes.select(*DETECTION_KEYS, "n", "winner", array_max("pct").alias("pct"))
