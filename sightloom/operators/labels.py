"""Labelled image selection, label encoding and class counts for a training dataset."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, get, least

from sightloom.functions import paths
from sightloom.functions.common import ColumnOrName, as_column, complex_literal
from sightloom.operators.joins import MAX_LITERAL_BYTES, collect_small_table

MIN_PHOTOS_PER_CLASS = 20
SPLITS = ("training", "testing", "validation")

logger = logging.getLogger(__name__)


def select_class_photos(files_df: DataFrame) -> DataFrame:
    """Select the images directly under a class directory and add ``root`` and ``label``."""
    return files_df.filter(paths.is_class_image("file_path")).withColumns(
        {
            "root": paths.path_root("file_path"),
            "label": paths.label_from_path("file_path"),
        }
    )


def with_stable_split(
    photos_df: DataFrame, validation_pct: float = 10.0, testing_pct: float = 10.0
) -> DataFrame:
    """Add a deterministic ``split`` column based only on a hash of the file path."""
    percent = paths.hash_percent("file_path")
    return photos_df.withColumn(
        "split", paths.hash_split(percent, validation_pct, testing_pct)
    )


def collect_labels(df: DataFrame) -> list:
    """Return the distinct ``label`` values in ascending order, one per model output."""
    distinct_labels = collect_small_table(
        df.select("label").distinct(), "the label list", MAX_LITERAL_BYTES
    )
    return sorted(distinct_labels["label"].to_pylist())


def collect_training_classes(train_df: DataFrame) -> list:
    """Return the sorted distinct training labels. Raise ``ValueError`` if there are no rows."""
    labels = collect_labels(train_df)
    if not labels:
        raise ValueError("there are no training rows")
    return labels


def label_array(labels: Sequence) -> Column:
    """Convert a list of string or integer labels to an array literal."""
    element_type = (
        "bigint" if any(isinstance(label, int) for label in labels) else "string"
    )
    return complex_literal(list(labels), f"array<{element_type}>")


def encode_label(label: ColumnOrName, labels: Sequence) -> Column:
    """Return the zero-based index of ``label`` in ``labels``, or -1 if it is not found."""
    return (array_position(label_array(labels), as_column(label)) - 1).cast("int")


def decode_label(label_id: ColumnOrName, labels: Sequence) -> Column:
    """Return the label at index ``label_id``, or null if the index is out of range."""
    return get(label_array(labels), as_column(label_id).cast("int"))


def summarize_class_counts(photos_df: DataFrame) -> DataFrame:
    """Count photos per ``label`` and ``split``, and flag labels unsuitable for training."""
    split_counts = {f"n_{split}": count_if(col("split") == split) for split in SPLITS}
    total_count = F.count("*")
    return photos_df.groupBy("label").agg(
        total_count.alias("n"),
        *(count.alias(name) for name, count in split_counts.items()),
        (total_count < MIN_PHOTOS_PER_CLASS).alias("too_few"),
        (total_count > paths.MAX_IMAGES_PER_CLASS).alias("too_many"),
        (least(*split_counts.values()) == 0).alias("empty_split"),
    )


def collect_validated_labels(photos_df: DataFrame) -> list[str]:
    """Return the labels that have training photos.

    Raises ``ValueError`` if the input has fewer than two labels, and logs a warning for each label
    with too few photos, too many photos or an empty split.
    """
    class_counts = collect_small_table(
        summarize_class_counts(photos_df), "the census of labels", 4 * MAX_LITERAL_BYTES
    )
    classes = class_counts.sort_by("label").to_pylist()
    if len(classes) < 2:
        raise ValueError(
            f"training needs photos of at least two labels, found {len(classes)}"
        )
    for row in classes:
        for flag in ("too_few", "too_many", "empty_split"):
            if row[flag]:
                logger.warning(
                    "label %r with %d photos: %s", row["label"], row["n"], flag
                )
    return [row["label"] for row in classes if row["n_training"]]
