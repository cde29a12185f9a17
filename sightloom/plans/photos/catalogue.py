"""Photo dataset cataloguing: file listings, class counts, splits and training batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnull, length, lit, sha1

from sightloom.functions import paths
from sightloom.functions.vectors import one_hot
from sightloom.operators import sampling
from sightloom.operators.labels import (
    summarize_class_counts,
    select_class_photos,
    decode_label,
    encode_label,
    collect_labels,
    with_stable_split,
)
from sightloom.operators.pictures import (
    compute_image_metrics,
    quarantine_corrupt_images,
)
from sightloom.session import run_concurrently, pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.files import is_safe_relative_path, scan_files, write_files
from sightloom.sources.pictures import read_images_as_png, read_images
from sightloom.sources.tables import load, table_path
from sightloom.sources.text_files import read_labels, write_labels


def scan_class_folders(spark: SparkSession, input_path: str) -> DataFrame:
    """List the non-empty class photos under a directory with their labels, sizes and checksums."""
    files = scan_files(spark, input_path, paths.is_class_image("file_path"))
    return select_class_photos(files.filter(length("content") > 0)).select(
        "file_path",
        "root",
        paths.parent_folder("file_path").alias("folder"),
        "label",
        length("content").cast("bigint").alias("n_bytes"),
        sha1("content").alias("sha1"),
    )


def import_pictures(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Import a directory of JPEG, GIF, BMP or PNG files into an image table, one row per file."""
    images = storage.write_table(read_images_as_png(spark, input_path), output_path)
    return compute_image_metrics(images, "height").select(
        "file_path", isnull("defect").alias("ok")
    )


def ingest_class_folders(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Decode class folders into a labelled image table and report the status of every file.

    The table is written to ``{output_path}/pictures`` for the training and labelling jobs. Files
    that fail to decode are quarantined. The report includes image dimensions and mean colours.
    """
    files = read_images_as_png(spark, input_path).withColumn(
        "label", paths.label_from_path("file_path")
    )
    images = storage.write_table(files, f"{output_path}/pictures")
    metric_names = ("height", "width", "channel_means", "grey_row_means")
    metrics_df = pin(compute_image_metrics(images, *metric_names))
    quarantine_corrupt_images(metrics_df, output_path)
    report = metrics_df.select(
        "file_path", "label", isnull("defect").alias("ok"), *metric_names
    )
    return report.withColumnRenamed("grey_row_means", "row_means")


def export_picture_tree(
    spark: SparkSession, pictures_path: str, output_path: str
) -> DataFrame:
    """Export an image table to a directory tree and list the exported class photos."""
    files = read_images(spark, pictures_path)
    unsafe_paths = files.filter(~is_safe_relative_path("file_path")).select("file_path")
    run_concurrently(
        spark,
        lambda: write_files(
            files.filter(is_safe_relative_path("file_path")), f"{output_path}/files"
        ),
        lambda: storage.quarantine(unsafe_paths, output_path, "refused_paths"),
    )
    return scan_class_folders(spark, f"{output_path}/files")


def decode_pictures(
    spark: SparkSession, pictures_path: str, output_path: str
) -> DataFrame:
    """Decode files into an image table, quarantine corrupt ones and return per-file metrics."""
    metric_names = ("height", "width", "channel_sums", "pixel_sha1")
    decoded_df = compute_image_metrics(
        read_images(spark, pictures_path), *metric_names, with_image=True
    )
    written_df = storage.write_table(decoded_df, f"{output_path}/images")
    quarantine_corrupt_images(written_df, output_path)
    return written_df.select("file_path", isnull("defect").alias("ok"), *metric_names)


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the image table to files and return the class photos found by scanning them."""
    pictures_path = table_path(data_dir, "image_files")
    return export_picture_tree(
        spark, pictures_path, new_scratch_dir(spark, "picture-tree")
    )


def image_decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's decode status and, if valid, its dimensions, channel sums and checksum."""
    pictures_path = table_path(data_dir, "image_files")
    return decode_pictures(
        spark, pictures_path, new_scratch_dir(spark, "decoded-pictures")
    )


def stable_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each class photo to the training, testing or validation split by hashing its path."""
    photos = _load_photo_paths(spark, data_dir).withColumn(
        "pct", paths.hash_percent("file_path")
    )
    return photos.select(
        "file_path", "label", "pct", paths.hash_split("pct").alias("split")
    )


def class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos per class and split, and flag classes that are unsuitable for training."""
    class_counts = pin(
        summarize_class_counts(with_stable_split(_load_photo_paths(spark, data_dir)))
    )
    return class_counts.withColumn("enough_classes", lit(class_counts.count() >= 2))


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode each photo's label, then decode it via the saved training labels."""
    photos = _load_photo_paths(spark, data_dir)
    labels_path = new_scratch_dir(spark, "labels")
    labels = collect_labels(photos.filter("root = 'train'"))
    write_labels(spark, labels_path, labels)
    return photos.withColumn("label_id", encode_label("label", labels)).select(
        "file_path",
        "label",
        "label_id",
        one_hot("label_id", len(labels)).alias("one_hot"),
        decode_label("label_id", read_labels(spark, labels_path)).alias("decoded"),
    )


def bernoulli_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 batches, each including every photo under ``train`` with probability 0.15."""
    steps = sampling.sample_bernoulli_steps(100, 0.15, ["file_path"], seed=0)
    photos = _load_photo_paths(spark, data_dir).filter("root = 'train'")
    return photos.select(explode(steps).alias("step"), "file_path", "label")


def balanced_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 batches of 100 training photos, with equal probability for each class."""
    photos = with_stable_split(_load_photo_paths(spark, data_dir)).filter(
        "split = 'training'"
    )
    batches = sampling.sample_balanced_batches(
        photos.select("file_path", "label"),
        "file_path",
        steps=200,
        batch_size=100,
        seed=0,
    )
    return batches.select("step", "slot", "label", "pick_index", "file_path")


def _load_photo_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_class_photos(load(spark, data_dir, "image_files").select("file_path"))
