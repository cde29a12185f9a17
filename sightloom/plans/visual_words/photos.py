"""Photo classification using bag-of-visual-words features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from sightloom.functions.numeric_lines import format_labelled_line
from sightloom.operators.centres import assign_nearest, bag_of_words
from sightloom.operators.classifiers import (
    Classifier,
    fit_forest,
    fit_naive_bayes,
    tune_tree,
)
from sightloom.operators.keypoints import (
    extract_keypoints,
    extract_keypoint_arrays,
    compute_image_histograms,
    format_descriptors,
)
from sightloom.operators.labels import select_class_photos, encode_label, collect_labels
from sightloom.operators.metrics import is_correct, write_classification_report
from sightloom.operators.pictures import (
    filter_decoded,
    quarantine_corrupt_images,
    filter_and_quarantine_corrupt,
)
from sightloom.plans.visual_words.codebooks import load_or_fit_codebook, load_codebook
from sightloom.session import run_concurrently, pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.pictures import load_images, read_class_photos, read_images
from sightloom.sources.tables import table_path
from sightloom.sources.text_files import write_labels

PHOTO_KEYS = ("file_path", "root", "label")
NUM_FOREST_TREES = 7


@dataclass(frozen=True)
class VisualWordModel:
    """A codebook and a classifier trained on its visual word histograms."""

    centres: np.ndarray
    classifier: Classifier

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> VisualWordModel:
        """Load a model saved by ``train_visual_words``."""
        components = run_concurrently(
            spark,
            lambda: load_codebook(spark, f"{model_path}/codebook"),
            lambda: Classifier.load(spark, f"{model_path}/classifier"),
        )
        return cls(*components)

    def predict(self, images: DataFrame) -> DataFrame:
        """Replace each image with its ``histogram`` and ``prediction``, or with a ``defect``."""
        zero_histogram = array_repeat(lit(0.0), len(self.centres))
        histograms = compute_image_histograms(images, self.centres)
        features_df = histograms.withColumn(
            "features", coalesce("histogram", zero_histogram)
        )
        prediction = when(isnull("defect"), col("prediction")).alias("prediction")
        return self.classifier.predict(features_df).select(
            *histograms.columns, prediction
        )


def train_visual_words(
    spark: SparkSession,
    train_path: str,
    model_path: str,
    learner: str = "tree",
    words: int = 400,
) -> DataFrame:
    """Train a codebook and a tuned tree, forest or naive Bayes; return the training histograms.

    The descriptors, codebook, histograms and classifier are saved in that order. A rerun with the
    same ``model_path`` resumes after the last completed stage. Each descriptor is packed into
    128 bytes, one per value.
    """
    fit_classifier = _LEARNERS[learner]
    keypoints = storage.materialize(
        spark,
        f"{model_path}/descriptors",
        lambda: extract_keypoints(
            read_class_photos(spark, train_path, "train", dealt=True), packed=True
        ),
    )
    centres = load_or_fit_codebook(
        keypoints.dropna(subset=["kp_no"]), words, model_path
    )
    histograms = storage.materialize(
        spark,
        f"{model_path}/histograms",
        lambda: _build_training_histograms(keypoints, centres, model_path),
    )
    examples = histograms.withColumnRenamed("histogram", "features")
    storage.write_if_absent(
        spark,
        f"{model_path}/classifier",
        lambda path: fit_classifier(examples, model_path).save(spark, path),
    )
    return histograms


def classify_by_visual_words(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    learner: str = "tree",
    words: int = 400,
) -> DataFrame:
    """Train on the training split, predict both splits, and write a report for the test split."""
    histograms = train_visual_words(spark, train_path, model_path, learner, words)
    model = VisualWordModel.load(spark, model_path)
    report_path = f"{model_path}/test"
    predictions = model.predict(read_class_photos(spark, test_path, "test", dealt=True))
    test_predictions = filter_and_quarantine_corrupt(predictions, report_path)
    write_classification_report(test_predictions.drop("histogram"), report_path)
    return (
        model.classifier.predict(histograms, "histogram")
        .drop("score")
        .unionByName(test_predictions)
    )


def export_descriptors(
    spark: SparkSession, pictures_path: str, output_path: str
) -> DataFrame:
    """Write labelled photos' descriptors as ``label,vector`` lines, partitioned by root and label."""
    photos = select_class_photos(read_images(spark, pictures_path, dealt=True))
    features_df = filter_and_quarantine_corrupt(
        extract_keypoint_arrays(photos, packed=True), output_path
    )
    labels = collect_labels(features_df)
    features_df = features_df.withColumn("label_id", encode_label("label", labels))
    descriptor = explode("keypoints.descriptor").alias("descriptor")
    formatted_df = format_descriptors(
        features_df.select("root", "label", "label_id", descriptor)
    )
    lines = formatted_df.select(
        "root", "label", format_labelled_line("label_id", array("descriptor"))
    )
    storage.write_lines(lines, f"{output_path}/descriptors", ["root", "label"])
    write_labels(spark, f"{output_path}/labels", labels)
    n_descriptors = size("keypoints").cast("bigint").alias("n_descriptors")
    return features_df.select("file_path", "label", "label_id", n_descriptors)


def visual_words_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test photo with a tuned decision tree over 400 visual words."""
    photos_path = table_path(data_dir, "image_files")
    model_path = new_scratch_dir(spark, "words-tree")
    test_predictions = classify_by_visual_words(
        spark, photos_path, photos_path, model_path
    ).filter("root = 'test'")
    return test_predictions.select(
        "file_path", "label", "prediction", is_correct().alias("correct")
    )


def visual_words_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled photo's histogram over 400 visual words and naive Bayes prediction."""
    photos_path = table_path(data_dir, "image_files")
    model_path = new_scratch_dir(spark, "words-bayes")
    return classify_by_visual_words(
        spark, photos_path, photos_path, model_path, "bayes"
    )


def labelled_descriptor_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export labelled descriptors and return the number of lines written for each photo."""
    photos_path = table_path(data_dir, "image_files")
    return export_descriptors(spark, photos_path, new_scratch_dir(spark, "descriptors"))


def keypoint_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, scale, angle and descriptor of every keypoint in every image."""
    images = load_images(spark, data_dir, dealt=True)
    return filter_decoded(extract_keypoints(images)).dropna(subset=["kp_no"])


def _build_training_histograms(
    keypoints: DataFrame, centres: np.ndarray, model_path: str
) -> DataFrame:
    """Build the training histograms; also write their text export, cost and quarantined images."""
    descriptors = keypoints.dropna(subset=["kp_no"]).select("file_path", "descriptor")
    # One task extracted each photo's descriptors, so one can aggregate them after a single shuffle.
    assignments = assign_nearest(descriptors, "descriptor", centres).repartition(
        "file_path"
    )
    photos = (
        filter_decoded(keypoints).filter(zeroifnull("kp_no") == 0).select(*PHOTO_KEYS)
    )
    aggregated_df = pin(
        bag_of_words(photos, assignments, ["file_path"], len(centres), ["sq_dist"])
    )
    histograms = aggregated_df.drop("n", "sq_dist")
    label_id = encode_label("label", collect_labels(histograms))
    lines = histograms.select(format_labelled_line(label_id, "histogram"))
    cost_df = aggregated_df.agg(F.sum("sq_dist").alias("cost"))
    run_concurrently(
        keypoints.sparkSession,
        lambda: quarantine_corrupt_images(keypoints, model_path),
        lambda: storage.write_table(cost_df, f"{model_path}/codebook_cost"),
        lambda: storage.write_lines(lines, f"{model_path}/histogram_lines"),
    )
    return histograms


def _fit_tuned_tree(examples: DataFrame, model_path: str) -> Classifier:
    tuning_result = tune_tree(examples, ["file_path"])
    storage.write_table(tuning_result.trials, f"{model_path}/trials")
    return tuning_result.classifier


_LEARNERS = {
    "tree": _fit_tuned_tree,
    "forest": lambda examples, _: fit_forest(examples, ["file_path"], NUM_FOREST_TREES),
    "bayes": lambda examples, _: fit_naive_bayes(examples),
}
