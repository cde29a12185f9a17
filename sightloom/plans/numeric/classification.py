"""Decision tree, random forest and naive Bayes classification of labelled descriptor files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, arrays_zip, col, posexplode

from sightloom.operators import sampling
from sightloom.operators.arrow import create_small_df
from sightloom.operators.classifiers import (
    fit_forest,
    fit_naive_bayes,
    fit_tree,
    tune_tree,
)
from sightloom.operators.metrics import write_classification_report, majority_vote
from sightloom.session import run_concurrently, pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.tables import table_path
from sightloom.sources.text_files import (
    LAYOUTS,
    LINE_KEYS,
    read_dataset_lines,
    read_points,
    parse_valid_lines,
)

CLASSES = (0, 1, 2)
LEARNERS = {"tree": fit_tree, "forest": fit_forest}


def vote_on_pictures(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    learner: str = "tree",
) -> DataFrame:
    """Classify test descriptors with a tree or forest, then label each file by majority vote."""
    train_df, test_df = run_concurrently(
        spark,
        lambda: _cast_labels_to_int(
            read_points(spark, train_path, "descriptors_train", output_path)
        ),
        lambda: _cast_labels_to_int(
            read_points(spark, test_path, "descriptors_test", output_path)
        ),
    )
    predictions = LEARNERS[learner](train_df, LINE_KEYS).predict(test_df)
    predictions = predictions.withColumn("prediction", col("prediction").cast("int"))
    vote_counts = pin(majority_vote(predictions, ["file_path", "label"], CLASSES))
    file_predictions = vote_counts.select(
        "file_path", "label", col("winner").alias("prediction")
    )
    write_classification_report(file_predictions, output_path)
    vote_shares = posexplode(arrays_zip("votes", "pct")).alias("class_id", "share")
    return vote_counts.select("*", vote_shares).select(
        "file_path", "label", "class_id", "n", "share.votes", "share.pct", "winner"
    )


def search_tree_grid(
    spark: SparkSession, train_path: str, model_path: str
) -> DataFrame:
    """Tune tree impurity and depth on a validation set, then refit on all rows and save."""
    train_df = _cast_labels_to_int(
        read_points(spark, train_path, "descriptors_train", model_path)
    )
    tuning_result = tune_tree(train_df, LINE_KEYS)
    run_concurrently(
        spark,
        lambda: tuning_result.classifier.save(spark, f"{model_path}/model"),
        lambda: storage.write_table(tuning_result.trials, f"{model_path}/trials"),
        lambda: storage.write_table(
            tuning_result.confusion, f"{model_path}/trial_confusion"
        ),
    )
    return tuning_result.trials


def descriptor_vote_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class vote counts for each test image using a single decision tree."""
    lines_path = table_path(data_dir, "text_lines")
    return vote_on_pictures(
        spark, lines_path, lines_path, new_scratch_dir(spark, "tree-votes"), "tree"
    )


def descriptor_vote_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class vote counts for each test image using a five-tree random forest."""
    lines_path = table_path(data_dir, "text_lines")
    return vote_on_pictures(
        spark, lines_path, lines_path, new_scratch_dir(spark, "forest-votes"), "forest"
    )


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error of eight hyperparameter combinations and flag the best."""
    lines_path = table_path(data_dir, "text_lines")
    return search_tree_grid(spark, lines_path, new_scratch_dir(spark, "tree-grid"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training descriptors deterministically into 70% ``train`` and 30% ``test``."""
    descriptors = _load_descriptors(spark, data_dir, "descriptors_train").select(
        *LINE_KEYS, "label"
    )
    return sampling.random_split(
        descriptors, {"train": 0.7, "test": 0.3}, LINE_KEYS, seed=11
    )


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multinomial naive Bayes prediction and its log score for each test line."""
    train_df, test_df = (
        _load_descriptors(spark, data_dir, dataset).filter(array_min("features") >= 0)
        for dataset in ("descriptors_train", "descriptors_test")
    )
    train_df = pin(train_df)
    if train_df.isEmpty():
        schema = "file_path string, line_no bigint, label int, prediction int, log_score double"
        return create_small_df(spark, [], schema)
    predictions = fit_naive_bayes(train_df).predict(test_df)
    return predictions.select(
        *LINE_KEYS,
        "label",
        col("prediction").cast("int"),
        col("score").alias("log_score"),
    )


def _cast_labels_to_int(points: DataFrame) -> DataFrame:
    return points.withColumn("label", col("label").cast("int"))


def _load_descriptors(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    lines = read_dataset_lines(spark, table_path(data_dir, "text_lines"), dataset)
    return _cast_labels_to_int(parse_valid_lines(lines, LAYOUTS[dataset]))
