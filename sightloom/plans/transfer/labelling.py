"""Batch inference with a saved image classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, get

from sightloom.operators.chat import parse_requests
from sightloom.operators.embedding import ImageClassifier
from sightloom.operators.joins import lookup_join
from sightloom.operators.labels import select_class_photos, encode_label
from sightloom.operators.metrics import misclassified
from sightloom.operators.ordering import with_row_index
from sightloom.operators.pictures import filter_decoded, filter_and_quarantine_corrupt
from sightloom.operators.softmax import label_rankings
from sightloom.session import new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.pictures import load_images, read_images
from sightloom.sources.tables import read_table, table_path, table_paths


def label_pictures(
    spark: SparkSession, pictures_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Rank all class labels for each image and write the rankings to a table."""
    classifier = ImageClassifier.load(spark, model_path)
    scored_df = classifier.classify(read_images(spark, pictures_path))
    scored_df = filter_and_quarantine_corrupt(
        scored_df.select("file_path", "scores", "defect"), output_path
    )
    rankings = label_rankings(scored_df, ["file_path"], classifier.head.names)
    return storage.write_table(rankings, f"{output_path}/rankings")


def answer_class_searches(
    spark: SparkSession,
    requests_path: str,
    records_path: str,
    pictures_path: str,
    model_path: str,
    output_path: str,
    parameter: str = "flowers",
) -> DataFrame:
    """Write the catalogue images predicted to belong to each requested class.

    All searches for a class share one result list. Each image is classified only once, even if
    multiple records reference it.
    """
    classifier = ImageClassifier.load(spark, model_path)
    search_requests = read_table(spark, requests_path, "web_requests").filter(
        "endpoint = 'search'"
    )
    request_counts = (
        parse_requests(search_requests)
        .groupBy(col("parameters")[parameter].alias("label"))
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    records = read_table(spark, records_path, "lookup_docs").filter(
        "collection_name = 'images'"
    )
    images = read_images(spark, pictures_path).withColumnRenamed("file_path", "url")
    catalogue_images = lookup_join(
        images, records.select("url").distinct(), ["url"], "semi"
    )
    predictions = filter_decoded(classifier.classify(catalogue_images)).selectExpr(
        "url", "prediction as label"
    )
    matched_images = lookup_join(predictions, request_counts, ["label"])
    matched_records = lookup_join(
        records.select("record_id", "url"), matched_images, ["url"]
    )
    results = with_row_index(matched_records, ["record_id"], ["label"]).select(
        "record_id",
        "url",
        "label",
        (col("position") + 1).alias("rank_no"),
        "n_requests",
    )
    sorted_results = results.sortWithinPartitions("label", "rank_no")
    return storage.write_table(sorted_results, f"{output_path}/results", ["label"])


def label_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and rank of every class for each image, using the supplied classifier."""
    input_paths = table_paths(data_dir, "image_files", "model_weights")
    return label_pictures(spark, *input_paths, new_scratch_dir(spark, "picture-labels"))


def misclassified_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class photos whose folder label differs from the supplied classifier's prediction."""
    classifier = ImageClassifier.load(spark, table_path(data_dir, "model_weights"))
    scored_df = filter_decoded(
        classifier.classify(select_class_photos(load_images(spark, data_dir)))
    )
    true_label_score = get("scores", encode_label("label", classifier.head.names))
    return misclassified(scored_df).select(
        "file_path",
        "label",
        "prediction",
        col("probability").alias("score"),
        true_label_score.alias("label_score"),
    )


def class_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered search results for each requested class."""
    input_paths = table_paths(
        data_dir, "web_requests", "lookup_docs", "image_files", "model_weights"
    )
    return answer_class_searches(
        spark, *input_paths, new_scratch_dir(spark, "class-search")
    )
