"""Streaming inference on vectors and uploaded images, with models that are loaded once.

Each upload is scored independently, and results are upserted by request id. Duplicate requests and
replayed micro-batches are therefore handled idempotently, and the streams are stateless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from sightloom.functions.requests import render_template
from sightloom.functions.vectors import is_finite_vector, rank_labels
from sightloom.operators.embedding import ImageClassifier
from sightloom.operators.joins import estimate_image_tasks
from sightloom.operators.softmax import with_scores
from sightloom.plans.chat.uploads import decode_uploads
from sightloom.plans.visual_words.photos import VisualWordModel, train_visual_words
from sightloom.session import new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.keyed_table import KeyedTable
from sightloom.sources.tables import table_path, table_paths
from sightloom.sources.weights import load_weights
from sightloom.streaming.runner import TriggerConfig

# Reply template for an upload request.
PREDICTION_REPLY = "Test image predicted as : {prediction}"

FOREST_VOCAB_SIZE = 500


def score_vectors(
    spark: SparkSession,
    vectors_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming vectors with the saved softmax layer and append the results exactly once."""
    head = load_weights(spark, model_path, "head")["head"]
    valid_embedding = when(
        is_finite_vector("embedding", head.values.shape[1] - 1), col("embedding")
    )
    vectors_df = pace.read(spark, vectors_path, "embeddings").withColumn(
        "features", valid_embedding
    )
    scored_df = with_scores(vectors_df, head).select(
        "vec_id", "logits", "scores", "class_id", col("prediction").alias("class_name")
    )
    scores_path = f"{output_path}/scores"
    pace.run(
        scored_df.writeStream.format("parquet").option("path", scores_path), output_path
    )
    return spark.read.schema(scored_df.schema).parquet(storage.escape_glob(scores_path))


def label_uploads(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Rank the class labels for each uploaded image with a saved image classifier."""
    classifier = ImageClassifier.load(spark, model_path)

    def rank_upload_labels(uploads_df: DataFrame) -> DataFrame:
        scored_df = classifier.classify(uploads_df)
        return scored_df.withColumn(
            "ranked", rank_labels("scores", classifier.head.names)
        ).select(
            "request_id",
            _status_column(),
            col("ranked.label").alias("labels"),
            col("ranked.score").alias("scores"),
        )

    result_fields = "labels array<string>, scores array<double>"
    return _run_upload_stream(
        spark, requests_path, output_path, pace, rank_upload_labels, result_fields
    )


def classify_uploads(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Predict the class of each uploaded image with a saved visual-word model."""
    model = VisualWordModel.load(spark, model_path)

    def build_replies(uploads_df: DataFrame) -> DataFrame:
        predictions_df = model.predict(uploads_df).select(
            "request_id", _status_column(), "prediction"
        )
        return predictions_df.withColumn("reply", render_template(PREDICTION_REPLY))

    result_fields = "prediction string, reply string"
    return _run_upload_stream(
        spark, requests_path, output_path, pace, build_replies, result_fields
    )


def embedding_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all precomputed embeddings and return their logits, scores and predicted classes."""
    input_paths = table_paths(data_dir, "embeddings", "model_weights")
    return score_vectors(spark, *input_paths, new_scratch_dir(spark, "vector-scores"))


def upload_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full request log and return the ranked class labels for each upload."""
    input_paths = table_paths(data_dir, "web_requests", "model_weights")
    return label_uploads(spark, *input_paths, new_scratch_dir(spark, "upload-labels"))


def upload_forest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 500 visual words from the class photos and reply to each upload."""
    output_path = new_scratch_dir(spark, "upload-forest")
    model_path = f"{output_path}/model"
    images_path = table_path(data_dir, "image_files")
    train_visual_words(spark, images_path, model_path, "forest", FOREST_VOCAB_SIZE)
    return classify_uploads(
        spark, table_path(data_dir, "web_requests"), model_path, output_path
    )


def _status_column() -> Column:
    status = when(~col("ok"), "bad_payload").when(isnotnull("defect"), "bad_picture")
    return status.otherwise("ok").alias("status")


def _run_upload_stream(
    spark: SparkSession,
    requests_path: str,
    output_path: str,
    pace: TriggerConfig,
    score_fn: Callable[[DataFrame], DataFrame],
    result_fields: str,
) -> DataFrame:
    schema = f"request_id bigint, status string, {result_fields}"
    results_table = KeyedTable(f"{output_path}/results", schema, ("request_id",))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        uploads_df = decode_uploads(batch_df).drop("body")
        # Repartition to avoid skew: a single row group may hold nearly all of a batch's uploads.
        results_table.upsert(
            score_fn(
                uploads_df.repartition(
                    estimate_image_tasks(batch_df.select("body")), "request_id"
                )
            )
        )

    requests_df = pace.read(spark, requests_path, "web_requests").filter(
        "endpoint = 'upload'"
    )
    pace.run(requests_df.writeStream.foreachBatch(upsert_batch), output_path)
    return results_table.read(spark)
