"""Training of a new softmax head on embeddings of photos in class folders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sightloom.operators.arrow import create_small_df
from sightloom.operators.augment import Distortion, distort
from sightloom.operators.descent import GradientDescent
from sightloom.operators.embedding import (
    Network,
    embed_images,
    load_network,
    save_model,
)
from sightloom.operators.joins import lookup_join
from sightloom.operators.labels import (
    select_class_photos,
    collect_labels,
    collect_validated_labels,
    with_stable_split,
)
from sightloom.operators.metrics import is_correct, write_classification_report
from sightloom.operators.pictures import (
    filter_decoded,
    map_images,
    filter_and_quarantine_corrupt,
)
from sightloom.operators.sampling import sample_balanced_batches
from sightloom.operators.softmax import fit_softmax, learning_curve, with_scores
from sightloom.plans.transfer.cache import MODEL_VERSION, read_cached_vectors, refresh
from sightloom.session import run_concurrently, pin, new_scratch_dir, get_task_count
from sightloom.sources import storage
from sightloom.sources.pictures import read_images
from sightloom.sources.tables import load, table_paths
from sightloom.sources.text_files import write_labels
from sightloom.sources.weights import Tensor

CACHED_EMBEDDING_DIM = 64


@dataclass(frozen=True)
class RetrainSettings:
    """Split percentages and training hyperparameters. A ``batch_size`` of 0 means full batch."""

    steps: int = 200
    batch_size: int = 100
    rate: float = 0.01
    log_every: int = 10
    validation_pct: float = 10.0
    testing_pct: float = 10.0

    def split(self, photos: DataFrame) -> DataFrame:
        """Add a ``split`` column assigning each photo to training, validation or testing."""
        return with_stable_split(photos, self.validation_pct, self.testing_pct)

    def fit(
        self,
        examples: DataFrame,
        keys: list[str],
        labels: list[str],
        width: int,
        balanced: bool,
    ) -> dict[int, np.ndarray]:
        """Train the softmax head and return its weights at each logged step."""
        optimizer = GradientDescent(self.rate)
        return fit_softmax(
            examples,
            keys,
            labels,
            width,
            optimizer,
            self.steps,
            balanced,
            self.log_every,
            self.batch_size,
        )


def retrain(
    spark: SparkSession,
    pictures_path: str,
    cache_path: str,
    model_path: str,
    output_path: str,
    settings: RetrainSettings = RetrainSettings(),
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Retrain on cached embeddings with classes weighted equally, then evaluate and export."""
    network = load_network(spark, model_path)
    files = select_class_photos(read_images(spark, pictures_path))
    embeddings = refresh(files, network, cache_path, output_path, model_version)
    photos = settings.split(select_class_photos(embeddings)).withColumnRenamed(
        "vector", "features"
    )
    labels = collect_validated_labels(photos)
    train_df = photos.filter("split = 'training'")
    weights_by_step = settings.fit(
        train_df, ["file_path"], labels, network.width, balanced=True
    )
    return _evaluate_and_export(photos, network, labels, weights_by_step, output_path)


def retrain_distorted(
    spark: SparkSession,
    pictures_path: str,
    model_path: str,
    output_path: str,
    settings: RetrainSettings = RetrainSettings(),
    distortion: Distortion = Distortion(),
    seed: int = 0,
) -> DataFrame:
    """Retrain on class-balanced batches of randomly augmented photos and evaluate on originals.

    Sampling and augmentation do not depend on the weights, so the batches for all steps are
    augmented and embedded in one parallel stage before gradient descent starts.
    """
    network = load_network(spark, model_path)
    files = settings.split(select_class_photos(read_images(spark, pictures_path)))
    photos = filter_and_quarantine_corrupt(embed_images(files, network), output_path)
    photos = photos.withColumnRenamed("embedding", "features")
    labels = collect_validated_labels(photos)

    sample_keys = ["step", "slot"]
    train_df = photos.filter("split = 'training'").select("file_path", "label")
    samples = sample_balanced_batches(
        train_df, "file_path", settings.steps, settings.batch_size or -1, seed
    )
    sampled_files = lookup_join(
        files.select("file_path", "content"), samples, ["file_path"]
    )
    sampled_files = sampled_files.repartition(get_task_count(spark), *sample_keys)
    embedded_df = map_images(
        sampled_files.select(
            *sample_keys,
            "label",
            "content",
            distortion.draw(sample_keys, seed).alias("draw"),
        ),
        lambda pixels, draw: (network(distort(pixels, draw)[0]),),
        "features array<double>",
        ["draw"],
    )
    batches = pin(filter_decoded(embedded_df).drop("draw"))
    weights_by_step = settings.fit(
        batches, sample_keys, labels, network.width, balanced=False
    )
    return _evaluate_and_export(photos, network, labels, weights_by_step, output_path)


def _evaluate_and_export(
    photos: DataFrame,
    network: Network,
    labels: list[str],
    weights_by_step: Mapping[int, np.ndarray],
    output_path: str,
) -> DataFrame:
    spark = photos.sparkSession
    head = Tensor(weights_by_step[max(weights_by_step)], labels)
    predictions = with_scores(photos.filter("split = 'testing'"), head)
    predictions = predictions.withColumn("correct", is_correct())
    predictions = pin(
        predictions.select("file_path", "label", "prediction", "probability", "correct")
    )
    run_concurrently(
        spark,
        lambda: write_classification_report(predictions, output_path),
        lambda: storage.write_table(
            learning_curve(photos, labels, weights_by_step), f"{output_path}/curve"
        ),
        lambda: save_model(spark, f"{output_path}/model", network, {"head": head}),
        lambda: write_labels(spark, f"{output_path}/labels", labels),
    )
    return predictions


def transfer_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from a softmax head retrained on cached embeddings."""
    input_paths = table_paths(data_dir, "image_files", "feature_cache", "model_weights")
    return retrain(spark, *input_paths, new_scratch_dir(spark, "retrain"))


def transfer_retrain_distorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from a softmax head retrained on augmented photos."""
    input_paths = table_paths(data_dir, "image_files", "model_weights")
    return retrain_distorted(
        spark, *input_paths, new_scratch_dir(spark, "retrain-distorted")
    )


def softmax_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and accuracy every ten steps of full-batch descent on cached embeddings."""
    embeddings = read_cached_vectors(
        load(spark, data_dir, "feature_cache"), CACHED_EMBEDDING_DIM
    )
    examples = pin(
        with_stable_split(select_class_photos(embeddings)).withColumnRenamed(
            "vector", "features"
        )
    )
    examples = examples.dropna(subset=["features"])
    train_df = examples.filter("split = 'training'")
    labels = collect_labels(train_df)
    if not labels:
        schema = (
            "step int, loss double, train_accuracy double, validation_accuracy double"
        )
        return create_small_df(spark, [], schema)
    weights_by_step = RetrainSettings(batch_size=0).fit(
        train_df, ["file_path"], labels, CACHED_EMBEDDING_DIM, balanced=False
    )
    return learning_curve(examples, labels, weights_by_step)
