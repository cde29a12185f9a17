"""Per-checkpoint evaluation metrics for ten-class models, computed from logged logits.

The log contains duplicate rows. Each report projects the values it needs before deduplicating, to
minimise the amount of data shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sightloom.functions import vectors
from sightloom.operators import metrics
from sightloom.operators.ordering import with_row_index
from sightloom.session import pin
from sightloom.sources.tables import load

CLASSES = range(10)
CHECKPOINT_KEYS = ("run_id", "global_step")


def is_scorable() -> Column:
    """Check that a row has a finite logit for every class and a valid class label."""
    return _has_valid_logits() & col("label").between(CLASSES[0], CLASSES[-1])


def compute_weighted_losses(outputs: DataFrame, *columns: str) -> DataFrame:
    """Return ``loss`` and ``weight`` for the scorable, non-padding rows of a table or stream."""
    is_valid = is_scorable() & vectors.is_finite("weight") & (col("weight") > 0)
    loss = vectors.cross_entropy("logits", "label", len(CLASSES)).alias("loss")
    return outputs.filter(is_valid).select("output_id", *columns, "weight", loss)


def with_retention_flags(
    checkpoints: DataFrame, max_to_keep: int = 5, min_step: int = 5
) -> DataFrame:
    """Rank each run's distinct checkpoints by ``recency`` and flag which to evaluate and retain."""
    ranked = with_row_index(checkpoints, [desc("global_step")], ["run_id"])
    is_latest = col("position") == 0
    return ranked.select(
        *checkpoints.columns,
        (col("position") + 1).alias("recency"),
        is_latest.alias("is_latest"),
        (is_latest & (col("global_step") >= min_step)).alias("to_evaluate"),
        (col("position") < max_to_keep).alias("to_keep"),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, error rate and micro-averaged F-measure per checkpoint."""
    predictions = _load_predictions(spark, data_dir, is_scorable(), "label")
    return metrics.accuracy_report(predictions, CHECKPOINT_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense 10x10 confusion matrix for each run's latest scorable checkpoint."""
    predictions = _load_predictions(spark, data_dir, is_scorable(), "label")
    counts = pin(metrics.confusion_counts(predictions, CHECKPOINT_KEYS))
    latest_steps = counts.groupBy("run_id").agg(
        F.max("global_step").alias("global_step")
    )
    latest_counts = counts.join(latest_steps, [*CHECKPOINT_KEYS]).drop("global_step")
    return metrics.densify_confusion_counts(latest_counts, CLASSES, ["run_id"])


def example_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each example's class percentages and winner by majority vote over its outputs."""
    predictions = _load_predictions(spark, data_dir, _has_valid_logits(), "example_id")
    return metrics.majority_vote(
        predictions, [*CHECKPOINT_KEYS, "example_id"], CLASSES
    ).drop("votes")


def checkpoint_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the masked cross-entropy and perplexity per checkpoint."""
    losses = compute_weighted_losses(
        load(spark, data_dir, "eval_outputs"), *CHECKPOINT_KEYS
    )
    return metrics.perplexity_report(losses.distinct(), CHECKPOINT_KEYS)


def checkpoint_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each run's latest checkpoint, whether it is ready to evaluate, and the five to retain."""
    return with_retention_flags(
        load(spark, data_dir, "eval_outputs").select(*CHECKPOINT_KEYS).distinct()
    )


def activation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each checkpoint's finite logits."""
    return metrics.value_summary(_load_activations(spark, data_dir), CHECKPOINT_KEYS)


def activation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each checkpoint's finite logits, with 30 equal-width bins."""
    return metrics.value_histogram(_load_activations(spark, data_dir), CHECKPOINT_KEYS)


def _has_valid_logits() -> Column:
    return vectors.is_finite_vector("logits", len(CLASSES))


def _load_predictions(
    spark: SparkSession, data_dir: str, condition: Column, column: str
) -> DataFrame:
    outputs = load(spark, data_dir, "eval_outputs").filter(condition)
    prediction = vectors.argmax("logits").alias("prediction")
    return outputs.select("output_id", *CHECKPOINT_KEYS, column, prediction).distinct()


def _load_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = load(spark, data_dir, "eval_outputs").select(
        "output_id", *CHECKPOINT_KEYS, "logits"
    )
    return outputs.distinct().withColumnRenamed("logits", "values")
