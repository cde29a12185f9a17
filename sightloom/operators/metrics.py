"""Model evaluation metrics. Each is an aggregation with fixed-size state per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    reverse,
    stddev_pop,
    transform,
    try_divide,
)
from pyspark.sql.types import ArrayType

from sightloom.functions.common import ColumnOrName
from sightloom.functions.vectors import argmax, is_finite
from sightloom.operators.joins import lookup_join
from sightloom.operators.labels import decode_label, label_array, collect_labels
from sightloom.session import run_concurrently
from sightloom.sources import storage


def is_correct() -> Column:
    """Return whether ``prediction`` equals ``label``."""
    return col("prediction") == col("label")


def misclassified(predictions_df: DataFrame) -> DataFrame:
    """Return the rows whose ``prediction`` differs from their ``label``."""
    return predictions_df.filter(~is_correct())


def accuracy_report(
    predictions_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, error rate and the micro-averaged F-measure."""
    n = F.count("*")
    n_correct = count_if(is_correct())
    # Every error counts as one false positive and one false negative.
    f_measure = try_divide(2 * n_correct, 2 * n_correct + 2 * (n - n_correct))
    return predictions_df.groupBy(*group_by).agg(
        n.alias("n"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n).alias("accuracy"),
        try_divide(n - n_correct, n).alias("error_rate"),
        f_measure.alias("f_measure"),
    )


def confusion_counts(
    predictions_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each observed (``label``, ``prediction``) pair."""
    return predictions_df.groupBy(*group_by, "label", "prediction").agg(
        F.count("*").alias("n")
    )


def densify_confusion_counts(
    counts_df: DataFrame, classes: Sequence, group_by: Sequence[str] = ()
) -> DataFrame:
    """Fill the missing cells of each group's ``confusion_counts`` with zeros."""
    class_array = label_array(classes).cast(
        ArrayType(counts_df.schema["label"].dataType)
    )
    zeros_df = (
        counts_df.groupBy(*group_by)
        .agg(lit(0).alias("n"))
        .withColumn("label", explode(class_array))
        .withColumn("prediction", explode(class_array))
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*group_by, "label", "prediction")
        .agg(F.sum("n").alias("n"))
    )


def write_classification_report(predictions_df: DataFrame, output_path: str) -> None:
    """Write the accuracy, confusion matrix and misclassified rows for materialized predictions."""

    def write_confusion_matrix() -> None:
        labels_df = predictions_df.select(
            explode(array("label", "prediction")).alias("label")
        )
        matrix_df = densify_confusion_counts(
            confusion_counts(predictions_df), collect_labels(labels_df)
        )
        storage.write_table(matrix_df, f"{output_path}/confusion_matrix")

    run_concurrently(
        predictions_df.sparkSession,
        write_confusion_matrix,
        lambda: storage.write_table(
            accuracy_report(predictions_df), f"{output_path}/accuracy"
        ),
        lambda: storage.write_table(
            misclassified(predictions_df), f"{output_path}/misclassified"
        ),
    )


def majority_vote(
    predictions_df: DataFrame, group_by: Sequence[str], classes: Sequence
) -> DataFrame:
    """Aggregate each group's ``prediction`` values by majority vote.

    Returns the row count ``n``, the ``votes`` and ``pct`` arrays in the order of ``classes``, and
    the ``winner``. Ties resolve to the class listed last.
    """
    votes = array(*(count_if(col("prediction") == label) for label in classes))
    votes_df = predictions_df.groupBy(*group_by).agg(
        F.count("*").alias("n"), votes.alias("votes")
    )
    winner = decode_label(argmax(reverse("votes")), list(classes)[::-1])
    return votes_df.withColumns(
        {
            "pct": transform("votes", lambda count: 100 * count / col("n")),
            "winner": winner.cast(predictions_df.schema["prediction"].dataType),
        }
    )


def regression_report(
    predictions_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the sum of squared errors ``sse``, their mean ``mse`` and ``cost`` (half the MSE)."""
    squared_error = (col("prediction") - col("label")) ** 2
    return predictions_df.groupBy(*group_by).agg(
        F.count("*").alias("n"),
        F.sum(squared_error).alias("sse"),
        avg(squared_error).alias("mse"),
        (avg(squared_error) / 2).alias("cost"),
    )


def perplexity_report(
    losses_df: DataFrame, group_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Compute cross-entropy (the mean ``loss`` weighted by ``weight``) and perplexity."""
    cross_entropy = F.sum(col("loss") * col("weight")) / F.sum("weight")
    return losses_df.groupBy(*group_by).agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("total_weight"),
        cross_entropy.alias("cross_entropy"),
        exp(cross_entropy).alias("perplexity"),
    )


def value_summary(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of finite ``values``."""
    return (
        _explode_finite_values(df)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def value_histogram(
    df: DataFrame, group_by: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count the finite ``values`` in equal-width bins over each group's range."""
    min_max_aggs = F.min("value").alias("low"), F.max("value").alias("high")
    ranges_df = _explode_finite_values(df).groupBy(*group_by).agg(*min_max_aggs)
    low = col("low")
    value_range = col("high") - col("low")
    bin_index = col("bin")
    unclamped_bin = coalesce(
        floor(try_divide(bins * (col("value") - low), value_range)), lit(0)
    )
    return (
        _explode_finite_values(
            lookup_join(df.select(*group_by, "values"), ranges_df, group_by)
        )
        .groupBy(
            *group_by,
            "low",
            "high",
            least(unclamped_bin, lit(bins - 1)).cast("int").alias("bin"),
        )
        .count()
        .select(
            *group_by,
            bin_index,
            (low + bin_index * value_range / bins).alias("bin_start"),
            (low + (bin_index + 1) * value_range / bins).alias("bin_end"),
            col("count").alias("n"),
        )
    )


def _explode_finite_values(df: DataFrame) -> DataFrame:
    value = explode(col("values").cast("array<double>"))
    return df.withColumn("value", value).filter(is_finite("value"))
