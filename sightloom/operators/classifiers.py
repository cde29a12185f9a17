"""Decision trees, random forests and naive Bayes from ``pyspark.ml``, with named labels.

Training rows have ``label`` and the numeric array ``features``. Tree learners sample rows by
position, so when unique ``keys`` are given, the rows are first repartitioned and sorted by them to
make training reproducible.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    expr,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from sightloom.functions.vectors import argmax
from sightloom.operators.arrow import create_small_df
from sightloom.operators.labels import (
    collect_training_classes,
    decode_label,
    encode_label,
)
from sightloom.operators.metrics import (
    confusion_counts,
    densify_confusion_counts,
    is_correct,
)
from sightloom.operators.sampling import random_split
from sightloom.session import run_concurrently, pin, get_shuffle_partitions
from sightloom.sources import storage

# Hyperparameter grid for tuning. Ties go to the earliest entry.
TREE_GRID = tuple(
    (impurity, depth) for impurity in ("gini", "entropy") for depth in (3, 4, 5, 6)
)

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        DecisionTreeClassificationModel,
        RandomForestClassificationModel,
        NaiveBayesModel,
    )
}
_HYPERPARAMETER_COLUMNS = ("impurity", "max_depth")
_MIN_TASK_ROWS = 1000


@dataclass(frozen=True)
class Classifier:
    """A fitted model and the label for each of its class indices."""

    model: Model
    labels: list

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``prediction`` and its ``score``: a log posterior, a leaf count or a vote count.

        A forest predicts by majority vote (hard voting) rather than by averaging probabilities.
        Ties go to the lowest label.
        """
        vectorised_df = df.withColumn("vector", _as_vector(features_col))
        if isinstance(self.model, RandomForestClassificationModel):
            class_indices = sequence(lit(0), lit(len(self.labels) - 1))
            scores = transform(
                class_indices,
                lambda index: size("choices") - size(array_remove("choices", index)),
            )
            scored_df = _add_tree_predictions(vectorised_df, self.model.trees)
        else:
            scores = vector_to_array(col("raw"))
            scored_df = _transform(self.model, vectorised_df, raw="raw")
        return scored_df.withColumn("class_scores", scores).select(
            *df.columns,
            decode_label(argmax("class_scores"), self.labels).alias("prediction"),
            array_max("class_scores").cast("double").alias("score"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its labels as a new version under ``path``."""
        manifest = {"type": type(self.model).__name__, "labels": self.labels}
        with storage.new_version(spark, path) as version_dir:
            self.model.save(f"{version_dir}/model")
            storage.write_bytes(
                spark, f"{version_dir}/labels.json", json.dumps(manifest).encode()
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest version committed by ``save``."""
        version_dir = storage.resolve_read_path(spark, path)
        manifest = json.loads(storage.read_bytes(spark, f"{version_dir}/labels.json"))
        return cls(
            _MODEL_TYPES[manifest["type"]].load(f"{version_dir}/model"),
            manifest["labels"],
        )


class TunedTree(NamedTuple):
    """The refitted best classifier, one row per trial, and each trial's confusion matrix."""

    classifier: Classifier
    trials: DataFrame
    confusion: DataFrame


def fit_tree(
    examples: DataFrame,
    keys: Sequence[str] = (),
    impurity: str = "gini",
    max_depth: int = 5,
    max_bins: int = 32,
) -> Classifier:
    """Fit a single decision tree."""
    train_df, labels = _prepare_training_set(examples, keys)
    return Classifier(
        _make_tree_classifier(impurity, max_depth, max_bins).fit(train_df), labels
    )


def fit_forest(
    examples: DataFrame,
    keys: Sequence[str],
    trees: int = 5,
    max_depth: int = 5,
    max_bins: int = 32,
) -> Classifier:
    """Fit a random forest with Gini impurity, sampling ``sqrt(n_features)`` features per split."""
    train_df, labels = _prepare_training_set(examples, keys)
    estimator = RandomForestClassifier(
        featuresCol="vector",
        labelCol="class_no",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="sqrt",
        seed=0,
    )
    return Classifier(estimator.fit(train_df), labels)


def fit_naive_bayes(examples: DataFrame, smoothing: float = 1.0) -> Classifier:
    """Fit multinomial naive Bayes on non-negative features. The priors are also smoothed."""
    train_df, labels = _encode_examples(examples)
    estimator = NaiveBayes(
        featuresCol="vector", labelCol="class_no", smoothing=smoothing
    )
    return Classifier(estimator.fit(train_df), labels)


def tune_tree(
    examples: DataFrame, keys: Sequence[str], max_bins: int = 100, seed: int = 11
) -> TunedTree:
    """Grid search ``TREE_GRID`` on a 70/30 split, then refit the best parameters on all rows.

    Trees grow greedily from the root, so a shallow tree is a truncation of a deeper one. Only the
    deepest tree for each impurity is fitted, and all trials are scored in one pass.
    """
    split_df = random_split(examples, {"train": 0.7, "test": 0.3}, keys, seed)
    encoded_df, labels = _prepare_training_set(split_df, keys)
    train_df = encoded_df.filter("split = 'train'")
    validation_df = encoded_df.filter("split = 'test'")
    max_depth = max(depth for _, depth in TREE_GRID)
    fit_fns = {
        name: partial(_make_tree_classifier(name, max_depth, max_bins).fit, train_df)
        for name, _ in TREE_GRID
    }
    trees = dict(
        zip(fit_fns, run_concurrently(encoded_df.sparkSession, *fit_fns.values()))
    )

    def predict_trial(impurity: str, depth: int) -> Column:
        prediction = decode_label(predict_at_depth(trees[impurity], depth), labels)
        param_cols = lit(impurity).alias("impurity"), lit(depth).alias("max_depth")
        return struct(*param_cols, prediction.alias("prediction"))

    predictions = validation_df.select(
        "label", inline(array(*starmap(predict_trial, TREE_GRID)))
    )
    counts = pin(confusion_counts(predictions, _HYPERPARAMETER_COLUMNS))
    trials, best_params = _compare_trials(counts, encoded_df.count())
    best_classifier = Classifier(
        _make_tree_classifier(*best_params, max_bins).fit(encoded_df), labels
    )
    return TunedTree(
        best_classifier,
        trials,
        densify_confusion_counts(counts, labels, _HYPERPARAMETER_COLUMNS),
    )


def _compare_trials(
    counts: DataFrame, n_examples: int
) -> tuple[DataFrame, tuple[str, int]]:
    """Return per-trial error metrics and the best parameters. Ties go to the earliest trial."""
    error_count = when(is_correct(), 0).otherwise(col("n"))
    totals = counts.groupBy(*_HYPERPARAMETER_COLUMNS).agg(
        F.sum(error_count), F.sum("n")
    )
    errors, n_valid = dict.fromkeys(TREE_GRID, 0), 0
    for impurity, depth, n_errors, n_valid in totals.collect():
        errors[impurity, depth] = n_errors
    best_params = min(TREE_GRID, key=errors.get)
    rows = (
        (
            *params,
            n_examples,
            n_valid,
            n_errors,
            n_errors / n_valid if n_valid else None,
            params == best_params,
        )
        for params, n_errors in errors.items()
    )
    schema = (
        "impurity string, max_depth int, n bigint, n_valid bigint,"
        " errors bigint, error_rate double, best boolean"
    )
    return create_small_df(counts.sparkSession, rows, schema), best_params


def predict_at_depth(tree: DecisionTreeClassificationModel, depth: int) -> Column:
    """Return the class index predicted for ``features`` by the tree truncated to ``depth``."""

    def to_sql(node, levels: int) -> str:
        if levels == 0 or node.numDescendants() == 0:
            return str(int(node.prediction()))
        split = node.split()
        left = to_sql(node.leftChild(), levels - 1)
        right = to_sql(node.rightChild(), levels - 1)
        return f"if(features[{split.featureIndex()}] <= {split.threshold()!r}D, {left}, {right})"

    return expr(to_sql(tree._java_obj.rootNode(), depth))


def _make_tree_classifier(
    impurity: str, max_depth: int, max_bins: int
) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="vector",
        labelCol="class_no",
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=0,
    )


def _as_vector(features_col: str) -> Column:
    return array_to_vector(col(features_col).cast("array<double>"))


def _encode_examples(examples: DataFrame) -> tuple[DataFrame, list]:
    labels = collect_training_classes(examples)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(labels))}}
    class_index = (
        encode_label("label", labels)
        .cast("double")
        .alias("class_no", metadata=label_metadata)
    )
    return (
        examples.select("*", class_index, _as_vector("features").alias("vector")),
        labels,
    )


def _prepare_training_set(
    examples: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list]:
    if not keys:
        return _encode_examples(examples)
    n_partitions = min(
        get_shuffle_partitions(examples.sparkSession),
        1 + examples.count() // _MIN_TASK_ROWS,
    )
    return _encode_examples(
        pin(examples.repartition(n_partitions, *keys).sortWithinPartitions(*keys))
    )


def _transform(
    model: Model, df: DataFrame, prediction: str = "", raw: str = ""
) -> DataFrame:
    param_map = {
        model.featuresCol: "vector",
        model.predictionCol: prediction,
        model.rawPredictionCol: raw,
        model.probabilityCol: "",
    }
    return model.transform(df, param_map)


def _add_tree_predictions(df: DataFrame, trees: Sequence[Model]) -> DataFrame:
    """Add ``choices``, the class index predicted by each tree. All trees are scored in one pass."""
    prediction_cols = [f"choice_{i}" for i in range(len(trees))]
    for tree, name in zip(trees, prediction_cols):
        df = _transform(tree, df, prediction=name)
    return df.withColumn("choices", array(*prediction_cols).cast("array<int>")).drop(
        *prediction_cols
    )
