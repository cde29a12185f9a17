"""Tests for the embedding cache, retraining and labelling against NumPy references."""

from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from sightloom.operators.arrow import create_small_df
from sightloom.operators.sampling import assign_random_batches
from sightloom.plans.chat.sql import REQUEST_PARAMETERS
from sightloom.plans.transfer import cache, labelling, retrain
from tests import brute_force
from tests.support import (
    assert_rows,
    index_by,
    rows,
    share,
    read_output_rows,
    read_output_lines,
)


def current_cache_vectors(tables):
    """Map each file path to its cached vector for the current model version (None if corrupt)."""
    entries = (
        row for row in tables.rows("feature_cache") if row["model_version"] == "v2"
    )
    return {
        row["file_path"]: brute_force.parse_numbers(row["line"], ",", 64)
        for row in entries
    }


def refreshed_vectors(tables):
    entries = current_cache_vectors(tables)
    for path in filter(
        brute_force.label, map(itemgetter("file_path"), tables.rows("image_files"))
    ):
        if entries.get(path):
            yield {"file_path": path, "status": "kept", "vector": entries[path]}
        elif path in tables.embeddings:
            status = "replaced" if path in entries else "added"
            yield {
                "file_path": path,
                "status": status,
                "vector": tables.embeddings[path],
            }


class ReferenceGradientDescent:
    """Softmax regression fitted to the training split with 200 gradient descent steps.

    Runs full-batch by default, or cycles through the mini-batches given by ``batch_by_path``.
    """

    def __init__(self, vectors, balanced, batch_by_path=None):
        self.vectors = vectors
        paths, inputs, labels = self.part("training")
        self.classes = sorted(set(labels))
        self.targets = np.array(
            [[label == name for name in self.classes] for label in labels]
        )
        sample_weights = (
            self.targets @ (1 / self.targets.sum(0))
            if balanced
            else np.ones(len(labels))
        )
        layer = np.zeros((65, len(self.classes)))
        self.layers = []
        batch_ids = np.array(
            [batch_by_path[path] if batch_by_path else 0 for path in paths]
        )
        for step in range(200):
            in_batch = batch_ids == step % (batch_ids.max() + 1)
            errors = (
                brute_force.softmax(inputs @ layer) - self.targets
            ) * sample_weights[:, None]
            layer = layer - 0.01 * inputs[in_batch].T @ errors[in_batch] / (
                sample_weights.sum() * in_batch.mean()
            )
            self.layers.append(layer)

    def part(self, split):
        paths = [
            path for path in self.vectors if brute_force.stable_split(path) == split
        ]
        inputs = np.array([[*self.vectors[path], 1] for path in paths])
        return paths, inputs, [brute_force.label(path) for path in paths]

    def outcomes(self, split, step):
        paths, inputs, labels = self.part(split)
        for path, label, probs in zip(
            paths, labels, brute_force.softmax(inputs @ self.layers[step])
        ):
            predicted = {
                "prediction": self.classes[probs.argmax()],
                "probability": probs.max(),
            }
            yield dict(
                file_path=path,
                label=label,
                **predicted,
                correct=predicted["prediction"] == label,
            )

    def curve(self):
        _, inputs, _ = self.part("training")
        for step in (*range(0, 200, 10), 199):
            true_class_probs = brute_force.softmax(inputs @ self.layers[step])[
                self.targets
            ]
            yield {
                "step": step,
                "loss": -np.log(true_class_probs).mean(),
                "train_accuracy": share(
                    row["correct"] for row in self.outcomes("training", step)
                ),
                "validation_accuracy": share(
                    row["correct"] for row in self.outcomes("validation", step)
                ),
            }


def test_refresh_upserts_into_cache_copy_and_is_idempotent(spark, tables, tmp_path):
    inputs = [
        tables.path(name) for name in ("image_files", "feature_cache", "model_weights")
    ]
    expected = list(refreshed_vectors(tables))
    assert_rows(
        cache.refresh_cache(spark, *inputs, str(tmp_path)), expected, "file_path"
    )

    key = ("file_path", "model_version")
    before = index_by(tables.rows("feature_cache"), *key)
    after = index_by(rows(cache.get_cache_table(str(tmp_path)).read(spark)), *key)
    upserted_keys = {
        (row["file_path"], "v2") for row in expected if row["status"] != "kept"
    }
    assert after.keys() == before.keys() | upserted_keys
    assert all(
        after[key] == row for key, row in before.items() if key not in upserted_keys
    )

    expected_on_rerun = [{**row, "status": "kept"} for row in expected]
    assert_rows(
        cache.refresh_cache(spark, *inputs, str(tmp_path)),
        expected_on_rerun,
        "file_path",
    )


def test_training_curve_matches_reference(spark, tables):
    entries = current_cache_vectors(tables).items()
    reference = ReferenceGradientDescent(
        {p: v for p, v in entries if v and brute_force.label(p)}, balanced=False
    )
    assert_rows(
        retrain.softmax_training_curve(spark, tables.dir), reference.curve(), "step"
    )


def test_retraining_balances_class_weights_and_exports_usable_model(
    spark, tables, tmp_path, caplog
):
    reference = ReferenceGradientDescent(
        {row["file_path"]: row["vector"] for row in refreshed_vectors(tables)}, True
    )
    inputs = [
        tables.path(name) for name in ("image_files", "feature_cache", "model_weights")
    ]
    predictions = rows(
        retrain.retrain(
            spark, *inputs, str(tmp_path), retrain.RetrainSettings(batch_size=0)
        )
    )
    assert_rows(predictions, reference.outcomes("testing", 199), "file_path")
    assert share(row["correct"] for row in predictions) >= 0.4
    assert_rows(read_output_rows(spark, tmp_path / "curve"), reference.curve(), "step")
    misclassified = [row for row in predictions if not row["correct"]]
    assert_rows(
        read_output_rows(spark, tmp_path / "misclassified"), misclassified, "file_path"
    )
    assert read_output_lines(tmp_path / "labels") == reference.classes
    assert "too_few" in caplog.text

    ranked_df = labelling.label_pictures(
        spark, inputs[0], str(tmp_path / "model"), str(tmp_path)
    )
    assert ranked_df.count() == len(tables.pictures) * len(reference.classes)


def test_retraining_cycles_through_mini_batches_of_at_least_100(spark, tables):
    vectors = {row["file_path"]: row["vector"] for row in refreshed_vectors(tables)}
    paths = [
        (path,) for path in vectors if brute_force.stable_split(path) == "training"
    ]
    batched_df, _ = assign_random_batches(
        create_small_df(spark, paths, "path string"), ["path"], 100, seed=0
    )
    reference = ReferenceGradientDescent(
        vectors, True, dict(batched_df.select("path", "batch").collect())
    )
    predictions = rows(retrain.transfer_retrain_job(spark, tables.dir))
    assert_rows(predictions, reference.outcomes("testing", 199), "file_path")
    assert share(row["correct"] for row in predictions) >= 0.4


def test_retraining_with_augmentation_meets_accuracy_threshold(spark, tables):
    predictions = index_by(
        rows(retrain.transfer_retrain_distorted_job(spark, tables.dir)), "file_path"
    )
    test_paths = {
        path for path in tables.photos() if brute_force.stable_split(path) == "testing"
    }
    assert predictions.keys() == test_paths
    assert share(row["correct"] for row in predictions.values()) >= 0.4


def channel_means_onnx():
    """Return a hand-encoded ONNX model that averages each channel of a 3 x 8 x 6 input."""

    def message(*fields):
        def encode_field(field_number, value):
            if isinstance(value, int):
                return bytes([field_number << 3, value])
            return bytes([field_number << 3 | 2, len(value)]) + value

        return b"".join(encode_field(*field) for field in fields)

    def value_info(name, *dims):
        shape = message(*((1, message((1, dim))) for dim in dims))
        return message((1, name), (2, message((1, message((1, 1), (2, shape))))))

    node = message((1, b"x"), (2, b"y"), (4, b"GlobalAveragePool"))
    graph_io = (11, value_info(b"x", 1, 3, 8, 6)), (12, value_info(b"y", 1, 3, 1, 1))
    return message(
        (1, 8), (7, message((1, node), (2, b"g"), *graph_io)), (8, message((2, 13)))
    )


def test_retraining_with_onnx_model_and_no_cache(spark, tables, tmp_path):
    (tmp_path / "net.onnx").write_bytes(channel_means_onnx())
    images_path = tables.path("image_files")
    output = str(tmp_path / "out")
    paths = images_path, str(tmp_path / "no cache"), str(tmp_path / "net.onnx"), output
    predictions = rows(
        retrain.retrain(spark, *paths, retrain.RetrainSettings(steps=3), "means")
    )
    entries = index_by(rows(cache.get_cache_table(output).read(spark)), "file_path")
    for path in tables.photos():
        means = (
            brute_force.resize(tables.pictures[path], 8, 6).mean(axis=(0, 1)) / 127.5
            - 1
        )
        assert brute_force.parse_numbers(
            entries[path]["line"], ",", 3
        ) == pytest.approx(means, abs=1e-5)

    ranked_df = labelling.label_pictures(spark, images_path, f"{output}/model", output)
    top_ranked = index_by(rows(ranked_df.filter("rank_no = 1")), "file_path")
    assert predictions and all(
        top_ranked[r["file_path"]]["label"] == r["prediction"] for r in predictions
    )


def test_retraining_requires_at_least_two_labels(spark, tables, tmp_path):
    files = [
        row for row in tables.rows("image_files") if "/ring_aster/" in row["file_path"]
    ]
    single_label_tables = tables.replace(tmp_path, image_files=files)
    with pytest.raises(ValueError, match="two labels"):
        retrain.transfer_retrain_distorted_job(spark, single_label_tables.dir)


def test_label_rankings_match_reference(spark, tables):
    expected = [
        {"file_path": path, "label": label, "score": score, "rank_no": rank}
        for path, scores in tables.head_scores.items()
        for rank, (label, score) in enumerate(scores.items(), 1)
    ]
    assert_rows(
        labelling.label_images_job(spark, tables.dir), expected, "file_path", "label"
    )


def test_misclassified_photos_match_reference(spark, tables):
    expected = []
    for path, label in tables.photos().items():
        scores = tables.head_scores[path]
        prediction, score = next(iter(scores.items()))
        if prediction != label:
            prediction_fields = {
                "prediction": prediction,
                "score": score,
                "label_score": scores.get(label),
            }
            expected.append({"file_path": path, "label": label, **prediction_fields})
    assert_rows(
        labelling.misclassified_photos(spark, tables.dir), expected, "file_path"
    )


def test_class_search_matches_reference(spark, tables):
    request_counts = Counter(
        row["param_value"]
        for row in tables.sql(REQUEST_PARAMETERS)
        if (row["endpoint"], row["param_name"]) == ("search", "flowers")
    )
    expected, ranks = [], Counter()
    for record in sorted(tables.rows("lookup_docs"), key=itemgetter("record_id")):
        label = next(iter(tables.head_scores.get(record["url"], [None])))
        if record["collection_name"] == "images" and label in request_counts:
            ranks[label] += 1
            hit = {
                "record_id": record["record_id"],
                "url": record["url"],
                "label": label,
            }
            expected.append(
                {**hit, "rank_no": ranks[label], "n_requests": request_counts[label]}
            )
    assert_rows(labelling.class_search_job(spark, tables.dir), expected, "record_id")
