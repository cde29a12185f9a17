"""Tests for clustering, regression and tree models on numeric text files."""

import math

import numpy as np
import pytest

from sightloom.operators.arrow import create_small_df
from sightloom.operators.classifiers import (
    TREE_GRID,
    Classifier,
    predict_at_depth,
    fit_forest,
    fit_tree,
)
from sightloom.operators.regression import reduce_least_squares
from sightloom.plans.numeric import classification, clustering, ingest, regression
from sightloom.plans.numeric.sql import PARSED_LINES
from sightloom.sources.text_files import (
    LAYOUTS,
    LINE_KEYS,
    read_numbered_lines,
    parse_valid_lines,
)
from tests import brute_force
from tests.support import assert_rows, group, index_by, rows, share, read_output_rows


@pytest.fixture(scope="module")
def parsed(tables):
    """Return the valid parsed lines, grouped by dataset."""
    return group(tables.sql(f"SELECT * FROM {PARSED_LINES} WHERE ok"), "dataset")


def column_to_matrix(lines, column="features"):
    return np.array([line[column] for line in lines])


def collect_in_line_order(df, lines):
    """Collect ``df`` in the order of ``lines``, asserting exactly one row per line."""
    by_line = index_by(rows(df), *LINE_KEYS)
    assert len(by_line) == len(lines)
    return [by_line[line["file_path"], line["line_no"]] for line in lines]


def test_points_are_assigned_to_nearest_of_two_converged_centres(
    spark, tables, parsed, tmp_path
):
    points = column_to_matrix(parsed["points"])
    result_df = clustering.cluster_points(
        spark, tables.path("text_lines"), str(tmp_path)
    )
    actual = collect_in_line_order(result_df, parsed["points"])
    centres = np.unique(column_to_matrix(actual, "center"), axis=0)
    clusters, distances = brute_force.nearest(points, centres)
    assert len(centres) == 2
    assert np.array_equal(column_to_matrix(actual, "cluster"), clusters)
    assert np.allclose(column_to_matrix(actual, "sq_dist"), distances)
    updated_centres = brute_force.update_centroids(points, clusters, centres)
    assert (
        brute_force.nearest(points, updated_centres)[1].sum() > 0.99 * distances.sum()
    )
    assert read_output_rows(spark, tmp_path / "cost")[0]["cost"] == pytest.approx(
        distances.sum()
    )


def test_gradient_descent_matches_100_full_batch_iterations(spark, tables, parsed):
    x = column_to_matrix(parsed["regression"])
    y = column_to_matrix(parsed["regression"], "label")
    actual = collect_in_line_order(
        regression.linear_descent_job(spark, tables.dir), parsed["regression"]
    )
    is_train = column_to_matrix(actual, "split") == "train"
    weights = np.zeros(8)
    assert abs(is_train.sum() - 0.95 * len(x)) < 5 * math.sqrt(0.0475 * len(x))
    for step in range(1, 101):
        gradient = (
            x[is_train].T @ (x[is_train] @ weights - y[is_train]) / is_train.sum()
        )
        weights -= 1e-8 / math.sqrt(step) * gradient
    squared_errors = (x @ weights - y) ** 2
    mse = np.where(
        is_train, squared_errors[is_train].mean(), squared_errors[~is_train].mean()
    )
    assert np.allclose(
        column_to_matrix(actual, "prediction"), x @ weights, rtol=1e-9, atol=0
    )
    assert np.allclose(column_to_matrix(actual, "mse"), mse, rtol=1e-9, atol=0)


def test_least_squares_matches_numpy_solution(spark, tables, parsed):
    x = column_to_matrix(parsed["regression"])
    y = column_to_matrix(parsed["regression"], "label")
    weights, (sse,), *_ = np.linalg.lstsq(x, y)
    expected = [
        {"feature_no": feature_no, "weight": weight, "n": len(x), "mse": sse / len(x)}
        for feature_no, weight in enumerate(weights)
    ]
    assert_rows(
        regression.linear_least_squares(spark, tables.dir), expected, "feature_no"
    )


def test_least_squares_handles_badly_scaled_collinear_and_zero_features(spark):
    a, b = np.random.default_rng(1).normal(size=(2, 50))
    x = np.column_stack([a * 1e-9, b * 1e9, b * 1e9, a * 0])
    y = 3 * a + b
    points_df = create_small_df(
        spark, zip(y, x), "label double, features array<double>"
    )
    assert np.allclose(x @ reduce_least_squares(points_df.repartition(7), 4).solve(), y)


def test_empty_input_returns_no_rows(spark, tables, tmp_path):
    empty_data_dir = tables.replace(tmp_path, text_lines=[]).dir
    queries = (
        regression.linear_least_squares,
        regression.linear_descent_job,
        classification.naive_bayes_scores,
    )
    assert [query(spark, empty_data_dir).count() for query in queries] == [0, 0, 0]


def test_random_split_ratio_holds_for_every_label(spark, tables, parsed):
    actual = collect_in_line_order(
        classification.random_split(spark, tables.dir), parsed["descriptors_train"]
    )
    for lines in (actual, *group(actual, "label").values()):
        error = share(line["split"] == "train" for line in lines) - 0.7
        assert abs(error) < 5 * math.sqrt(0.21 / len(lines))


@pytest.mark.parametrize("learner", classification.LEARNERS)
def test_images_are_classified_by_descriptor_majority_vote(
    spark, tables, parsed, tmp_path, learner
):
    lines_path = tables.path("text_lines")
    actual = rows(
        classification.vote_on_pictures(
            spark, lines_path, lines_path, str(tmp_path), learner
        )
    )
    rows_by_image = group(actual, "file_path", "label")
    descriptors = parsed["descriptors_test"]
    assert rows_by_image.keys() == group(descriptors, "file_path", "label").keys()
    for key, image_descriptors in group(descriptors, "file_path", "label").items():
        votes = {row["class_id"]: row["votes"] for row in rows_by_image[key]}
        assert sorted(votes) == [0, 1, 2] and sum(votes.values()) == len(
            image_descriptors
        )
        for row in rows_by_image[key]:
            assert (row["n"], row["pct"]) == (
                len(image_descriptors),
                100 * row["votes"] / len(image_descriptors),
            )
            assert row["winner"] == max(
                votes, key=lambda class_id: (votes[class_id], class_id)
            )
    assert sum(r["votes"] for r in actual if r["class_id"] == r["label"]) >= 0.6 * len(
        descriptors
    )
    assert sum(
        cell["n"] for cell in read_output_rows(spark, tmp_path / "confusion_matrix")
    ) == len(rows_by_image)


def test_grid_search_saves_first_model_with_fewest_errors(
    spark, tables, parsed, tmp_path
):
    result_df = classification.search_tree_grid(
        spark, tables.path("text_lines"), str(tmp_path)
    )
    trials = index_by(rows(result_df), "impurity", "max_depth")
    best_params = min(TREE_GRID, key=lambda params: trials[params]["errors"])
    assert [params for params in TREE_GRID if trials[params]["best"]] == [best_params]
    assert trials[best_params]["error_rate"] <= 0.4
    holdout_count = (
        classification.random_split(spark, tables.dir).filter("split = 'test'").count()
    )
    confusion = group(
        read_output_rows(spark, tmp_path / "trial_confusion"), "impurity", "max_depth"
    )
    for params, trial in trials.items():
        assert (trial["n"], trial["n_valid"]) == (
            len(parsed["descriptors_train"]),
            holdout_count,
        )
        error_counts = (
            cell["n"]
            for cell in confusion[params]
            if cell["label"] != cell["prediction"]
        )
        assert sum(error_counts) == trial["errors"]
    saved_model = Classifier.load(spark, str(tmp_path / "model")).model
    assert (saved_model.getImpurity(), saved_model.getMaxDepth()) == best_params


def test_forest_predictions_are_unchanged_by_repartitioning_and_reloading(
    spark, tmp_path
):
    x = np.random.default_rng(2).normal(size=(200, 4))
    labels = np.where(x[:, 0] + x[:, 1] > 0, " b", "a").tolist()
    schema = "id int, label string, features array<double>"
    train_df = create_small_df(spark, zip(range(200), labels, x), schema)
    fit_forest(train_df.repartition(5), ["id"]).save(spark, str(tmp_path))
    expected = rows(Classifier.load(spark, str(tmp_path)).predict(train_df))
    assert_rows(fit_forest(train_df, ["id"]).predict(train_df), expected, "id")
    assert {row["score"] for row in expected} <= {3, 4, 5}


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_truncated_deep_tree_matches_shallow_tree(spark, impurity):
    x = np.random.default_rng(3).normal(size=(600, 5))
    labels = (x[:, :3] + x[:, 2:] ** 2).argmax(axis=1)
    schema = "id int, label int, features array<double>"
    train_df = create_small_df(spark, zip(range(600), labels, x), schema)
    shallow, deep = (fit_tree(train_df, ["id"], impurity, depth) for depth in (3, 6))
    predictions = rows(
        shallow.predict(train_df).withColumn("top", predict_at_depth(deep.model, 3))
    )
    assert all(row["top"] == row["prediction"] for row in predictions)


def test_tree_fits_single_class_data(spark):
    train_df = create_small_df(
        spark, [(7, [0.0]), (7, [1.0])], "label int, features array<double>"
    )
    predictions_df = fit_tree(train_df, ["features"]).predict(train_df)
    assert [row["prediction"] for row in rows(predictions_df)] == [7, 7]


def test_ingest_round_trips_exports_and_resumes(spark, tmp_path):
    # The malformed lines are synthetic.
    files = {
        "points/a b.txt": "1 2e-7 3.25 \n1  2 3\n",
        "regression/deep/b.txt": "\n10," + "0.1 " * 8,
        "descriptors_test/c.txt": "2," + "7 " * 128,
        "notes/d.txt": "1 2 3\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text(text)
    output = tmp_path / "out"
    lines = rows(ingest.ingest_vector_files(spark, str(tmp_path / "in"), str(output)))
    valid_lines = index_by([line for line in lines if line["ok"]], "dataset")
    assert len(lines) == 5 and valid_lines["points"]["features"] == [1, 2e-7, 3.25]
    quarantined = index_by(
        read_output_rows(spark, output / "quarantine/lines"), *LINE_KEYS
    )
    assert quarantined.keys() == {("points/a b.txt", 2), ("regression/deep/b.txt", 1)}
    for dataset, line in valid_lines.items():
        exported_df = read_numbered_lines(
            spark, str(output / f"text/v00001/dataset={dataset}")
        )
        (reparsed,) = rows(parse_valid_lines(exported_df, LAYOUTS[dataset]))
        assert (reparsed["label"], reparsed["features"]) == (
            line["label"],
            line["features"],
        )

    (output / "points/v00001/_SUCCESS").unlink()
    ingest.ingest_vector_files(spark, str(tmp_path / "in"), str(output))
    assert list(output.rglob("v00002")) == [output / "points/v00002"]
