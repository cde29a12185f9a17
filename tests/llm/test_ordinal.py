"""Tests for cumulative-link ordinal regression on synthetic ratings."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sightloom.llm import ordinal
from tests.llm.corpus import make_partitioned_df, prose
from tests.support import rows, share

GRADES = [1, 2, 3, 5]


def make_graded_text(seed):
    """Generate text in which lower grades have more words replaced by noise tokens."""
    rng = Random(seed)
    noise_rate = 0.2 * (3 - seed % 4)
    return " ".join(
        "$$$" if rng.random() < noise_rate else word
        for word in prose(-seed, 150).split()
    )


def test_gradient_matches_finite_differences():
    rng, n_weights = np.random.default_rng(0), 6
    features = ordinal.SparseFeatures(
        np.arange(24) // 3, rng.integers(6, size=24), rng.random(24)
    )
    params = rng.normal(size=n_weights + 3)

    def evaluate(delta):
        return ordinal.penalised_loss(
            params + delta, features, np.arange(8) % 4, n_weights, 0.3
        )

    expected = [
        (evaluate(delta)[0] - evaluate(-delta)[0]) / 2e-6 for delta in 1e-6 * np.eye(9)
    ]
    assert evaluate(0)[1] == pytest.approx(expected, abs=1e-6)


def test_predicts_grades_of_held_out_documents(spark):
    texts = [make_graded_text(n) for n in range(400)]
    docs_df = make_partitioned_df(spark, enumerate(texts))
    ratings_df = make_partitioned_df(
        spark, [(n, GRADES[n % 4]) for n in range(300)], "doc_id bigint, grade int"
    )
    model = ordinal.fit_ordinal(docs_df, ratings_df)
    assert model.grades.tolist() == GRADES and (np.diff(model.thresholds) > 0).all()

    graded_rows = rows(
        ordinal.grade_documents(docs_df.filter("doc_id >= 300"), model, 3).orderBy(
            "doc_id"
        )
    )
    grade_probs = -np.diff(model.tails(pa.array(texts[300:])), append=0)
    assert [row["expected_grade"] for row in graded_rows] == pytest.approx(
        grade_probs @ GRADES
    )
    assert [row["tail_probability"] for row in graded_rows] == pytest.approx(
        grade_probs[:, 2:].sum(axis=1)
    )
    assert (
        share(row["kept"] == (GRADES[row["doc_id"] % 4] >= 3) for row in graded_rows)
        >= 0.95
    )
    assert (
        np.mean(
            [
                abs(row["expected_grade"] - GRADES[row["doc_id"] % 4])
                for row in graded_rows
            ]
        )
        < 0.3
    )


def test_single_training_grade_is_always_predicted(spark):
    docs_df = make_partitioned_df(spark, [(1, "a"), (2, None)])
    model = ordinal.fit_ordinal(
        docs_df,
        make_partitioned_df(spark, [(1, 4), (2, None)], "doc_id bigint, grade int"),
    )
    graded_df = ordinal.grade_documents(docs_df, model, min_grade=5, keep=[])
    assert [tuple(row) for row in graded_df.collect()] == [(4.0, 0.0, False)] * 2
