"""Tests for document metrics against a Python reference, and host filtering on synthetic data."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from sightloom.llm.host_rules import METRIC_COLUMNS, apply_quality_rules, fit_beta_prior
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_partitioned_df,
    prose,
    words,
)
from tests.support import group, index_by, rows

SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"


def reference_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    values = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return dict(
        zip(METRIC_COLUMNS, values),
        base_failed=len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_quality_metrics_and_rule_thresholds(spark):
    unique_words = [f"w{n}" for n in range(100)]
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("ab#\n", k=n)) for n in range(40)),
    ]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    texts += [
        " ".join(tokens)
        for tokens in [
            *boundary_cases,
            [*unique_words[:59], "#" * 6],
            [*unique_words[:59], "#" * 7],
        ]
    ]
    docs_df = make_partitioned_df(
        spark,
        [(n, text, None) for n, text in enumerate(texts)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    actual = index_by(rows(apply_quality_rules(docs_df)), "doc_id")
    for doc_id, text in enumerate(texts):
        assert reference_measures(text).items() <= actual[doc_id].items()
    boundary_rows = [actual[doc_id] for doc_id in range(len(texts) - 6, len(texts))]
    expected_failures = [["too_short"], [], [], ["repeated_words"], [], ["symbols"]]
    assert [(row["failed_rules"], row["kept"]) for row in boundary_rows] == [
        (r, not r) for r in expected_failures
    ]


@pytest.mark.usefixtures("as_if_large")
def test_drops_valid_pages_of_low_quality_host_unless_host_is_small(spark):
    page_counts = {f"site{n}.example": (40 - n, n) for n in range(1, 13)}
    page_counts |= {
        "https://WWW.Spam.example:80/a?b": (3, 20),
        "spam.example": (1, 10),
        " ": (1, 30),
    }
    page_counts |= {"tiny.example": (1, 2)}
    pages = [
        (1, text, source)
        for source, (n_valid, n_invalid) in page_counts.items()
        for text in [prose(0)] * n_valid + ["too short"] * n_invalid
    ]
    rows_by_host = group(
        rows(
            apply_quality_rules(
                make_partitioned_df(spark, pages, SOURCED_DOCUMENT_SCHEMA)
            )
        ),
        "host",
    )
    kept_counts = {
        host: sum(row["kept"] for row in host_rows)
        for host, host_rows in rows_by_host.items()
    }
    expected_site_counts = {f"site{n}.example": 40 - n for n in range(1, 13)}
    assert kept_counts == {
        **expected_site_counts,
        "spam.example": 0,
        "tiny.example": 1,
        None: 1,
    }
    assert 0.2 < rows_by_host["tiny.example"][0]["host_rate"] < 0.5


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    host_sizes = rng.integers(1, 200, 4000)
    counts = zip(host_sizes, rng.binomial(host_sizes, rng.beta(3, 12, len(host_sizes))))
    prior = fit_beta_prior(
        make_partitioned_df(spark, counts, "n_docs bigint, n_failed bigint")
    )
    assert prior == pytest.approx((3, 12), rel=0.1)
