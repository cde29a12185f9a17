"""Test the CRF against brute-force enumeration and the toxicity tagger on synthetic insults."""

from itertools import product
from random import Random

import numpy as np
import pytest

from sightloom.llm import toxicity
from sightloom.llm.chain import LinearChainCRF
from sightloom.llm.labelled import SampleLimits, sample_labelled_documents
from tests.llm.corpus import make_partitioned_df, prose
from tests.support import rows

RNG = np.random.default_rng(0)
INSULTS = ["grubnik", "grubnaz", "snörk", "vexpox"]
FEATURES = RNG.integers(6, size=(2, 9))
FIRSTS = np.isin(np.arange(9), [0, 5, 6])
TAG_SEQUENCES = np.array(list(product([False, True], repeat=9)))


def tag_sequence_probabilities(weights):
    adjacent_pairs = (TAG_SEQUENCES[:, :-1] & TAG_SEQUENCES[:, 1:] & ~FIRSTS[1:]).sum(
        axis=1
    )
    potentials = np.exp(
        TAG_SEQUENCES @ (weights[FEATURES].sum(axis=0) + weights[-2])
        + adjacent_pairs * weights[-1]
    )
    return potentials / potentials.sum()


def make_toxic_text(seed):
    rng = Random(seed)
    words = prose(seed, 40).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def run_tagger(spark, tagger, texts):
    scored = rows(
        toxicity.score_toxicity(
            make_partitioned_df(spark, enumerate(texts)), tagger
        ).orderBy("doc_id")
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored)
    span_texts = [
        [row["text"][s["start"] : s["end"]] for s in row["toxic_spans"]]
        for row in scored
    ]
    return [row["score"] for row in scored], span_texts


def test_marginals_match_brute_force_enumeration():
    weights = RNG.normal(0, 2, 8)
    unary, pairwise = LinearChainCRF(weights).marginals(FEATURES, FIRSTS)
    probabilities = tag_sequence_probabilities(weights)
    assert unary == pytest.approx(probabilities @ TAG_SEQUENCES)
    assert pairwise == pytest.approx(
        probabilities @ (TAG_SEQUENCES[:, :-1] & TAG_SEQUENCES[:, 1:] & ~FIRSTS[1:])
    )


def test_gradient_matches_finite_differences():
    weights = RNG.normal(0, 1, 8)
    sequence_index = 0b011011101

    def log_likelihood(delta):
        return np.log(tag_sequence_probabilities(weights + delta)[sequence_index])

    expected = [
        (log_likelihood(delta) - log_likelihood(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(8)
    ]
    actual = LinearChainCRF(weights).gradient(
        FEATURES, FIRSTS, TAG_SEQUENCES[sequence_index]
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_learns_spans_from_document_labels_despite_toxic_near_duplicates(spark):
    examples = [
        (make_toxic_text(n), 1) if n % 6 == 0 else (prose(n, 40), 0) for n in range(240)
    ]
    examples += [(f"{make_toxic_text(999)} harmless {n}", 1) for n in range(100)] + [
        (None, 1),
        ("x", None),
    ]
    docs_df = make_partitioned_df(
        spark, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    labels_df = make_partitioned_df(
        spark,
        [(n, toxic) for n, (_, toxic) in enumerate(examples)],
        "doc_id int, toxic int",
    )
    unseen_texts = [
        "😀 Grubnik, SNÖRK! anan vexpox",
        "harmless harmless",
        prose(5000, 30_000),
        "",
        None,
    ]
    scores, spans = run_tagger(
        spark, toxicity.fit_on_documents(docs_df, labels_df), unseen_texts
    )
    assert spans == [["Grubnik, SNÖRK", "vexpox"], [], [], [], []]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.05 and scores[3:] == [0, 0]


def test_held_out_marginals_for_pooling_do_not_leak_memorized_tags():
    # Each word has a unique feature, so the CRF can memorize tags but cannot generalize.
    words = np.arange(400)
    features = words[None]
    is_first = words % 10 == 0
    tags = words % 30 == 0
    assert (
        LinearChainCRF.fit(features, is_first, tags, 400)
        .marginals(features, is_first)[0][tags]
        .min()
        > 0.8
    )
    assert toxicity._held_out_marginals(features, is_first, tags).max() < 0.2


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    spans_by_prefix = {"you potato ": [(4, 10)], "a potato ": [], "you there ": []}
    prefixes = list(spans_by_prefix) * 30
    docs_df = make_partitioned_df(
        spark, [(n, prefix + prose(n, 8)) for n, prefix in enumerate(prefixes)]
    )
    schema = "doc_id bigint, spans array<struct<start int, end int>>"
    labels_df = make_partitioned_df(
        spark,
        [(n, spans_by_prefix[prefix]) for n, prefix in enumerate(prefixes)],
        schema,
    )
    _, spans = run_tagger(
        spark,
        toxicity.fit_on_spans(docs_df, labels_df),
        ["Oh you potato", "Eat a potato"],
    )
    assert spans == [["potato"], []]


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = [(n, prose(n, 1 + n % 50)) for n in range(200)] + [(0, prose(0, 1))] * 100
    labels_df = make_partitioned_df(
        spark, [(n, n % 2) for n in range(150)] + [(0, 1)], "doc_id bigint, toxic int"
    )
    byte_limited, repartitioned, row_limited = (
        sample_labelled_documents(
            make_partitioned_df(spark, docs, parts=n_partitions),
            labels_df,
            "toxic",
            limits,
        )
        for n_partitions, limits in [
            (1, SampleLimits(99, 3000)),
            (5, SampleLimits(99, 3000)),
            (1, SampleLimits(7)),
        ]
    )
    texts = byte_limited["text"].to_pylist()
    assert (
        byte_limited == repartitioned
        and len(row_limited) == 7
        and len(set(texts)) == len(texts)
    )
    assert 2500 < len("".join(texts).encode()) <= 3000
