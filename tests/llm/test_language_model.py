"""Tests for context-mixing model normalisation and training, and for the unigram baseline."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sightloom.llm import context_mixing, context_table
from sightloom.llm.context_mixing import MixingModel, counts_by_order, extract_windows
from sightloom.llm.context_table import fit_context_table
from sightloom.llm.language_model import fit_language_model, score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_partitioned_df,
    prose,
    prose_entropy,
    words,
)
from tests.support import rows

TRAINING_DOCS = [(n, prose(n, 200)) for n in range(100, 200)]
BITS = 16


def reference_windows(text):
    history = b"\n"
    for byte in (
        "".join(f"{word} " for word in words(text, lower=True)) + "\n"
    ).encode():
        yield int.from_bytes(history[-5:] + bytes([byte]))
        history += bytes([byte])


def reference_baseline(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    n_tokens = counts.total()

    def compute_metrics(text):
        token_counts = [counts[token] for token in [*words(text, lower=True), None]]
        score = sum(
            math.log10((c + 0.5) / (n_tokens + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        return [
            len(token_counts),
            sum(c > 0 for c in token_counts),
            n_tokens,
            pytest.approx(score, abs=1e-6),
        ]

    return compute_metrics


def get_baseline_metrics(row):
    return [row[name] for name in ("n_tokens", "n_known", "train_tokens", "base_score")]


def collect_model(table):
    windows, counts = np.array(table.counts.collect()).T
    return MixingModel(
        counts_by_order(windows.astype(np.uint64), counts), table.weights
    )


def get_ngram_counts(model):
    return [
        dict(zip(counts.cases.tolist(), counts.amounts.tolist()))
        for counts in model.counts
    ]


def code_lengths(model, texts):
    windows, sizes = extract_windows(pa.array(texts))
    return (
        np.bincount(np.repeat(range(len(texts)), sizes), model.window_bits(windows)),
        sizes,
    )


@pytest.fixture(scope="module")
def model(spark):
    return collect_model(fit_context_table(make_partitioned_df(spark, TRAINING_DOCS)))


def test_windows_do_not_cross_document_boundaries():
    texts = ["", *EDGE_CASE_TEXTS[1:-1], ""]
    expected = [list(reference_windows(text)) for text in texts]
    windows, sizes = extract_windows(pa.array(texts))
    assert windows.tolist() == sum(expected, []) and sizes.tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("context", [b"\n", b"an ", b" berf", b"\xff\x00?"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = np.arange(256, dtype=np.uint64) + (int.from_bytes(context) << 8)
    assert np.exp2(-model.window_bits(windows)).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_code_length_is_near_entropy_and_beats_untrained_weights(model):
    text = prose(7, 3000)
    bits, sizes = code_lengths(
        model, [text, "".join(Random(0).sample(text, len(text)))]
    )
    assert bits[0] / sizes[0] < 1.6 < 5 < bits[1] / sizes[1]
    assert bits[0] == pytest.approx(
        model.window_bits(np.fromiter(reference_windows(text), "u8")).sum()
    )
    assert 1 < bits[0] / prose_entropy(3000) < 1.06
    default_weights_model = MixingModel(model.counts, MixingModel.untrained().weights)
    assert bits[0] < code_lengths(default_weights_model, [text])[0][0]


def test_ngram_counts_are_exact_regardless_of_partitioning(spark, model):
    windows = [
        window for _, text in TRAINING_DOCS for window in reference_windows(text)
    ]
    expected = [
        Counter(window % 256**order for window in windows) for order in range(1, 7)
    ]
    assert get_ngram_counts(model) == expected
    assert (
        get_ngram_counts(
            collect_model(
                fit_context_table(make_partitioned_df(spark, TRAINING_DOCS, parts=3))
            )
        )
        == expected
    )


def test_bit_counts_match_reference(model):
    query_windows = [
        *reference_windows(prose(8)),
        *reference_windows("unseen \x00\x7f QQQ"),
    ]
    for order, (counts, ngram_counts) in enumerate(
        zip(model.counts, get_ngram_counts(model)), 1
    ):
        prefix_counts, query_ngrams = Counter(), [
            window % 256**order for window in query_windows
        ]
        for ngram, count in ngram_counts.items():
            prefix_counts.update({(shift, ngram >> shift): count for shift in range(8)})
        expected = [
            [
                [prefix_counts[n, ngram >> n & ~1 | bit] for n in range(7, -1, -1)]
                for ngram in query_ngrams
            ]
            for bit in (0, 1)
        ]
        assert (
            counts.zeros_and_ones(np.array(query_ngrams, np.uint64)).tolist()
            == expected
        )


def test_unseen_context_does_not_use_counts_from_other_contexts(spark):
    # Synthetic random letters produce many distinct contexts, none of which ends in a digit.
    rng = Random(0)
    training_docs = [
        (n, "".join(rng.choices("abcdefghijklmnop", k=2000))) for n in range(50)
    ]
    fitted_model = fit_language_model(make_partitioned_df(spark, training_docs), BITS)
    docs = [(n, "0" + "".join(rng.sample("123456789", 9))) for n in range(20)]
    scores = [
        row["score"]
        for row in rows(score_documents(make_partitioned_df(spark, docs), fitted_model))
    ]
    assert scores == pytest.approx(scores[:1] * len(docs))


def test_word_order_affects_score_when_words_share_a_suffix(spark):
    fluent = "walking home singing songs " * 20
    shuffled = "walking songs singing home " * 20
    fitted_model = fit_language_model(
        make_partitioned_df(spark, enumerate([fluent] * 20)), BITS
    )
    scored_rows = rows(
        score_documents(
            make_partitioned_df(spark, enumerate([fluent, shuffled])), fitted_model
        )
    )
    bits_per_byte = {row["text"]: row["bits_per_byte"] for row in scored_rows}
    assert bits_per_byte[fluent] < 0.05 < 1 < bits_per_byte[shuffled]


def test_large_counts_increment_without_precision_loss():
    windows, _ = extract_windows(pa.array(["one rare line"]))
    counts = counts_by_order(windows, np.full(len(windows), 1 << 40))
    high_count_model = MixingModel(counts, MixingModel.untrained().weights)
    high_count_model.learn(windows, np.zeros(len(high_count_model.weights)))
    assert [c.amounts.sum() for c in high_count_model.counts] == [
        ((1 << 40) + 1) * len(windows)
    ] * 6


def test_block_size_does_not_affect_counts_or_code_lengths(model, monkeypatch):
    def compute_counts_and_bits():
        texts = [prose(3, 500), "", prose(4)]
        new_model = MixingModel.untrained()
        new_model.learn(
            extract_windows(pa.array(texts))[0], np.zeros(len(new_model.weights))
        )
        return get_ngram_counts(new_model), code_lengths(model, texts)[0]

    counts, bits = compute_counts_and_bits()
    monkeypatch.setattr(context_mixing, "_BLOCK_WINDOWS", 50)
    block_counts, block_bits = compute_counts_and_bits()
    assert block_counts == counts and block_bits == pytest.approx(bits)


def test_starting_new_model_does_not_drop_chunks(monkeypatch):
    monkeypatch.setattr(context_mixing, "_WINDOWS_PER_MODEL", 10)
    chunks = (pa.array([text]) for text in ("abcd", "efgh", "ijkl"))
    models = [context_mixing.train_new_model(chunks)[0] for _ in range(2)]
    assert [[c.amounts.sum() for c in m.counts] for m in models] == [[12] * 6, [6] * 6]


@pytest.mark.parametrize("head_bits", [0, 8])
def test_scores_match_local_model_regardless_of_broadcast_size(
    spark, head_bits, monkeypatch
):
    fitted_model = fit_language_model(
        make_partitioned_df(spark, TRAINING_DOCS), head_bits
    )
    assert len(fitted_model.common_costs.windows) <= 1 << head_bits
    monkeypatch.setattr(context_table, "_SHARD_WINDOWS", 200)
    texts = [prose(5), "", prose(100, 200), "xy" * 5000]
    scored_rows = rows(
        score_documents(make_partitioned_df(spark, enumerate(texts)), fitted_model)
    )
    bits, _ = code_lengths(collect_model(fitted_model.mixing), texts)
    expected = dict(enumerate(-bits * math.log10(2)))
    assert {row["doc_id"]: row["score"] for row in scored_rows} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("max_common_tokens", [0, 100])
def test_baseline_matches_reference_regardless_of_broadcast_size(
    spark, max_common_tokens
):
    training_docs = TRAINING_DOCS + EDGE_CASE_DOCUMENTS[:6] + EDGE_CASE_DOCUMENTS[7:9]
    fitted_model = fit_language_model(
        make_partitioned_df(spark, training_docs), BITS, max_common_tokens
    )
    assert len(fitted_model.common) <= max_common_tokens + 1
    docs = [*EDGE_CASE_DOCUMENTS, *[(5, prose(5))] * 2, (5, "same id"), (None, "anan")]
    scored_rows = rows(score_documents(make_partitioned_df(spark, docs), fitted_model))
    baseline = reference_baseline(dict(training_docs).values())
    mixing_model = collect_model(fitted_model.mixing)
    assert len(scored_rows) == len(docs)
    for row in scored_rows:
        assert get_baseline_metrics(row) == baseline(row["text"])
        [bits], [size] = code_lengths(mixing_model, [row["text"] or ""])
        assert [row["score"], row["bits_per_byte"]] == pytest.approx(
            [-bits * math.log10(2), bits / size]
        )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    fitted_model = fit_language_model(make_partitioned_df(spark, []), BITS)
    [row] = rows(
        score_documents(make_partitioned_df(spark, [(1, "two words")]), fitted_model)
    )
    assert get_baseline_metrics(row) == [3, 0, 0, 0.0] and row[
        "bits_per_byte"
    ] == pytest.approx(8)
