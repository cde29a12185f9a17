"""Tests that sequence packing preserves tokens, respects harmonic size classes and is efficient."""

from collections import Counter

import pytest

from sightloom.llm.packing import pack_documents, piece_lengths
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_partitioned_df,
    prose,
    unpack,
)
from tests.support import physical_plan, rows


@pytest.mark.parametrize("capacity", [1, 100, 4096])
def test_piece_lengths_sum_to_document_length(capacity):
    for n_tokens in range(1, 2 * capacity + 50):
        lengths = list(piece_lengths(n_tokens, capacity, 0.01))
        assert sum(lengths) == n_tokens and all(
            0 < length <= capacity for length in lengths
        )
        assert len(list(piece_lengths(n_tokens, capacity, 1))) == -(
            -n_tokens // capacity
        )


def test_packs_each_token_exactly_once_in_matching_size_class(
    spark, word_path, word_ids
):
    docs = [*EDGE_CASE_DOCUMENTS, *[(5, "twice")] * 2, (None, "nameless")]
    docs += [(n, prose(n, n % 300)) for n in range(1000, 1600)]
    docs_df = make_partitioned_df(
        spark, [(*doc, "x") for doc in docs], f"{DOCUMENT_SCHEMA}, row_no string"
    )
    sequences = rows(pack_documents(docs_df, word_path, end_id=2, capacity=512))
    packed_tokens = Counter()
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids, pieces, offset = unpack(sequence["token_ids"]), sequence["pieces"], 0
        for piece in pieces:
            assert piece["offset"] == offset and piece["length"] > 0
            piece_tokens = enumerate(
                ids[offset : offset + piece["length"]], piece["start"]
            )
            packed_tokens.update(
                (piece["doc_id"], piece["doc_tokens"], *entry) for entry in piece_tokens
            )
            offset += piece["length"]
        assert offset == len(ids) == sequence["n_tokens"] <= 512
        if sequence["size_class"]:
            assert {512 // piece["length"] for piece in pieces} == {
                sequence["size_class"]
            }
            assert len(pieces) == sequence["size_class"]
        else:
            assert len(ids).bit_count() == 1

    encoded_docs = [(doc_id, [*word_ids(text), 2]) for doc_id, text in docs]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded_docs
        for entry in enumerate(ids)
    )
    harmonic_bin_sizes = [
        sequence["n_tokens"] for sequence in sequences if sequence["size_class"]
    ]
    assert (
        sum(harmonic_bin_sizes)
        > 0.98 * 512 * len(harmonic_bin_sizes)
        > 0.9 * packed_tokens.total()
    )


def test_avoids_shuffle_and_returns_no_sequences_for_empty_input(spark, word_path):
    packed_df = pack_documents(
        spark.range(0).selectExpr("id doc_id", "'' text"), word_path, end_id=2
    )
    assert "Exchange" not in physical_plan(packed_df) and packed_df.count() == 0
