"""Test that grammar compression is lossless and supports random access."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightloom.llm.grammar import Grammar
from sightloom.llm.token_store import (
    read_documents,
    read_token_range,
    write_token_store,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_partitioned_df,
    prose,
    unpack,
)
from tests.support import rows

RNG = np.random.default_rng(0)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(1, 40), st.data()
)
def test_any_range_expands_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32) * 9000
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        Grammar.compress(ids).expand(start, stop).tolist() == ids[start:stop].tolist()
    )


@pytest.mark.parametrize("alphabet", [50, 100_000])
def test_rules_compress_repeats_and_store_expansion_lengths(alphabet):
    passage = RNG.integers(alphabet, size=3000)
    ids = np.concatenate([RNG.permutation(alphabet), np.tile(passage, 100)]).astype(
        np.uint32
    )
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert len(grammar.symbols) < alphabet + 6000

    expansions = [[token] for token in grammar.terminals.tolist()]
    for (left, right), length in zip(grammar.rules, grammar.rule_lengths, strict=True):
        expansions.append(expansions[left] + expansions[right])
        assert len(expansions[-1]) == length
    assert [
        token for symbol in grammar.symbols for token in expansions[symbol]
    ] == ids.tolist()
    for start, stop in np.sort(RNG.integers(len(ids) + 1, size=(10, 2))):
        assert np.array_equal(grammar.expand(start, stop), ids[start:stop])


def test_documents_round_trip_in_id_order_across_partitions(
    spark, word_path, word_ids, tmp_path
):
    docs = [*EDGE_CASE_DOCUMENTS, *[(5, "twice")] * 2, (None, "nameless")]
    docs += [(n, prose(n)) for n in range(100, 160)]
    df = make_partitioned_df(
        spark, [(*doc, "x") for doc in docs], f"{DOCUMENT_SCHEMA}, part string"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_store(df, str(tmp_path), word_path, end_id=1, shard_tokens=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    expected, corpus = [], []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0])):
        ids = [*word_ids(text), 1]
        expected.append((doc_id, len(corpus), len(ids), ids))
        corpus += ids
    stored = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [(*row[:3], unpack(row.token_ids)) for row in stored] == expected

    range_rows = rows(
        read_token_range(spark, str(tmp_path), 77, len(corpus) - 900).orderBy("start")
    )
    assert [
        token for row in range_rows for token in unpack(row["token_ids"])
    ] == corpus[77:-900]


def test_empty_input_produces_empty_store(spark, word_path, tmp_path):
    write_token_store(
        make_partitioned_df(spark, []), str(tmp_path), word_path, end_id=1
    )
    assert read_documents(spark, str(tmp_path)).count() == 0
