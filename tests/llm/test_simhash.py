"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from sightloom.llm import simhash
from sightloom.llm.components import connected_components
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_partitioned_df,
    prose,
    words,
)


def reference_simhash(text):
    tokens = words(text, lower=True)
    shingles = (
        [tokens[i : i + 4] for i in range(max(1, len(tokens) - 3))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each ID to its smallest reachable ID by label propagation over all-pairs Hamming distances."""
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = ids
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, ids.max()).min(axis=1)
    ):
        labels = new_labels
    return dict(zip(fingerprints, labels.tolist()))


def test_edge_case_fingerprints_and_groups_match_reference(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (70, prose(9, 4000)),
        (60, prose(9, 4000) + " more"),
        (3, "a b c d e"),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    groups = reference_connected_components(fingerprints, 4)
    assert groups[70] == 60 and fingerprints[0] == 0
    docs += [(3, "a b c d e")]
    expected = [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id, _ in docs]
    df = make_partitioned_df(spark, [*docs, (None, "A b c d E")]).selectExpr(
        "*", "'x' as fingerprint"
    )
    actual = simhash.find_near_duplicate_groups(df).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter([*expected, (None, fingerprints[3], 3)])


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_groups_chains_and_dense_cluster_exactly(spark, max_distance):
    rng, values = Random(max_distance), []
    for _ in range(40):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            values.append(
                values[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
            )
    values += [values[0] ^ 1 << a ^ 1 << b for a, b in combinations(range(0, 64, 4), 2)]
    fingerprints = dict(zip(rng.sample(range(-999, 999), len(values)), values))
    signed_rows = zip(fingerprints, np.array(values, np.uint64).view(np.int64))
    df = make_partitioned_df(spark, signed_rows, "doc_id bigint, fingerprint bigint")
    actual = simhash.group_fingerprints(
        df, max_distance, bucket_variants=3000
    ).collect()
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_connected_components(fingerprints, max_distance)


def test_oversized_bucket_yields_same_edges_in_multiple_passes():
    fingerprints = np.array(
        [1 << a | 1 << a + 5 * step for a in range(40) for step in (1, 2)], np.uint64
    )
    single_pass, multi_pass = (
        simhash._link_bucket(fingerprints, 3, 5, 4, limit) for limit in (1 << 20, 500)
    )
    assert len(single_pass[0]) and np.array_equal(single_pass, multi_pass)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_chain_and_star_without_broadcast(spark):
    chain = Random(0).sample(range(12), 12)
    edges = [*pairwise(chain), *((500, n) for n in range(100, 200)), (7, 7), (900, 900)]
    roots = connected_components(
        make_partitioned_df(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = [(n, 0) for n in range(12)] + [(n, 100) for n in [*range(100, 200), 500]]
    assert sorted(map(tuple, roots)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    long_text, other_text = prose(9, 4000), prose(10)
    expected = [
        (1, long_text, "a"),
        (2, other_text, "b"),
        (2, "same id", "c"),
        (4, None, "d"),
        (None, "x", "e"),
    ]
    duplicates = [
        (3, f"{long_text} more", "f"),
        (2, other_text, "b"),
        (None, other_text, "g"),
        (5, " ", "h"),
    ]
    df = make_partitioned_df(
        spark, duplicates + expected, f"{DOCUMENT_SCHEMA}, leads string"
    )
    assert Counter(map(tuple, simhash.drop_near_duplicates(df).collect())) == Counter(
        expected
    )


def test_empty_input_produces_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_partitioned_df(spark, [])).count() == 0
    )
