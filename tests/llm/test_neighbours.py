"""Tests for sharded HNSW search against a brute-force k-NN reference."""

from operator import itemgetter

import numpy as np
import pytest

from sightloom.llm import neighbours
from sightloom.llm.small_world import NO_NODE, HnswGraph
from tests.llm.corpus import make_partitioned_df
from tests.support import assert_rows, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - vectors[query_id]).sum(axis=1))
        nearest = [
            n for n in np.lexsort((ids, distances))[: k + 1] if ids[n] != query_id
        ][:k]
        for rank, n in enumerate(nearest, 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": ids[n],
                "score": distances[n],
            }


def compute_recall(actual, expected):
    actual, expected = (
        set(map(itemgetter("query_id", "vec_id"), hits)) for hits in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_layers_shrink_and_every_node_has_incoming_and_outgoing_edges():
    graph = HnswGraph.build(
        np.random.default_rng(0).normal(size=(700, 8)), links=8, breadth=32
    )
    assert [layer.shape for layer in graph.layers] == [(700, 16), (87, 8), (10, 8)]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            adjacent = row[row != NO_NODE].tolist()
            assert (
                adjacent
                and node not in adjacent
                and len(set(adjacent)) == len(adjacent)
            )
    assert set(graph.layers[0].ravel()) >= set(range(700))


def test_recall_with_clusters_noise_and_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 32))
    matrix[1::3] = matrix[rng.integers(6, size=2000) * 3 + 2] + 0.01 * matrix[1::3]
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32)))
    vectors_df = make_partitioned_df(spark, vectors.items(), VECTOR_SCHEMA)
    neighbours.build_index(vectors_df, shard_rows=2000).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    indexed_ids = np.frombuffer(
        b"".join(row["vec_ids"] for row in rows(index_df)), "<i8"
    )
    assert sorted(indexed_ids) == list(vectors)

    expected = list(brute_force_knn(vectors, range(0, 6000, 50)))
    approx_df = neighbours.search(index_df, queries_df)
    exact_df = neighbours.exact_search(index_df, queries_df, 10, 50)
    assert_rows(exact_df, expected, "query_id", "rank")
    assert neighbours.recall(approx_df, exact_df) == pytest.approx(
        compute_recall(rows(approx_df), expected)
    )
    assert compute_recall(rows(approx_df), expected) >= 0.97


def test_handles_ties_duplicate_ids_and_invalid_vectors(spark):
    valid_vectors = {
        9: [1.0, 0.0],
        4: [1.0, 0.0],
        7: [0.0, 1.0],
        2: [0.0, -1.0],
        -3: [2.0**100, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    duplicates = [(9, [1.0, 0.0]), (9, [5.0, 5.0]), (None, [1.0, 0.0])]
    vectors_df = make_partitioned_df(
        spark,
        [*valid_vectors.items(), *enumerate(invalid_vectors, 20), *duplicates],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "'x' as shard", "'y' as score")
    result_df = neighbours.search(
        neighbours.build_index(vectors_df, shard_rows=2), vectors_df
    )
    assert_rows(
        result_df, brute_force_knn(valid_vectors, valid_vectors), "query_id", "rank"
    )


def test_each_shard_is_built_in_its_own_partition(spark):
    vectors_df = make_partitioned_df(
        spark, [(n, [1.0, float(n)]) for n in range(140)], VECTOR_SCHEMA
    )
    index_df = neighbours.build_index(vectors_df, shard_rows=20)
    shard_partitions = index_df.selectExpr("shard", "spark_partition_id()").collect()
    assert sorted(shard_partitions) == [(shard, shard) for shard in range(7)]


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = make_partitioned_df(spark, [], VECTOR_SCHEMA)
    non_empty_df = make_partitioned_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        neighbours.search(neighbours.build_index(empty_df), non_empty_df).count() == 0
    )
    assert (
        neighbours.search(neighbours.build_index(non_empty_df), empty_df).count() == 0
    )


def test_insertion_computes_few_distances_and_keeps_all_nodes_searchable(monkeypatch):
    distance_counts = []
    original_distances = HnswGraph._distances

    def spy_distances(graph, nodes, *queries):
        distance_counts.append(len(nodes))
        return original_distances(graph, nodes, *queries)

    monkeypatch.setattr(HnswGraph, "_distances", spy_distances)
    vectors = np.random.default_rng(2).normal(size=(6000, 4))
    graph = HnswGraph.build(vectors, links=8, breadth=24)
    assert 24 < sum(distance_counts) / len(vectors) < 300
    assert graph.search(vectors, 1, 24)[0].ravel().tolist() == list(range(len(vectors)))
