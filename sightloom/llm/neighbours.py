"""Approximate nearest-neighbour search by Euclidean distance over sharded HNSW graphs.

Rows are sharded by id, so dense clusters and heavily duplicated vectors do not cause skew. Each
shard is stored as a row of flat arrays that can be written to and read from Parquet. A search sends
bounded blocks of queries to every shard and merges the per-shard results.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    sequence,
    size,
    zeroifnull,
)

from sightloom.functions.draws import uniform_index
from sightloom.llm.small_world import NO_NODE, HnswGraph
from sightloom.llm.texts import lengths_to_offsets
from sightloom.operators.arrow import to_matrix, tune_worker
from sightloom.operators.ordering import top_n
from sightloom.session import pin, ship_package

INDEX_SCHEMA = (
    "shard bigint, dimensions int, links int,"
    " vectors binary, neighbours binary, vec_ids binary, id_bounds binary"
)

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a graph and query vectors; returns node indices and squared distances, one row per query.
_SearchFn = Callable[[HnswGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


def partition_vectors(
    df: DataFrame, partition_rows: int, partition_col: str, seed: int = 0
) -> tuple[DataFrame, int]:
    """Assign valid vectors by id to partitions of about ``partition_rows`` rows.

    Returns the vectors and the partition count. Each ``vec_id`` has one row with a double-precision
    ``embedding``, its ``dimensions`` and its partition number in ``partition_col``. Null ids are
    dropped, as are vectors that are null, empty, all zero or contain a null or non-finite value.
    Duplicate ids are resolved by keeping the lexicographically smallest valid vector.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    valid_df = df.filter(is_valid).select(
        col("vec_id").cast("bigint").alias("vec_id"), vector
    )
    n_partitions = max(1, -(-valid_df.count() // partition_rows))
    partitioned_df = (
        valid_df.groupBy("vec_id")
        .agg(F.min(vector).cast("array<double>").alias("embedding"))
        .withColumn("dimensions", size(vector))
        .withColumn(
            partition_col, uniform_index(n_partitions, seed, partition_col, "vec_id")
        )
    )
    return partitioned_df, n_partitions


def build_index(
    df: DataFrame,
    shard_rows: int = 8192,
    links: int = 16,
    ef_construction: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Build an HNSW index of the valid vectors, in shards of about ``shard_rows`` rows.

    Identical vectors within a shard are deduplicated into one node that stores all their ids.
    Vectors of different dimensions get separate graphs and are never compared. The index is empty
    if no vector is valid. See ``partition_vectors`` for validation and duplicate id handling. Other
    columns are ignored.
    """
    if links < 2:
        raise ValueError("a node needs at least two links")
    ship_package(df.sparkSession)
    sharded_df, n_shards = partition_vectors(df, shard_rows, "shard", seed)

    def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tune_worker()
        ids = shard["vec_id"].to_numpy()
        matrix = to_matrix(shard["embedding"].combine_chunks())
        unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
        order = np.random.default_rng(seed).permutation(len(unique_vectors))
        nodes = np.argsort(order)[inverse.ravel()]
        graph = HnswGraph.build(unique_vectors[order], links, ef_construction)
        id_arrays = ids[np.lexsort((ids, nodes))], lengths_to_offsets(
            np.bincount(nodes)
        )
        buffers = (
            pa.scalar(array.tobytes())
            for array in (graph.vectors, graph.flatten(), *id_arrays)
        )
        values = chain(key[:2], [pa.scalar(links, pa.int32())], buffers)
        names = [field.split()[0] for field in INDEX_SCHEMA.split(",")]
        return pa.table([pa.repeat(value, 1) for value in values], names=names)

    # Shards are small but CPU-heavy, so give each its own task. Hash partitioning or size-based
    # coalescing could put two in the same one.
    assigned_df = sharded_df.withColumn("task", col("shard").cast("int"))
    shards = assigned_df.repartitionById(n_shards, "task").groupBy(
        "shard", "dimensions", "task"
    )
    return pin(shards.applyInArrow(build_shard, INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ef_search: int = 160,
    block_rows: int = 16384,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance. Ties are
    broken by the smaller ``vec_id``. A query with fewer than ``k`` candidates gets fewer rows. A
    larger ``ef_search`` improves recall. Each task processes about ``block_rows`` queries at a time.
    """
    return _search_and_merge(
        index,
        queries,
        k,
        block_rows,
        lambda graph, points: graph.search(points, 2 * k, ef_search),
    )


def exact_search(
    index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 16384
) -> DataFrame:
    """Run a brute-force version of ``search``, comparing each query with every indexed vector."""

    def scan(graph: HnswGraph, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes, distances = [], []
        for point in points:
            sq_distances = np.square(graph.vectors - point).sum(axis=1)
            nodes.append(np.argsort(sq_distances)[: 2 * k])
            distances.append(sq_distances[nodes[-1]])
        return np.array(nodes), np.array(distances)

    return _search_and_merge(index, queries, k, block_rows, scan)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in ``approx_df``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = exact_df.select(*join_keys).join(
        approx_df.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _search_and_merge(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int, search_fn: _SearchFn
) -> DataFrame:
    ship_package(index.sparkSession)
    blocks, n_blocks = partition_vectors(queries, block_rows, "block")
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0

    def search_block(shards: pa.Table, block: pa.Table) -> pa.Table:
        tune_worker()
        if not (len(shards) and len(block)):
            return _HITS_SCHEMA.empty_table()
        return _search_shard(shards.to_pylist()[0], block, k, search_fn)

    def explode_range(max_id: int) -> Column:
        return explode(sequence(lit(0), lit(max_id)).cast("array<bigint>"))

    group_keys = ["shard", "dimensions", "block"]
    hits = (
        index.withColumn("block", explode_range(n_blocks - 1))
        .groupBy(*group_keys)
        .cogroup(
            pin(blocks)
            .withColumn("shard", explode_range(max_shard_id))
            .groupBy(*group_keys)
        )
        .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
    )
    ranked_df = top_n(hits, k, ["score", "vec_id"], ["query_id"], "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _search_shard(
    shard: dict, block: pa.Table, k: int, search_fn: _SearchFn
) -> pa.Table:
    """Return the top ``k`` hits in one shard for each query."""
    vectors = np.frombuffer(shard["vectors"], "<f8").reshape(-1, shard["dimensions"])
    graph = HnswGraph.from_flat(
        vectors, np.frombuffer(shard["neighbours"], "<i4"), shard["links"]
    )
    ids, offsets = (
        np.frombuffer(shard[name], "<i8") for name in ("vec_ids", "id_bounds")
    )
    nodes, sq_distances = search_fn(
        graph, to_matrix(block["embedding"].combine_chunks())
    )

    rows, cols = np.nonzero(nodes != NO_NODE)
    nodes = nodes[rows, cols]
    scores = np.sqrt(sq_distances[rows, cols])
    # A node's ids are sorted, so only the first k, excluding the query's own, can be in the top k.
    counts = np.minimum(np.diff(offsets)[nodes], k + 1)
    index_in_node = np.arange(counts.sum()) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )
    vec_ids = ids[np.repeat(offsets[nodes], counts) + index_in_node]
    query_ids = np.repeat(block["vec_id"].to_numpy()[rows], counts)
    scores = np.repeat(scores, counts)

    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[(vec_ids != query_ids)[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_HITS_SCHEMA
    )
