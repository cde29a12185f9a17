"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    when,
)

from sightloom.operators.joins import lookup_join
from sightloom.session import pin


def spanning_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns; nodes with only self-loops are omitted. The algorithm alternates
    small-star and large-star steps (Kiveris et al., 2014), so even long chains converge in few
    iterations and the edge count never grows. Neighbours are aggregated to their minimum, never
    collected into adjacency lists.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = pin(
        edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    )
    converged = edges.isEmpty()
    while not converged:
        small_star_edges = lookup_join(
            edges, _min_neighbours(edges, "high"), ["high"]
        ).select(
            when(low == parent, high).otherwise(low).alias("high"),
            parent.alias("low"),
            (low != parent).alias("moved"),
        )
        edges = pin(
            lookup_join(
                small_star_edges,
                _min_neighbours(small_star_edges, "low"),
                ["low"],
                "left",
            )
            .groupBy(high, coalesce(parent, low).alias("low"))
            .agg(bool_or(col("moved") | parent.isNotNull()).alias("moved"))
        )
        converged = edges.filter("moved").isEmpty()
    return edges.select(
        explode(array(high, low)).alias("node"), low.alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("parent"))
