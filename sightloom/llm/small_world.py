"""A hierarchical navigable small-world (HNSW) graph over one shard (Malkov and Yashunin, 2018).

Nodes are expected in random order, and each layer contains the first ``1 / links`` of the nodes in
the layer below. Node 0 is therefore in every layer and is the entry point for every search.

Nodes are inserted in batches that are small relative to the current graph (Manohar et al., 2024),
so the searches in a batch can be vectorised together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Sentinel for an empty slot in a neighbour list or search result.
NO_NODE = -1

# Approximate limit on the number of array elements used in one step.
_MAX_VALUES_PER_STEP = 1 << 21

# Distances are computed in blocks of this many elements so that they fit in the CPU cache.
_CACHED_VALUES = 1 << 15

# Number of nearest unexpanded nodes that a search expands per step.
_EXPANSION_BATCH_SIZE = 4

# Each insert batch grows the graph by an eighth, capped at this many nodes.
_MAX_INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """Distinct vectors and per-layer adjacency lists (one row per node), bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, breadth: int) -> HnswGraph:
        """Build the graph, linking each node to ``links`` of its ``breadth`` nearest candidates.

        Links are added in both directions. A node keeps at most ``links`` neighbours, or twice as
        many in the bottom layer.
        """
        shapes = _layer_shapes(len(vectors), links)
        graph, n_inserted = (
            cls(vectors, [np.full(shape, NO_NODE, np.int32) for shape in shapes]),
            1,
        )
        while n_inserted < len(vectors):
            batch_size = min(
                1 + n_inserted // 8,
                _MAX_INSERT_BATCH_SIZE,
                graph._queries_at_once,
                len(vectors) - n_inserted,
            )
            batch = np.arange(n_inserted, n_inserted + batch_size)
            top_level = sum(n_inserted < len(layer) for layer in graph.layers) - 1
            # Search all layers before linking any, so no search visits a partially inserted node.
            layer_results = graph._descend(vectors[batch], top_level, breadth)
            for layer, (nodes, _) in zip(graph.layers, layer_results):
                new_nodes = batch[batch < len(layer)]
                candidates = np.hstack(
                    [
                        nodes[: len(new_nodes)],
                        _nearest_in_batch(vectors, new_nodes, links),
                    ]
                )
                _link_nodes(
                    vectors,
                    layer,
                    new_nodes,
                    _select_diverse_neighbours(vectors, new_nodes, candidates, links),
                )
            n_inserted += batch_size
        return graph

    def flatten(self) -> np.ndarray:
        """Concatenate the adjacency lists of all layers into one flat array."""
        return np.concatenate([layer.ravel() for layer in self.layers], dtype="<i4")

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, links: int
    ) -> HnswGraph:
        """Reconstruct a graph from the output of ``flatten``."""
        shapes = _layer_shapes(len(vectors), links)
        flat_layers = np.split(
            neighbours, np.cumsum([size * width for size, width in shapes])[:-1]
        )
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
        )

    def search(
        self, queries: np.ndarray, k: int, breadth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate ``k`` nearest nodes and their squared distances."""
        batches = np.array_split(queries, -(-len(queries) // self._queries_at_once))
        batch_results = (
            self._descend(batch, 0, max(k, breadth))[0] for batch in batches
        )
        top_k = [(nodes[:, :k], distances[:, :k]) for nodes, distances in batch_results]
        return tuple(map(np.concatenate, zip(*top_k)))

    @property
    def _queries_at_once(self) -> int:
        values_per_query = (
            _EXPANSION_BATCH_SIZE * self.layers[0].shape[1] * self.vectors.shape[1]
        )
        return max(
            1, _MAX_VALUES_PER_STEP // max(values_per_query, len(self.vectors) // 8)
        )

    def _descend(
        self, queries: np.ndarray, top_level: int, breadth: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ``breadth`` nearest nodes and distances found in layers 0 to ``top_level``."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        layer_results = [
            (
                entry_points,
                _squared_norms(self.vectors[entry_points] - queries[:, None]),
            )
        ]
        for level in reversed(range(len(self.layers))):
            beam_width = breadth if level <= top_level else _EXPANSION_BATCH_SIZE
            layer_results.insert(
                0,
                self._explore(
                    self.layers[level], queries, *layer_results[0], beam_width
                ),
            )
        return layer_results[: top_level + 1]

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        nodes: np.ndarray,
        distances: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search of one layer, keeping ``beam_width`` nodes per query."""
        rows = np.arange(len(queries))[:, None]
        padding = ((0, 0), (0, beam_width))
        nodes = np.pad(nodes, padding, constant_values=NO_NODE)[:, :beam_width]
        distances = np.pad(distances, padding, constant_values=np.inf)[:, :beam_width]
        # The extra last column is indexed by NO_NODE (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows, nodes] = visited[:, NO_NODE] = True
        in_frontier = nodes != NO_NODE
        while in_frontier.any():
            candidates = []
            for _ in range(_EXPANSION_BATCH_SIZE):
                nearest = in_frontier.argmax(axis=1, keepdims=True)
                neighbours = layer[nodes[rows, nearest][:, 0]]
                candidates.append(
                    np.where(
                        in_frontier[rows, nearest] & ~visited[rows, neighbours],
                        neighbours,
                        NO_NODE,
                    )
                )
                visited[rows, candidates[-1]], in_frontier[rows, nearest] = True, False
            candidates = np.hstack(candidates)
            valid_indices = np.nonzero(candidates != NO_NODE)
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[valid_indices] = self._distances(
                candidates[valid_indices], queries, valid_indices[0]
            )
            distances = np.hstack([distances, candidate_distances])
            top_indices = (
                rows,
                np.argsort(distances, axis=1, kind="stable")[:, :beam_width],
            )
            distances = distances[top_indices]
            nodes = np.hstack([nodes, candidates])[top_indices]
            in_frontier = np.hstack([in_frontier, candidates != NO_NODE])[top_indices]
        return nodes, distances

    def _distances(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each ``nodes[i]`` to ``queries[query_indices[i]]``."""
        distances = np.empty(len(nodes))
        block_size = max(1, _CACHED_VALUES // queries.shape[1])
        for start in range(0, len(nodes), block_size):
            differences = self.vectors.take(nodes[start : start + block_size], axis=0)
            differences -= queries.take(
                query_indices[start : start + block_size], axis=0
            )
            distances[start : start + block_size] = _squared_norms(differences)
        return distances


def _layer_shapes(n_nodes: int, links: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * links)]
    while (size := shapes[-1][0] // links) > 1:
        shapes.append((size, links))
    return shapes


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", differences, differences)


def _nearest_in_batch(vectors: np.ndarray, batch: np.ndarray, count: int) -> np.ndarray:
    """Find each node's nearest earlier nodes in its batch, which graph search cannot reach yet."""
    centred = vectors[batch] - np.median(vectors[batch], axis=0)
    scores = _squared_norms(centred) - 2 * centred @ centred.T
    scores[np.triu_indices(len(batch))] = np.inf
    nearest = batch[np.argsort(scores, axis=1)[:, :count]]
    return np.where(nearest < batch[:, None], nearest, NO_NODE)


def _link_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: np.ndarray,
) -> None:
    """Add bidirectional edges for new nodes, pruning any node that exceeds the maximum degree."""
    layer[new_nodes, : neighbours.shape[1]] = neighbours
    rows, slots = np.nonzero(neighbours != NO_NODE)
    order = np.argsort(neighbours[rows, slots], kind="stable")
    sources = new_nodes[rows[order]]
    targets = neighbours[rows, slots][order]
    unique_targets, group_starts, target_indices = np.unique(
        targets, return_index=True, return_inverse=True
    )
    degrees = (layer[unique_targets] != NO_NODE).sum(axis=1)
    slots = (
        degrees[target_indices] + np.arange(len(targets)) - group_starts[target_indices]
    )

    max_degree = layer.shape[1]
    candidates = np.full(
        (len(unique_targets), max(max_degree, slots.max() + 1)), NO_NODE, np.int32
    )
    candidates[:, :max_degree] = layer[unique_targets]
    candidates[target_indices, slots] = sources
    layer[unique_targets] = candidates[:, :max_degree]
    degrees += np.bincount(target_indices)
    for degree in np.unique(degrees[degrees > max_degree]):
        to_prune = degrees == degree
        layer[unique_targets[to_prune]] = _select_diverse_neighbours(
            vectors, unique_targets[to_prune], candidates[to_prune, :degree], max_degree
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select up to ``count`` neighbours from each node's candidates, nearest first.

    A candidate that is closer to an already selected neighbour than to the node is occluded and
    ranked after all others. This preserves the edges that lead out of a dense cluster.
    """
    selected, n_candidates = [], candidates.shape[1]
    block_size = max(
        1,
        _MAX_VALUES_PER_STEP
        // 4
        // (n_candidates * max(n_candidates, vectors.shape[1])),
    )
    for start in range(0, len(nodes), block_size):
        block = candidates[start : start + block_size]
        node_vectors = vectors[nodes[start : start + block_size], None]
        distances = np.where(
            block != NO_NODE, _squared_norms(vectors[block] - node_vectors), np.inf
        )
        order = np.arange(len(block))[:, None], np.argsort(
            distances, axis=1, kind="stable"
        )
        block, distances = block[order], distances[order]
        differences = vectors[block] - node_vectors
        occludes = differences @ differences.mT > distances[:, :, None] / 2
        is_occluded = block == NO_NODE
        for rank in range(n_candidates - 1):
            is_occluded[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_occluded[:, rank, None]
            )
        selected.append(
            block[order[0], np.argsort(is_occluded, axis=1, kind="stable")[:, :count]]
        )
    return np.concatenate(selected)
