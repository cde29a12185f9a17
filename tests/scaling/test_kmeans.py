"""A k-means iteration over descriptors stays exact without recomputing distances."""

import numpy as np
import pytest

from sightloom.operators.centres import CentreIndex
from sightloom.operators.kmeans import _compute_cluster_stats


@pytest.mark.parametrize("offset", [0, 32000])
def test_descriptor_cost_is_derived_from_cluster_sums(monkeypatch, offset):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(256, size=(500, 128)) + offset).astype(np.int16)
    index = CentreIndex(vectors[:20] + rng.random((20, 128)))
    distance_fn, computed = index.distances, []
    monkeypatch.setattr(
        index, "distances", lambda *args: computed.extend(args[1]) or distance_fn(*args)
    )
    sizes, sums, cost = _compute_cluster_stats(index, {"vector": vectors})

    sq_distances = ((vectors[:, None] - index.centres) ** 2).sum(axis=2)
    clusters = [
        vectors[sq_distances.argmin(axis=1) == cluster_id] for cluster_id in range(20)
    ]
    assert sizes.tolist() == list(map(len, clusters))
    assert np.array_equal(sums, [cluster.sum(axis=0) for cluster in clusters])
    assert cost == pytest.approx(sq_distances.min(axis=1).sum(), rel=1e-12)
    # Far from the origin, single precision is inconclusive, so all distances are computed exactly.
    assert offset or len(computed) < len(vectors) / 5
