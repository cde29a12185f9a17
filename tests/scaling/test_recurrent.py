"""Recurrent training rarely transfers its model and is independent of how its steps are split."""

import numpy as np
import pytest
from sightloom.sources.weights import Tensor, collect_tensors, weights_to_dataframe

RNG = np.random.default_rng(0)
IMAGE_VECTORS = RNG.random((130, 6))
CAPTIONS = np.array([RNG.integers(5, size=2 + n % 3) for n in range(130)], object)


def test_large_checkpoint_is_not_inlined_in_query_plan(spark, capsys):
    tensor = Tensor(RNG.random((600, 1000), np.float32), [f"w{n}" for n in range(600)])
    weights_df = weights_to_dataframe(spark, {"words": tensor})
    weights_df.explain()
    assert "LocalTableScan" not in capsys.readouterr().out
    restored = collect_tensors(weights_df, "memory", ["words"])["words"]
    assert (
        np.array_equal(restored.values, tensor.values)
        and restored.names == tensor.names
    )
