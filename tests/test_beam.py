"""Tests for beam search over a transition table."""

import numpy as np
import pytest

from sightloom.operators.arrow import create_small_df
from sightloom.operators.beam import BeamConfig, search_transitions
from tests import brute_force
from tests.support import assert_rows

SCHEMA = "context int, prev_id bigint, next_id bigint, p double"


def generate_random_models(count):
    """Generate small models, using power-of-two probabilities to make exact ties common."""
    rng = np.random.default_rng(3)

    def sample_successors():
        words = rng.choice(np.arange(1, 9), rng.integers(0, 7), replace=False)
        return {
            int(word): float(rng.choice([0.5, 0.25, 0.125, 1e-13])) for word in words
        }

    return [
        {word: sample_successors() for word in (0, *range(2, 9))} for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("size", "max_length", "power", "prefetch"),
    [(1, 20, 0, 512), (3, 1, 0, 512), (3, 2, 0, 512), (4, 20, 3, 512), (4, 6, 0, 2)],
)
def test_search_matches_reference_with_ties_and_dead_ends(
    spark, size, max_length, power, prefetch
):
    transitions, expected = [], []
    for context, model in enumerate(generate_random_models(60)):
        transitions += [(context, a, b, p) for a in model for b, p in model[a].items()]
        hypotheses = brute_force.beam_search(model.get, 0, 1, size, max_length, power)
        columns = ("context", "rank_no", "token_ids", "logprob", "score")
        expected += [
            dict(zip(columns, (context, rank, *row)))
            for rank, row in enumerate(hypotheses)
        ]
    df = create_small_df(spark, transitions, SCHEMA)
    config = BeamConfig(0, 1, size, max_length, power)
    assert_rows(
        search_transitions(df, config, prefetch), expected, "context", "rank_no"
    )


def test_wider_beam_finds_sequence_missed_by_greedy_search(spark):
    model = {0: {2: 0.6, 3: 0.4}, 2: {1: 0.55, 4: 0.45}, 3: {1: 1.0}, 4: {1: 1.0}}
    df = create_small_df(
        spark, [(0, a, b, p) for a in model for b, p in model[a].items()], SCHEMA
    )
    best = [
        search_transitions(df, BeamConfig(0, 1, n)).filter("rank_no = 0").first()
        for n in (1, 2)
    ]
    assert [row.token_ids for row in best] == [[0, 2, 1], [0, 3, 1]]
