"""A per-context bigram language model over word ids, with add-one (Laplace) smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, exp, inline, log, zeroifnull

from sightloom.functions.text import shift_sequence
from sightloom.operators.joins import lookup_join
from sightloom.session import pin

_HISTORY_KEYS = ("context", "prev_id")
_BIGRAM_KEYS = (*_HISTORY_KEYS, "next_id")


def count_bigrams(captions: DataFrame) -> DataFrame:
    """Count the bigrams in ``token_ids`` per context, returning ``context, prev_id, next_id, n``."""
    return pin(
        _explode_bigrams(captions, []).groupBy(*_BIGRAM_KEYS).agg(count("*").alias("n"))
    )


def with_probability(counts: DataFrame, vocab_size: int) -> DataFrame:
    """Add each bigram's smoothed probability ``p``. ``vocab_size`` includes the unknown token."""
    joined = lookup_join(counts, _count_history_totals(counts), _HISTORY_KEYS)
    return joined.select(*counts.columns, _smoothed_probability(vocab_size).alias("p"))


def score_captions(
    captions: DataFrame, keys: Sequence[str], counts: DataFrame, vocab_size: int
) -> DataFrame:
    """Compute each caption's ``n_targets``, total ``loss`` and ``perplexity``.

    Unseen bigrams have a count of 0 before smoothing.
    """
    bigrams = pin(
        lookup_join(pin(_explode_bigrams(captions, keys)), counts, _BIGRAM_KEYS, "left")
    )
    loss = F.sum(-log(_smoothed_probability(vocab_size)))
    return (
        lookup_join(bigrams, _count_history_totals(counts), _HISTORY_KEYS, "left")
        .groupBy(*keys, "context")
        .agg(
            count("*").cast("int").alias("n_targets"),
            loss.alias("loss"),
            exp(loss / count("*")).alias("perplexity"),
        )
    )


def _explode_bigrams(captions: DataFrame, keys: Sequence[str]) -> DataFrame:
    shifted = shift_sequence("token_ids")
    bigrams = arrays_zip(shifted["input_ids"], shifted["target_ids"])
    return captions.select(
        *keys, "context", inline(bigrams).alias("prev_id", "next_id")
    )


def _count_history_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_HISTORY_KEYS).agg(F.sum("n").alias("total"))


def _smoothed_probability(vocab_size: int) -> Column:
    return (zeroifnull("n") + 1) / (zeroifnull("total") + vocab_size)
