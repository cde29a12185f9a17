"""Language model scoring of documents, with a unigram baseline.

The score comes from context mixing. The baseline is an additively smoothed unigram model over the
training tokens. Both use exact counts, stored in distributed tables that are never fully collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
    when,
    zeroifnull,
)

from sightloom.llm.context_mixing import CHUNK_BYTES
from sightloom.llm.context_table import (
    FrequentWindowCosts,
    ContextTable,
    find_cutoff_band,
    fit_context_table,
)
from sightloom.llm.texts import (
    add_text_columns,
    lengths_to_offsets,
    passthrough_columns,
    map_texts,
    named,
    iter_text_chunks,
)
from sightloom.operators.joins import salted_join
from sightloom.session import pin

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"

SMOOTHING = 0.5

_OUTPUT_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
)
_COUNT_CHUNK_BYTES = 16 << 20
_MAX_COMMON_TOKEN_BYTES = 48


@dataclass(frozen=True)
class LanguageModel:
    """The mixing model and token counts, each with a bounded set of frequent entries to broadcast."""

    mixing: ContextTable
    common_costs: FrequentWindowCosts
    common: pa.Table
    rare: DataFrame
    n_tokens: int
    n_distinct: int


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return ``token`` and ``count`` for the ASCII-lowercased words of ``docs`` and ``END_TOKEN``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, texts in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
            yield pc.value_counts(_split_words(texts).flatten()).flatten()
            yield [END_TOKEN], [len(texts)]

    partial_counts_df = map_texts(
        docs.select("text"), count_partition, "token string, count bigint"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def fit_language_model(
    docs: DataFrame, head_bits: int = 20, max_common_tokens: int = 1 << 19
) -> LanguageModel:
    """Fit the mixing model and the unigram baseline on all of ``docs``.

    Scoring broadcasts the costs of at most ``2 ** head_bits`` frequent windows and the counts of at
    most ``max_common_tokens`` short, frequent tokens, and looks up the rest with a join. These
    settings affect the shuffle size but not the results.
    """
    # Bucket tokens into log-frequency bands, then take whole bands from the top up to the limit.
    band = when(
        octet_length("token") <= _MAX_COMMON_TOKEN_BYTES, floor(4 * log2("count"))
    )
    counts_df = pin(count_tokens(docs)).withColumn("band", coalesce(band, lit(-1)))
    band_stats = counts_df.groupBy("band").agg(count("*"), F.sum("count")).collect()
    cutoff_band = find_cutoff_band(band_stats, max_common_tokens)
    is_common = (col("band") > cutoff_band) | (col("token") == END_TOKEN)
    context_table = fit_context_table(docs)
    return LanguageModel(
        mixing=context_table,
        common_costs=context_table.common_costs(1 << head_bits),
        common=counts_df.filter(is_common).drop("band").toArrow(),
        rare=counts_df.filter(~is_common).drop("band"),
        n_tokens=sum(total for _, _, total in band_stats),
        n_distinct=sum(size for _, size, _ in band_stats),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score each document's full text with both models and add the results as columns.

    ``score`` is the mixing model's log10 probability and ``bits_per_byte`` is its cross-entropy.
    ``n_tokens`` counts the words plus the end token, ``n_known`` counts those seen in training, and
    ``base_score`` is their unigram log10 probability given ``train_tokens`` training tokens.

    A null or blank text consists of only the end token. A model fitted on an empty corpus has no
    known tokens and gives eight bits per byte. The columns in ``keep`` go through one shuffle, so
    exclude the text column where possible.
    """
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (model.common_costs, model.common)
    )

    def score_chunk(texts: pa.StringArray) -> list:
        common_costs, common_counts = broadcast_lookups.value
        return [*common_costs.look_up(texts), *_look_up(texts, common_counts)]

    input_df = docs.select(
        struct(*map(named, passthrough_columns(docs, keep, _OUTPUT_COLUMNS))).alias(
            "row"
        ),
        "text",
    )
    score_schema = (
        "bits double, n_bytes bigint, windows array<bigint>,"
        " n_tokens bigint, n_common bigint, gain double, rest string"
    )
    scored_df = add_text_columns(
        input_df, score_chunk, score_schema, ["row"], CHUNK_BYTES
    )
    scored_df = pin(scored_df.withColumn("row_no", monotonically_increasing_id()))

    unmatched_tokens_df = scored_df.select(
        "row_no", explode(split("rest", " ")).alias("token")
    )
    rare_gains_df = (
        salted_join(unmatched_tokens_df, model.rare, ["token"])
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    unmatched_windows_df = scored_df.select(
        "row_no", explode("windows").alias("window")
    )
    costs_df = model.mixing.costs(pin(unmatched_windows_df.select("window").distinct()))
    rare_bits_df = (
        salted_join(unmatched_windows_df, costs_df, ["window"])
        .groupBy("row_no")
        .agg(F.sum("bits").alias("rare_bits"))
    )
    total_bits = col("bits") + zeroifnull("rare_bits")
    oov_log_prob = math.log10(
        SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    )
    score_cols = {
        "n_known": col("n_common") + zeroifnull("n_rare"),
        "train_tokens": lit(model.n_tokens).cast("bigint"),
        "base_score": col("n_tokens") * oov_log_prob
        + col("gain")
        + zeroifnull("rare_gain"),
        "score": -total_bits * math.log10(2),
        "bits_per_byte": total_bits / col("n_bytes"),
    }
    joined_df = scored_df.join(rare_gains_df, "row_no", "left").join(
        rare_bits_df, "row_no", "left"
    )
    return joined_df.withColumns(score_cols).select("row.*", *_OUTPUT_COLUMNS)


def _split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into ASCII-lowercased words, returning null for texts with none."""
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _look_up(texts: pa.StringArray, common_counts: pa.Table) -> list:
    """Look up each text's tokens in the common token counts.

    Returns, per text, the token count, the number of matched tokens, their total log10 probability
    gain over out-of-vocabulary tokens, and the unmatched words joined by spaces.
    """
    word_lists = _split_words(texts)
    row_indices = np.concatenate(
        [pc.list_parent_indices(word_lists).to_numpy(), np.arange(len(texts))]
    )
    tokens = pa.concat_arrays([word_lists.flatten(), pa.repeat(END_TOKEN, len(texts))])
    encoded = tokens.dictionary_encode()
    dict_indices = (
        pc.index_in(common_counts["token"], value_set=encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    counts = np.zeros(len(encoded.dictionary))
    counts[dict_indices[dict_indices >= 0]] = common_counts["count"].to_numpy()[
        dict_indices >= 0
    ]
    gains = np.log10(counts / SMOOTHING + 1).take(encoded.indices.to_numpy())

    unmatched = np.flatnonzero(gains[: -len(texts)] == 0)
    n_unmatched = np.bincount(row_indices[unmatched], minlength=len(texts))
    unmatched_words = pa.ListArray.from_arrays(
        lengths_to_offsets(n_unmatched).astype(np.int32),
        tokens.take(unmatched),
        mask=pa.array(n_unmatched == 0),
    )
    n_common = np.bincount(row_indices[gains > 0], minlength=len(texts))
    return [
        np.bincount(row_indices),
        n_common,
        np.bincount(row_indices, gains),
        pc.binary_join(unmatched_words, " "),
    ]
