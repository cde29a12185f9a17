"""Encode captions for the supplied model as token ids, word vectors and padded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, avg, col, count, size

from sightloom.functions.text import UNKNOWN_TOKEN, sentence
from sightloom.operators.sampling import build_padded_batches, with_batch_id
from sightloom.operators.vocabulary import Vocabulary
from sightloom.plans.captions.dataset import (
    CAPTION,
    raw_captions,
    tokenised_captions,
    with_tokens,
)
from sightloom.sources.tables import load, repartition_small_scan

BATCH_SIZE = 32


def caption_encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each caption as token ids and decode it again, to show what the encoding loses."""
    vocabulary = _load_model_vocabulary(spark, data_dir)
    encoded = vocabulary.encode(_load_captions(spark, data_dir), CAPTION).drop("tokens")
    known_ids = array_remove("token_ids", vocabulary.special_ids[UNKNOWN_TOKEN])
    return vocabulary.decode(encoded, CAPTION).select(
        *CAPTION,
        "token_ids",
        (size("token_ids") - size(known_ids)).alias("n_unknown"),
        sentence("tokens").alias("sentence"),
    )


def caption_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the word vector for each token of each caption."""
    embedded = _load_model_vocabulary(spark, data_dir).translate(
        _load_captions(spark, data_dir),
        CAPTION,
        ("tokens", "word"),
        ("vectors", "vector"),
    )
    return embedded.select(*CAPTION, size("vectors").alias("n_tokens"), "vectors")


def caption_padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded captions in batches of 32, as zero-padded inputs, targets and masks."""
    encoded = _load_model_vocabulary(spark, data_dir).encode(
        _build_batches(spark, data_dir), CAPTION
    )
    return build_padded_batches(encoded, CAPTION)


def caption_batch_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean caption length per batch, to show the padding overhead."""
    length = col("length")
    return (
        _build_batches(spark, data_dir)
        .withColumn("length", size("tokens"))
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_captions"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            avg(length).alias("mean_length"),
        )
    )


def _build_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    captions = raw_captions(load(spark, data_dir, "caption_entries")).select(
        *CAPTION, "raw"
    )
    return with_tokens(with_batch_id(captions, CAPTION, BATCH_SIZE))


def _load_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = repartition_small_scan(load(spark, data_dir, "caption_entries"))
    return tokenised_captions(entries).select(*CAPTION, "tokens")


def _load_model_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    word_vectors = load(spark, data_dir, "model_weights").filter(
        "tensor = 'word_vectors'"
    )
    return Vocabulary.of(
        word_vectors.select(
            col("row_name").alias("word"),
            col("row_no").alias("word_id"),
            col("weights").cast("array<float>").alias("vector"),
        )
    )
