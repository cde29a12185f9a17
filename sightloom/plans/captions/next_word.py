"""A bigram caption model with next-word probabilities conditioned on the image's context.

An image's context is the label predicted for it by a saved classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightloom.functions.text import END_TOKEN, START_TOKEN, sentence
from sightloom.operators import word_pairs
from sightloom.operators.beam import BeamConfig, search_transitions
from sightloom.operators.embedding import ImageClassifier
from sightloom.operators.joins import lookup_join
from sightloom.operators.pictures import filter_decoded
from sightloom.operators.vocabulary import Vocabulary
from sightloom.plans.captions.dataset import (
    CAPTION,
    pictures_named_by,
    split_entries,
    tokenised_captions,
    training_words,
)
from sightloom.session import run_concurrently, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.pictures import read_images
from sightloom.sources.tables import table_paths
from sightloom.sources.text_files import write_word_counts


@dataclass(frozen=True)
class ContextCorpus:
    """Entries that have an image, with ``split`` and ``context``, plus the training vocabulary."""

    entries: DataFrame
    words: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        captions_path: str,
        pictures_path: str,
        classifier_path: str,
    ) -> ContextCorpus:
        """Split the entries, build the vocabulary and classify each image once."""
        entries = split_entries(spark, captions_path)

        def with_context() -> DataFrame:
            classifier = ImageClassifier.load(spark, classifier_path)
            images = pictures_named_by(entries, read_images(spark, pictures_path))
            predictions = filter_decoded(classifier.classify(images))
            contexts = predictions.select(
                "filename", col("prediction").alias("context")
            )
            return lookup_join(entries, contexts, ["filename"])

        labelled_entries, words = run_concurrently(
            spark, with_context, lambda: training_words(entries)
        )
        return cls(labelled_entries, words, Vocabulary.of(words))

    def captions(self, *splits: str) -> DataFrame:
        """Return the encoded captions for the given splits."""
        tokenised = tokenised_captions(self.entries.filter(col("split").isin(*splits)))
        tokenised = tokenised.select(*CAPTION, "split", "context", "tokens")
        return self.vocabulary.encode(tokenised, CAPTION)

    def pair_counts(self) -> DataFrame:
        """Count the bigrams in the training captions, per context."""
        return word_pairs.count_bigrams(self.captions("train"))

    def transitions(self) -> DataFrame:
        """Return the bigram counts with their smoothed probabilities."""
        return word_pairs.with_probability(self.pair_counts(), self.vocabulary.size)


def train_next_word_model(
    spark: SparkSession,
    captions_path: str,
    pictures_path: str,
    classifier_path: str,
    model_path: str,
) -> DataFrame:
    """Fit the bigram model on the training captions and save it with the vocabulary."""
    corpus = ContextCorpus.read(spark, captions_path, pictures_path, classifier_path)
    return run_concurrently(
        spark,
        lambda: storage.write_table(corpus.transitions(), f"{model_path}/transitions"),
        lambda: write_word_counts(corpus.words, f"{model_path}/vocabulary"),
    )[0]


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and probability of every observed bigram, per context."""
    return train_next_word_model(
        spark, *_input_paths(data_dir), new_scratch_dir(spark, "next-word")
    )


def next_word_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bigram model's loss and perplexity on each validation and test caption."""
    corpus = ContextCorpus.read(spark, *_input_paths(data_dir))
    held_out = corpus.captions("val", "test")
    keys = [*CAPTION, "split"]
    return word_pairs.score_captions(
        held_out, keys, corpus.pair_counts(), corpus.vocabulary.size
    )


def next_word_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the bigram model's best non-empty caption for each test entry.

    The caption depends only on the context, so beam search runs once per context. It is null if
    the search finds none, e.g. with too few training captions to start and end a sentence.
    """
    corpus = ContextCorpus.read(spark, *_input_paths(data_dir))
    special_ids = corpus.vocabulary.special_ids
    test_entries = corpus.entries.filter("split = 'test'").select("entry_id", "context")
    if not {START_TOKEN, END_TOKEN} <= special_ids.keys():
        return test_entries.selectExpr(
            "*", "string(null) as sentence", "double(null) as logprob"
        )
    config = BeamConfig(special_ids[START_TOKEN], special_ids[END_TOKEN])
    is_empty = (col("prev_id") == config.start_id) & (col("next_id") == config.end_id)
    top_beams = search_transitions(
        corpus.transitions().filter(~is_empty), config
    ).filter("rank_no = 0")
    sentences = corpus.vocabulary.decode(top_beams, ["context"]).select(
        "context", sentence("tokens").alias("sentence"), "logprob"
    )
    captioned = lookup_join(test_entries, sentences, ["context"], "left")
    return captioned.select("entry_id", "context", "sentence", "logprob")


def _input_paths(data_dir: str) -> list[str]:
    return table_paths(data_dir, "caption_entries", "image_files", "model_weights")
