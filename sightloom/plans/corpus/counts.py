"""Frequency counts of tokens and their first characters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, format_string, substring

from sightloom.functions.text import split_tokens
from sightloom.operators.vocabulary import token_counts
from sightloom.session import pin
from sightloom.sources import storage
from sightloom.sources.tables import load, repartition_small_scan
from sightloom.sources.text_files import read_lines


def count_token_initials(df: DataFrame, column: str) -> DataFrame:
    """Count tokens by their first code point, returning ``initial`` and ``n``."""
    tokens = df.select(explode(split_tokens(column)).alias("token"))
    return tokens.groupBy(substring("token", 1, 1).alias("initial")).agg(
        count("*").alias("n")
    )


def count_initials(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    more_paths: Sequence[str] = (),
) -> DataFrame:
    """Count the tokens in text files by first character, and write ``(initial,n)`` lines.

    Each input path is a file, a glob pattern, or a directory that is read recursively.
    """
    counts = pin(
        count_token_initials(read_lines(spark, [input_path, *more_paths]), "line")
    )
    storage.write_lines(
        counts.select(format_string("(%s,%d)", "initial", "n")), output_path
    )
    return counts


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the documents, preserving case and punctuation."""
    return token_counts(
        repartition_small_scan(load(spark, data_dir, "documents")), split_tokens("text")
    )
