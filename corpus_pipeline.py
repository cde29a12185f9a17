"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory contains
``documents.parquet`` and ``labels.parquet``; ``TOKENIZER_DIR`` points to the vocabulary directory.

Every stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from sightloom.llm import host_rules, pii, simhash, toxicity
from sightloom.llm.pii_examples import generate_synthetic_examples
from sightloom.llm.queries import read_corpus_table, build_training_sequences
from sightloom.session import build_session, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.tables import repartition_small_scan


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail.

    Null and empty texts count as too short. Documents without a source skip the host-level check.
    """
    checked_df = host_rules.apply_quality_rules(
        _alias_unused_columns(repartition_small_scan(docs), "source")
    )
    return _restore_column_names(checked_df.filter("kept"), docs)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    classifier = toxicity.fit_on_documents(*training_tables)
    scored_df = toxicity.score_toxicity(
        _alias_unused_columns(repartition_small_scan(docs)), classifier
    )
    return _restore_column_names(scored_df.filter(col("predicted") == 0), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster and deduplicate repeated rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows without PII are unchanged."""
    model = pii.fit_pii_model(generate_synthetic_examples(spark))
    redacted_df = pii.redact_pii(_alias_unused_columns(docs, "n_chars"), model)
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    updates = {
        name: coalesce(expr, name)
        for name, expr in updates.items()
        if name in docs.columns
    }
    return _restore_column_names(redacted_df.withColumns(updates), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack all token ids into sequences of at most 4,096 tokens."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is materialised as Parquet under ``output_dir`` (by default a new shared scratch
    directory) and read back by the next. A rerun with the same directory skips completed stages.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _alias_unused_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Give positional aliases to the columns a stage does not read, so outputs cannot overwrite them."""
    used_cols = ("text", *required_cols)
    return docs.toDF(
        *(name if name in used_cols else f"_{i}" for i, name in enumerate(docs.columns))
    )


def _restore_column_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the leading columns of ``result`` and restore their original names from ``docs``."""
    return result.select(*result.columns[: len(docs.columns)]).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
