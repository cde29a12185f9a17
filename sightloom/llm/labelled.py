"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sqrt,
    xxhash64,
)

from sightloom.functions.draws import uniform
from sightloom.llm.texts import iter_text_chunks


@dataclass(frozen=True)
class SampleLimits:
    """Row limit, text byte limit and random seed for a classifier's training sample."""

    max_rows: int = 20_000
    max_bytes: int = 12 << 20
    seed: int = 0


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> pa.Table:
    """Return ``text`` and ``label`` for a random sample of the documents present in ``labels``.

    Sampling favours shorter documents, since they provide more labels per byte. Null ids and labels
    are ignored, a document with several labels takes the highest, and rows are deduplicated. The
    sample and its order are independent of partitioning and input row order.
    """
    join_keys = ["doc_id", "text_hash"]
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    labels = labels.groupBy("doc_id").agg(F.max(label_col).alias("label")).dropna()
    candidates_df = (
        texts_df.select(*join_keys, octet_length("text").alias("size"))
        .filter(col("size") <= limits.max_bytes)
        .distinct()
        .join(labels, "doc_id", "semi")
        .orderBy(
            uniform(limits.seed, "sample", *join_keys) * sqrt(col("size") + 1),
            *join_keys,
        )
        .limit(limits.max_rows)
    )
    candidates = candidates_df.toArrow()
    within_budget = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= limits.max_bytes
    )
    selected_df = broadcast(
        docs.sparkSession.createDataFrame(within_budget, candidates_df.schema)
    )
    sample_df = (
        texts_df.join(selected_df, join_keys, "semi")
        .distinct()
        .join(labels.join(selected_df, "doc_id", "semi"), "doc_id")
        .select("text", "label", xxhash64(*join_keys).alias("order"))
    )
    return (
        sample_df.toArrow().sort_by("order").select(["text", "label"]).combine_chunks()
    )


def iter_sample_chunks(
    sample: pa.Table,
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Iterate over the sample in chunks of ``(rows, texts)``."""
    return iter_text_chunks(filter(len, sample.to_batches()))
