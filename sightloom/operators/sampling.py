"""Splitting, sampling, shuffling and batching. All are deterministic under any partitioning."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from sightloom.functions import draws
from sightloom.functions.paths import MAX_IMAGES_PER_CLASS
from sightloom.functions.text import pad_with_zeros, shift_sequence
from sightloom.operators.joins import lookup_join
from sightloom.operators.ordering import with_row_index


def random_split(
    df: DataFrame, weights: Mapping[str, float], keys: Sequence[str], seed: int
) -> DataFrame:
    """Add ``split`` by randomly assigning each row to a named split in proportion to ``weights``."""
    random_value = draws.uniform(seed, "split", *keys, high=sum(weights.values()))
    return df.withColumn(
        "split",
        _bucket_by_bounds(random_value, list(weights), [*accumulate(weights.values())]),
    )


def ordered_split(
    df: DataFrame, weights: Mapping[str, int], order_by: str
) -> DataFrame:
    """Add ``split`` as contiguous ranges of the unique ``order_by`` column, sized by ``weights``.

    Only that column is sorted. Its boundary values are collected and compared as literals, so the
    full rows are neither shuffled nor joined.
    """
    indexed_df = with_row_index(df.select(order_by), [order_by])
    n_rows = indexed_df.count()
    total_weight = sum(weights.values())
    split_indices = [
        n_rows * cum_weight // total_weight
        for cum_weight in accumulate(weights.values())
    ]
    boundaries_df = indexed_df.filter(col("position").isin(split_indices)).select(
        "position", order_by
    )
    value_by_index = dict(boundaries_df.collect())
    bounds = [value_by_index.get(index) for index in split_indices]
    return df.withColumn(
        "split", _bucket_by_bounds(col(order_by), list(weights), bounds)
    )


def _bucket_by_bounds(value: Column, names: Sequence[str], bounds: Sequence) -> Column:
    """Return the first name whose bound exceeds ``value``. None and the last bound are unbounded."""
    bucket = lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        bucket = (
            lit(name) if bound is None else when(value < bound, name).otherwise(bucket)
        )
    return bucket


def sample_bernoulli_steps(
    steps: int, probability: float, keys: Sequence[str], seed: int
) -> Column:
    """Return the training steps that sample a row, each independently with ``probability``."""
    return F.filter(
        sequence(lit(0), lit(steps - 1)),
        lambda step: draws.uniform(seed, "batch", *keys, step) < probability,
    )


def sample_balanced_batches(
    df: DataFrame, order_by: str, steps: int, batch_size: int, seed: int
) -> DataFrame:
    """Sample class-balanced batches, with one row of ``df`` per ``step`` and ``slot``.

    Each slot draws a ``label`` uniformly, then a row of that class uniformly: the one at
    ``pick_index`` modulo the class size, sorted by ``order_by``. A negative ``batch_size`` disables
    sampling, so every step contains every row, sorted by ``label`` and ``order_by``.
    """
    if batch_size < 0:
        full_batch_df = with_row_index(df, ["label", order_by], name="slot")
        step = explode(F.slice(sequence(lit(0), lit(steps)), 1, steps))
        return full_batch_df.withColumn("step", step).withColumn(
            "pick_index", lit(None).cast("bigint")
        )
    indexed_df = with_row_index(df, [order_by], ["label"])
    classes_df = with_row_index(df.groupBy("label").count(), ["label"], name="class_no")
    slots_df = df.sparkSession.range(steps * batch_size).select(
        expr(f"cast(id div {batch_size} as int)").alias("step"),
        (col("id") % batch_size).cast("int").alias("slot"),
        draws.uniform_index(max(classes_df.count(), 1), seed, "class", "id").alias(
            "class_no"
        ),
        draws.uniform_index(MAX_IMAGES_PER_CLASS + 1, seed, "member", "id").alias(
            "pick_index"
        ),
    )
    samples_df = slots_df.join(classes_df, "class_no").select(
        "step",
        "slot",
        "label",
        "pick_index",
        expr("pick_index % count").alias("position"),
    )
    return samples_df.join(indexed_df, ["label", "position"]).drop("position")


def assign_random_batches(
    df: DataFrame,
    keys: Sequence[str],
    min_size: int,
    seed: int,
    max_batches: int = sys.maxsize,
) -> tuple[DataFrame, int]:
    """Randomly assign all rows to evenly sized batches of at least ``min_size`` rows.

    Returns the DataFrame and the number of batches. Adds ``batch`` and ``key``, the row's index in
    the shuffled order. Only the key columns are sorted.
    """
    hashed_df = df.select(
        *keys, draws.keyed_hash(seed, "batches", *keys).alias("_draw")
    )
    indexed_df = with_row_index(hashed_df, ["_draw", *keys], name="key").drop("_draw")
    n_rows = indexed_df.count()
    n_batches = min(max(1, n_rows // min_size), max_batches)
    batch_id = expr(f"key * {n_batches} div {max(1, n_rows)}")
    return lookup_join(df, indexed_df, keys).withColumn("batch", batch_id), n_batches


def shuffle_and_shard(
    df: DataFrame, shards_per_split: Mapping[str, int], keys: Sequence[str], seed: int
) -> DataFrame:
    """Shuffle each ``split`` and add the row's index ``seq_no`` and ``shard`` within that split."""
    hashed_df = df.withColumn("_draw", draws.keyed_hash(seed, "shuffle", *keys))
    indexed_df = with_row_index(hashed_df, ["split", "_draw", *keys])
    grouped_by_split = indexed_df.filter(col("split").isin(*shards_per_split)).groupBy(
        "split"
    )
    seq_no = shard = lit(None).cast("bigint")
    for split, start, size in grouped_by_split.agg(
        F.min("position"), count("*")
    ).collect():
        index_in_split = col("position") - start
        shard_id = call_function(
            "div", (index_in_split + 1) * shards_per_split[split] - 1, lit(size)
        )
        seq_no = when(col("split") == split, index_in_split).otherwise(seq_no)
        shard = when(col("split") == split, shard_id).otherwise(shard)
    return indexed_df.select(
        *df.columns, seq_no.alias("seq_no"), shard.cast("int").alias("shard")
    )


def with_batch_id(df: DataFrame, order_by: Sequence[str], batch_size: int) -> DataFrame:
    """Add a zero-based ``batch_id`` to consecutive rows. Only the last batch can be smaller."""
    indexed_df = with_row_index(df, order_by)
    return indexed_df.withColumn("batch_id", expr(f"position div {batch_size}")).drop(
        "position"
    )


def build_padded_batches(batched_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``token_ids`` to inputs, targets and masks, padded to each batch's longest sequence."""
    max_length = F.max(F.size("token_ids") - 1).over(Window.partitionBy("batch_id"))
    padded_cols = (
        pad_with_zeros(values, col("longest")).alias(name)
        for name, values in shift_sequence("token_ids").items()
    )
    return batched_df.withColumn("longest", max_length).select(
        *keys, "batch_id", *padded_cols
    )
