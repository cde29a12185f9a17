"""A corpus-wide context mixing model whose counts are stored in a distributed table.

The table has one row per distinct window, and counts for shorter contexts are aggregated from those
rows. The costs of the most frequent windows are precomputed and broadcast. All other windows are
shuffled to the shard of the table that holds their contexts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod, shiftright, xxhash64

from sightloom.llm.context_mixing import (
    CHUNK_BYTES,
    ContextCounts,
    MixingModel,
    counts_by_order,
    train_new_model,
    run_length_encode,
    extract_windows,
)
from sightloom.llm.texts import lengths_to_offsets, map_texts, iter_text_chunks
from sightloom.session import pin, get_task_count

# Contexts shorter than three bytes have at most 2 ** 24 n-grams, so their counts can be broadcast.
# Longer ones are sharded by their last three bytes, which at most 2 ** 24 windows can share.
_SHORT_ORDERS = 3
_THREE_BYTES = (1 << 24) - 1

# Target number of windows per shard, and the maximum per batch of counts that a task emits.
_SHARD_WINDOWS = 1 << 18


class FrequentWindowCosts(NamedTuple):
    """A lookup table of sorted windows and their costs in bits."""

    windows: np.ndarray
    bits: np.ndarray

    def look_up(self, texts: pa.StringArray) -> list:
        """Return each text's total cost of matched windows, byte count and unmatched windows."""
        windows, byte_counts = extract_windows(texts)
        windows <<= 16
        windows |= np.repeat(np.arange(len(texts), dtype=np.uint16), byte_counts)
        windows.sort()
        row_indices = windows.astype(np.uint16)
        windows >>= 16
        distinct, repeats = run_length_encode(windows)
        positions = self.windows.searchsorted(distinct)
        is_matched = positions < self.windows.searchsorted(distinct, "right")
        costs = np.zeros(len(distinct))
        costs[is_matched] = self.bits[positions[is_matched]]

        unmatched = np.flatnonzero(np.repeat(~is_matched, repeats))
        unmatched = unmatched[np.argsort(row_indices[unmatched], kind="stable")]
        offsets = lengths_to_offsets(
            np.bincount(row_indices[unmatched], minlength=len(texts))
        ).astype(np.int32)
        unmatched_windows = pa.ListArray.from_arrays(
            offsets, windows[unmatched].view(np.int64)
        )
        return [
            np.bincount(row_indices, np.repeat(costs, repeats), len(texts)),
            byte_counts,
            unmatched_windows,
        ]


@dataclass(frozen=True)
class ContextTable:
    """The ``count`` of every training ``window``, the short-context counts and the model weights."""

    counts: DataFrame
    n_windows: int
    short: list[ContextCounts]
    weights: np.ndarray

    def costs(self, windows_df: DataFrame) -> DataFrame:
        """Return ``window`` and ``bits`` for distinct windows, including those unseen in training.

        ``windows_df`` is evaluated twice.
        """
        spark = windows_df.sparkSession
        broadcast_model = spark.sparkContext.broadcast((self.short, self.weights))

        def score_shard(rows: pa.Table) -> pa.Table:
            (short_counts, weights), query_rows = broadcast_model.value, rows.filter(
                rows["asked"]
            )
            long_counts = counts_by_order(
                *_to_window_arrays(rows), slice(_SHORT_ORDERS, None)
            )
            bits = MixingModel(short_counts + long_counts, weights).window_bits(
                _to_window_arrays(query_rows)[0]
            )
            return pa.table({"window": query_rows["window"], "bits": bits})

        n_shards = max(
            get_task_count(spark),
            (self.n_windows + windows_df.count()) // _SHARD_WINDOWS,
        )
        shard_key = shiftright("window", 8).bitwiseAND(_THREE_BYTES)
        return (
            self.counts.withColumn("asked", lit(False))
            .unionByName(
                windows_df.selectExpr("window", "0L as count", "true as asked")
            )
            .withColumn("shard", pmod(xxhash64(shard_key), lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(score_shard, "window bigint, bits double")
        )

    def common_costs(self, max_windows: int) -> FrequentWindowCosts:
        """Collect the costs of the most frequent windows, up to ``max_windows`` of them."""
        band = floor(4 * log2("count"))
        cutoff_band = find_cutoff_band(
            self.counts.groupBy(band).count().collect(), max_windows
        )
        costs = (
            self.costs(self.counts.filter(band > cutoff_band))
            .toArrow()
            .sort_by("window")
        )
        return FrequentWindowCosts(*_to_window_arrays(costs, "bits"))


def fit_context_table(docs: DataFrame) -> ContextTable:
    """Fit the model on every byte of ``docs`` in a single pass.

    Each task trains online on its own partition. Counts are then summed, and model weights are
    averaged in proportion to their accumulated squared gradients. The weights, and therefore the
    scores, depend slightly on partitioning and row order. The counts do not.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        chunks = (texts for _, texts in iter_text_chunks(batches, CHUNK_BYTES))
        for first_chunk in chunks:
            model, squared_grads = train_new_model(chain([first_chunk], chunks))
            # Emit weights under negative keys so they share one aggregation with the window counts.
            keys = np.arange(-len(squared_grads), 0)
            yield keys, pa.nulls(
                len(keys)
            ), model.weights * squared_grads, squared_grads
            windows = model.counts[-1].cases
            window_counts = model.counts[-1].amounts
            for start in range(0, len(windows), _SHARD_WINDOWS):
                batch = slice(start, start + _SHARD_WINDOWS)
                keys = windows[batch].view(np.int64)
                yield keys, window_counts[batch], pa.nulls(len(keys)), pa.nulls(
                    len(keys)
                )

    schema = "key bigint, count bigint, weighted double, squares double"
    partials_df = map_texts(docs.select("text"), train_partition, schema)
    totals_df = pin(
        partials_df.groupBy("key").agg(
            *(F.sum(c).alias(c) for c in partials_df.columns[1:])
        )
    )
    counts_df = totals_df.filter("key >= 0").selectExpr("key as window", "count")

    weights = MixingModel.untrained().weights
    for row in totals_df.filter("key < 0 and squares > 1e-20").collect():
        weights[row["key"]] = row["weighted"] / row["squares"]
    suffixes = counts_df.groupBy(col("window").bitwiseAND(_THREE_BYTES).alias("window"))
    suffixes = suffixes.agg(F.sum("count").alias("count")).toArrow()
    short_counts = counts_by_order(*_to_window_arrays(suffixes), slice(_SHORT_ORDERS))
    return ContextTable(counts_df, counts_df.count(), short_counts, weights)


def find_cutoff_band(bands: Iterable[Sequence[int]], limit: int) -> int:
    """Return the first band, from the top down, at which the cumulative size exceeds ``limit``.

    Each entry of ``bands`` starts with a band number and its size. Returns -1 if all bands fit.
    """
    cumulative_size = 0
    for band, size, *_ in sorted(bands, reverse=True):
        cumulative_size += size
        if cumulative_size > limit:
            return band
    return -1


def _to_window_arrays(
    rows: pa.Table, value_col: str = "count"
) -> tuple[np.ndarray, np.ndarray]:
    return rows["window"].to_numpy().view(np.uint64), rows[value_col].to_numpy()
