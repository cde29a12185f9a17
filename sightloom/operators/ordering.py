"""Skew-resistant row numbering, lag and top-N within groups.

A plain window function sends a whole group to one task. These operators range-partition on the
sort order instead, so a group that holds a third of the rows gets a third of the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from sightloom.functions.common import ColumnOrName, complex_literal
from sightloom.operators.joins import lookup_join
from sightloom.session import pin

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_row_index(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row index within each group. The ordering must not have ties.

    The sorted partitions are materialized because their range boundaries are sampled and the
    indices must not change when a task is retried. This also makes the result cheap to reuse.
    """
    sort_cols = [*group_by, *order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df = pin(
        sorted_df.withColumns(
            {
                "_range": spark_partition_id(),
                "_index": monotonically_increasing_id() % (1 << _ROW_INDEX_BITS),
            }
        )
    )
    if group_by:
        sorted_df = _with_group_offsets(sorted_df, group_by)
    else:
        partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
        sorted_df = sorted_df.withColumn(
            "_offset", complex_literal([*offsets], "array<bigint>")[col("_range")]
        )
    return sorted_df.select(*df.columns, (col("_index") + col("_offset")).alias(name))


def _with_group_offsets(sorted_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add ``_offset``, which converts a row's index in its partition to its index in its group."""
    sorted_df = sorted_df.withColumn("_group", struct(*group_by))
    partition_stats_df = sorted_df.groupBy("_group", "_range").agg(
        F.min("_index").alias("first"), count("*").alias("rows")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("_group").orderBy("_range"))
    offset = (cumulative_rows - col("rows") - col("first")).alias("_offset")
    return lookup_join(
        sorted_df,
        partition_stats_df.select("_group", "_range", offset),
        ["_group", "_range"],
    )


def with_lag_columns(
    indexed_df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    index_col: str = "position",
) -> DataFrame:
    """Add ``prev_<column>`` values from the previous row to the output of ``with_row_index``."""
    lagged_df = indexed_df.select(
        *group_by,
        (col(index_col) + 1).alias(index_col),
        *(col(column).alias(f"prev_{column}") for column in columns),
    )
    return indexed_df.join(lagged_df, [*group_by, index_col], "left")


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str],
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark pushes limits of up to 1,000 below the shuffle, so each task emits at most ``n`` rows per
    group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by`` value."""
    value_cols = [column for column in df.columns if column not in keys]
    first_row = min_by(struct(*value_cols), order_by).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")
