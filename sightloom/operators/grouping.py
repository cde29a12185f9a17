"""Skew-aware aggregation of each group's rows into arrays of bounded length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from sightloom.operators.joins import lookup_join
from sightloom.session import get_block_rows, pin


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the groups that exceed the session's block size, or None if there are none.

    ``n_pieces`` is the number of buckets each group needs. Only the key columns are read.
    """
    n_pieces = ceil(count("*") / get_block_rows(df.sparkSession)).alias("n_pieces")
    skewed_df = df.groupBy(*keys).agg(n_pieces).filter("n_pieces > 1")
    return None if skewed_df.isEmpty() else skewed_df


def collect_group_members(
    df: DataFrame,
    keys: Sequence[str],
    member_cols: Sequence[str],
    skewed_df: DataFrame | None,
) -> DataFrame:
    """Collect each group's distinct ``member_cols`` structs into the sorted array ``members``.

    The first column must identify a member within its group. Each group in ``skewed_df`` (from
    ``find_skewed_groups``) is hash-bucketed on that column into ``n_pieces`` rows, numbered by
    ``piece``. This bounds the array length and makes each bucket an unbiased sample of its group.
    """
    members = sort_array(collect_set(struct(*member_cols))).alias("members")
    if skewed_df is None:
        grouped_df = df.groupBy(*keys).agg(members)
        return grouped_df.withColumns({"piece": lit(0), "n_pieces": lit(1)})
    joined_df = lookup_join(df, skewed_df, keys, "left").fillna({"n_pieces": 1})
    bucket = pmod(xxhash64(member_cols[0]), col("n_pieces")).alias("piece")
    return pin(joined_df.groupBy(*keys, bucket, "n_pieces").agg(members))
