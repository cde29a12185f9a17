"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    conv,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from sightloom.session import (
    get_block_rows,
    pin,
    get_broadcast_threshold,
    get_task_count,
)

# Size limit for a model, label list or template set, since every task gets a copy.
MAX_MODEL_BYTES = 512 << 20

# Size limit for rules or labels that are inlined into an expression as literals.
MAX_LITERAL_BYTES = 1 << 20

# A key-hash bitmap has at most this many 64-bit words, one per row, so it can always be broadcast.
_BITMAP_WORDS = 1 << 20

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
_HOT_KEYS = 1000

# Compressed images take seconds per megabyte to process. The task count is capped at the larger
# of _MAX_PICTURE_TASKS and the session's number of shuffle partitions.
_TASK_PICTURE_BYTES = 2 << 20
_TASK_PICTURE_PIXELS = 8 << 20
_MAX_PICTURE_TASKS = 20_000

# Deflate's maximum compression ratio, which bounds the size a corrupt header can declare.
_MAX_PIXELS_PER_BYTE = 1032.0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates the in-memory size of each row of ``df``."""
    return reduce(
        operator.add,
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to measure its approximate uncompressed size in bytes."""
    return df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0


def estimate_image_tasks(images_df: DataFrame) -> int:
    """Estimate a task count for encoded images that keeps tasks short and cores evenly loaded.

    Highly compressible images are small but no cheaper to process, so PNG ``content`` is also
    weighted by its pixel count.
    """
    spark = images_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    task_fraction = estimate_row_bytes(images_df) / _TASK_PICTURE_BYTES
    if "content" in images_df.columns:
        task_fraction = greatest(
            task_fraction, _estimate_png_pixels(col("content")) / _TASK_PICTURE_PIXELS
        )
    n_waves = math.ceil((images_df.agg(F.sum(task_fraction)).first()[0] or 0) / n_cores)
    return max(
        n_cores, min(n_waves * n_cores, max(_MAX_PICTURE_TASKS, get_task_count(spark)))
    )


def collect_small_table(
    df: DataFrame, description: str, max_bytes: int | None = None
) -> pa.Table:
    """Collect a table that every task needs in full, raising if it exceeds the size limit."""
    size = measure_size_bytes(df)
    max_bytes = max_bytes or MAX_MODEL_BYTES
    if size > max_bytes:
        raise ValueError(
            f"{description} takes {size} bytes; at most {max_bytes} are supported"
        )
    return df.toArrow()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialised DataFrame fits within the broadcast threshold."""
    return measure_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    selective: bool = False,
) -> DataFrame:
    """Join a fact table with many rows per key to a lookup table with few rows per key.

    The lookup table is materialised once and measured. A small one is broadcast to avoid shuffling
    the facts; a large one goes through ``salted_join``. Set ``selective`` for an inner or semi join
    where many large fact rows have no match: only rows that pass ``prefilter_by_key_hash`` are
    then shuffled.
    """
    lookup_df = pin(lookup_df)
    if is_broadcastable(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    if selective:
        fact_df = prefilter_by_key_hash(fact_df, lookup_df, keys)
    return salted_join(fact_df, lookup_df, keys, how)


def prefilter_by_key_hash(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter facts by the lookup's key hashes without shuffling them; allows false positives."""
    return _probe_bitmap(fact_df, _build_key_bitmap(lookup_df, keys), keys, "semi")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate large rows by key, assuming that rows with equal keys are identical.

    Duplicate keys are found from the key columns alone. Only rows whose key hash matches a
    duplicate key are shuffled, at the cost of a second scan.
    """
    duplicate_bitmap = _build_key_bitmap(
        df.groupBy(*keys).count().filter("count > 1"), keys
    )
    deduplicated_df = _probe_bitmap(df, duplicate_bitmap, keys, "semi").dropDuplicates(
        list(keys)
    )
    return _probe_bitmap(df, duplicate_bitmap, keys, "anti").unionByName(
        deduplicated_df
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join that salts the hot keys of ``fact_df`` to spread each over several tasks.

    Only the ``lookup_df`` rows of hot keys are replicated. ``how`` is inner, left, semi or anti.
    The keys of ``fact_df`` are read twice, so ``pin`` it first if they are expensive to compute.
    """
    spark, keys = fact_df.sparkSession, list(keys)
    n_splits = least(
        ceil(col("count") / get_block_rows(spark)), lit(get_task_count(spark))
    )
    hot_keys_df = broadcast(
        fact_df.groupBy(*keys)
        .count()
        .filter(n_splits > 1)
        .orderBy(desc("count"), *keys)
        .limit(_HOT_KEYS)
        .select(*keys, n_splits.cast("int").alias("_pieces"))
    )
    n_salts = coalesce(col("_pieces"), lit(1))
    # The salt comes from the row's input partition ID, which is stable across task retries. Null
    # keys never match, so their rows can use any salt.
    has_null_key = reduce(operator.or_, (col(key).isNull() for key in keys))
    salt = when(has_null_key, spark_partition_id()).otherwise(
        spark_partition_id() % n_salts
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_df = (
        fact_df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", salt)
        .drop("_pieces")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def union_all(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, parts)


def _bitmap_position(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(key_hash, 6) % _BITMAP_WORDS, bit


def _build_key_bitmap(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    word, bit = _bitmap_position(keys)
    return broadcast(df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits")))


def _probe_bitmap(
    rows: DataFrame, bitmap: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word, bit = _bitmap_position(keys)
    return rows.join(
        bitmap, (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0), how
    )


def _estimate_png_pixels(content: Column) -> Column:
    width, height = (
        conv(F.hex(substring(content, pos, 4)), 16, 10).try_cast("double")
        for pos in (17, 21)
    )
    header_pixels = when(substring(content, 13, 4) == lit(b"IHDR"), width * height)
    return least(
        zeroifnull(header_pixels), octet_length(content) * _MAX_PIXELS_PER_BYTE
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = reduce(
            operator.add,
            (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
        )
    elif not isinstance(data_type, ArrayType):
        return word_bytes
    elif isinstance(data_type.elementType, NumericType):
        payload_bytes = array_size(value) * word_bytes
    else:
        payload_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    return coalesce(payload_bytes + word_bytes, word_bytes)
