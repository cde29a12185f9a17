"""On-disk storage for a tokenised corpus, using grammar-compressed shards with random access.

A store is a versioned directory of two Parquet tables. ``shards`` has one row per run of
consecutive documents, with their ids, lengths and serialised ``Grammar`` arrays. ``parts`` has one
row per partition that wrote shards, with the global offset of that partition's first token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from sightloom.llm.grammar import Grammar
from sightloom.llm.segments import CHUNK_BYTES
from sightloom.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    map_texts,
    iter_text_chunks,
)
from sightloom.llm.tokens import DocumentEncoder
from sightloom.operators.arrow import map_batches, create_small_df
from sightloom.sources import storage

_PART_SCHEMA = "part int, part_start bigint"
_SHARD_SCHEMA = (
    "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in Grammar._fields)
)

# Rows are megabytes in size and readers load a whole row group, so keep row groups to a few rows.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Tokenise ``docs`` and write them in ascending ``doc_id`` order as a new version of ``path``.

    ``end_id`` is appended to every document, so a null or empty text has only that token. A shard
    is flushed once it reaches ``shard_tokens``, always at a document boundary. Null ids sort first;
    rows with duplicate ids are all stored, ordered by text hash. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder.broadcast(spark, tokenizer_path, end_id)

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        first_batch, start = next(batches, None), 0
        if first_batch is None:
            return
        for doc_ids, doc_tokens in _iter_shards(
            chain([first_batch], batches), encoder.value, shard_tokens
        ):
            lengths = [len(tokens) for tokens in doc_tokens]
            grammar = Grammar.compress(np.concatenate(doc_tokens))
            header = (
                first_batch["part"][0].as_py(),
                start,
                sum(lengths),
                doc_ids,
                lengths,
            )
            yield [[value] for value in (*header, *grammar.to_bytes())]
            start += sum(lengths)

    # The last two keys let a skewed doc_id span several partitions, even if its rows are identical.
    sort_keys = ["doc_id", "text_hash", "part"]
    sorted_docs = (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .withColumn("part", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    with storage.new_version(spark, path) as version_dir:
        shards = map_texts(sorted_docs, compress_partition, _SHARD_SCHEMA)
        shards.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{version_dir}/shards")
        token_counts = (
            _read(spark, version_dir, "shards", _SHARD_SCHEMA)
            .groupBy("part")
            .sum("n_tokens")
        )
        part_sizes = dict(sorted(token_counts.collect()))
        part_offsets = zip(part_sizes, accumulate(part_sizes.values(), initial=0))
        create_small_df(spark, part_offsets, _PART_SCHEMA).write.parquet(
            f"{version_dir}/parts"
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` holds little-endian
    unsigned 32-bit integers.
    """

    def decode(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for shard, grammar in _iter_grammars(batch):
            offsets = lengths_to_offsets(shard["doc_lengths"])
            token_ids = to_binary_array(grammar.expand(0, shard["n_tokens"]), offsets)
            yield shard["doc_ids"], shard["start"] + offsets[:-1], shard[
                "doc_lengths"
            ], token_ids

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(_read_shards_with_offsets(spark, path), decode, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus offsets ``[start, stop)``, decoding only that range.

    Returns one row of ``start`` and ``token_ids`` for each shard that overlaps the range.
    """

    def decode(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for shard, grammar in _iter_grammars(batch):
            local_start, local_stop = (np.array([start, stop]) - shard["start"]).clip(
                0, shard["n_tokens"]
            )
            yield [shard["start"] + local_start], [
                grammar.expand(local_start, local_stop).tobytes()
            ]

    shard_end = col("start") + col("n_tokens")
    overlaps_range = greatest("start", lit(start)) < least(shard_end, lit(stop))
    shards = _read_shards_with_offsets(spark, path).filter(overlaps_range)
    return map_batches(shards, decode, "start bigint, token_ids binary")


def _iter_shards(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, doc_tokens, n_tokens = [], [], 0
    for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
        token_ids, offsets = encoder.encode(texts)
        for doc_id, tokens in zip(
            rows["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            doc_tokens.append(tokens)
            n_tokens += len(tokens)
            if n_tokens >= shard_tokens:
                yield doc_ids, doc_tokens
                doc_ids, doc_tokens, n_tokens = [], [], 0
    if doc_tokens:
        yield doc_ids, doc_tokens


def _read(spark: SparkSession, version_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(
        storage.escape_glob(f"{version_dir}/{table}")
    )


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, converting ``start`` from a partition-local to a global token offset."""
    version_dir = storage.resolve_read_path(spark, path)
    # Safe to broadcast: only 12 bytes per written partition.
    parts = broadcast(_read(spark, version_dir, "parts", _PART_SCHEMA))
    shards = _read(spark, version_dir, "shards", _SHARD_SCHEMA).join(parts, "part")
    return shards.withColumn("start", col("part_start") + col("start"))


def _iter_grammars(batch: pa.RecordBatch) -> Iterator[tuple[dict, Grammar]]:
    for row_idx in range(len(batch)):
        [shard] = batch.slice(row_idx, 1).to_pylist()
        yield shard, Grammar.from_bytes([shard[name] for name in Grammar._fields])
