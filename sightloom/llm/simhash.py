"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``2r`` if and only if some *variant* is within distance
``r`` of both. Each fingerprint therefore emits all variants within half the radius, the variants
are shuffled, and fingerprints that share a variant are linked. There are no false negatives.

Variants are assigned to buckets by XOR-folding their 64 bits down to a few. Folding is linear, so a
variant's bucket is the fold of the fingerprint XOR the fold of the flip mask. All variants of a
fingerprint that map to the same bucket can therefore be shuffled as a single row and expanded
afterwards: 37 rows instead of 2,081 at radius 4 with 256 buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sightloom.functions.common import complex_literal
from sightloom.llm.components import connected_components, spanning_star_edges
from sightloom.llm.texts import add_text_columns, named
from sightloom.operators.arrow import tune_worker
from sightloom.operators.joins import lookup_join
from sightloom.session import pin, ship_package

SEED = 42

# Target number of variants per bucket. Oversized buckets are processed in multiple passes.
VARIANTS_PER_BUCKET = 1 << 21

_MIN_BUCKET_BITS = 5
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as
    a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` column containing each text's SimHash as a signed 64-bit integer."""

    def compute_fingerprints(texts: pa.StringArray) -> list[np.ndarray]:
        values = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.array(values, np.uint64).view(np.int64)]

    return add_text_columns(docs, compute_fingerprints, "fingerprint bigint", keep)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the row's connected component. Null, empty and whitespace-only texts have
    fingerprint 0, which is linked like any other. Duplicate rows are preserved. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored.
    """
    fingerprints = pin(with_fingerprints(docs, shingle_words, keep=["doc_id"]))
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents to exactly one row per near-duplicate group, keeping all columns.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by text
    hash, then by row hash. Identical rows collapse to one. All texts without words form one group.
    """
    dedup_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    keyed_docs = docs.select(dedup_key.alias("doc_id"), "text")
    groups = find_near_duplicate_groups(keyed_docs, shingle_words, max_distance)
    duplicate_keys = (
        groups.groupBy("doc_id", (col("doc_id") == col("component_id")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
        .select("doc_id", "leads")
        .transform(pin)
    )
    keyed_rows = docs.select(
        dedup_key.alias("doc_id"), struct(*map(named, docs.columns)).alias("row")
    )
    deduplicated = lookup_join(
        keyed_rows, duplicate_keys.select("doc_id"), ["doc_id"], "anti"
    )
    tied_keys = duplicate_keys.filter("leads").select("doc_id")
    if not tied_keys.isEmpty():
        min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        tied_rows = lookup_join(keyed_rows, tied_keys, ["doc_id"], "semi")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("doc_id").agg(min_hash_row)
        )
    return deduplicated.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    bucket_variants: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    The input is scanned more than once. Fingerprints are deduplicated before the search, so a group
    of exact duplicates costs the same as a single text.
    """
    distinct_fingerprints = pin(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, bucket_variants
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    group_members = pin(
        distinct_fingerprints.join(roots, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("n") > 1))
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    canonical_ids = group_members.groupBy("root").agg(F.min("first").alias("leader"))
    component_labels = lookup_join(group_members, canonical_ids, ["root"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprints, component_labels, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    bucket_variants: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits."""
    ship_package(distinct_fingerprints.sparkSession)
    reach = (max_distance + 1) // 2
    n_buckets = (
        distinct_fingerprints.count() * len(_flip_masks(reach)) // bucket_variants
    )
    bits = max(_MIN_BUCKET_BITS, n_buckets.bit_length())

    def find_bucket_edges(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tune_worker()
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        edges = _link_bucket(
            fingerprints, key[0].as_py(), bits, max_distance, bucket_variants
        )
        return pa.table(
            [endpoints.view(np.int64) for endpoints in edges], names=["left", "right"]
        )

    shifted = (shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, bits))
    base_bucket = reduce(Column.bitwiseXOR, shifted).bitwiseAND((1 << bits) - 1)
    mask_folds = complex_literal(
        list(_flip_masks_by_fold(reach, bits)), "array<bigint>"
    )
    return (
        distinct_fingerprints.select(
            "fingerprint", base_bucket.alias("home"), explode(mask_folds).alias("move")
        )
        .select("fingerprint", col("home").bitwiseXOR(col("move")).alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "left bigint, right bigint")
    )


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    shifted = (values >> shift for shift in range(0, 64, bits))
    return reduce(np.bitwise_xor, shifted) & ((1 << bits) - 1)


@cache
def _flip_masks(reach: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``reach`` bits set."""
    bit_sets = (
        bit_set
        for size in range(reach + 1)
        for bit_set in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in bit_set) for bit_set in bit_sets], np.uint64
    )


@cache
def _flip_masks_by_fold(reach: int, bits: int) -> dict[int, np.ndarray]:
    return dict(_group_by_key(_flip_masks(reach), _xor_fold(_flip_masks(reach), bits)))


def _group_by_key(
    values: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys)
    distinct_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys.tolist(), np.split(values[order], group_starts[1:]))


def _link_bucket(
    fingerprints: np.ndarray,
    bucket: int,
    bits: int,
    max_distance: int,
    bucket_variants: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand one bucket's variants and return at most one edge per fingerprint."""
    masks_by_fold = _flip_masks_by_fold((max_distance + 1) // 2, bits)
    blocks = [
        (block, masks_by_fold[fold])
        for fold, group in _group_by_key(
            fingerprints, _xor_fold(fingerprints, bits) ^ bucket
        )
        for block in np.array_split(
            group, 1 + len(group) * len(masks_by_fold[fold]) // bucket_variants
        )
    ]
    n_passes = 1 + sum(len(block) * len(masks) for block, masks in blocks) // (
        2 * bucket_variants
    )
    edges = (fingerprints[:0], fingerprints[:0])
    for pass_index in range(n_passes):
        variants, sources = [], []
        for block, masks in blocks:
            expanded = (block[:, None] ^ masks).ravel()
            in_pass = (
                _multiplicative_hash(expanded, 32) % n_passes == pass_index
                if n_passes > 1
                else slice(None)
            )
            variants.append(expanded[in_pass])
            sources.append(np.repeat(block, len(masks))[in_pass])
        pairs = _verified_collision_pairs(
            np.concatenate(variants), np.concatenate(sources), max_distance
        )
        edges = spanning_star_edges(*map(np.concatenate, zip(edges, pairs)))
    return edges


def _verified_collision_pairs(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each variant's source fingerprints with the source nearest to that variant.

    Only pairs within ``max_distance`` are returned. They have the same connectivity as all matching
    pairs, even when an odd radius excludes some pairs that share a variant.
    """
    sorted_variants = np.sort(variants)
    collision_bitmap = np.zeros(1 << 20, bool)
    collision_bitmap[
        _multiplicative_hash(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]], 20
        )
    ] = True
    is_candidate = collision_bitmap[_multiplicative_hash(variants, 20)]
    variants = variants[is_candidate]
    sources = sources[is_candidate]

    order = np.lexsort((np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    is_match = (sources != nearest) & (
        np.bitwise_count(sources ^ nearest) <= max_distance
    )
    return sources[is_match], nearest[is_match]


def _multiplicative_hash(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15) >> (64 - bits)).view(np.int64)
