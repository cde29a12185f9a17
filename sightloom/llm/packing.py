"""Harmonic bin packing of documents into training sequences.

A piece is in size class ``k`` if exactly ``k`` pieces of its length fit in one sequence. Each class
fills its own sequences, with ``k`` pieces each. This needs no sorting or shared state, so each task
packs its own partition and no tokens are shuffled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)

from sightloom.llm.segments import CHUNK_BYTES
from sightloom.llm.texts import map_texts, iter_text_chunks
from sightloom.llm.tokens import DocumentEncoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, size_class int, n_tokens bigint, token_ids binary, pieces array<struct<"
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)

_ID_BYTES = 4

# A split made to reduce padding must leave a remainder of at least this many tokens.
_MIN_REMAINDER_TOKENS = 16


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


Bin = tuple[int | None, list[Piece]]


def piece_lengths(n_tokens: int, capacity: int, max_waste: float) -> Iterator[int]:
    """Yield piece lengths for a document so that each nearly fills a slot of its size class."""
    n_full, remainder = divmod(n_tokens, capacity)
    yield from [capacity] * n_full
    while remainder >= 2 * _MIN_REMAINDER_TOKENS:
        if capacity // (capacity // remainder) - remainder <= max_waste * n_tokens:
            break
        slot_size = capacity // (
            capacity // (remainder - _MIN_REMAINDER_TOKENS + 1) + 1
        )
        yield slot_size
        remainder -= slot_size
    if remainder:
        yield remainder


class HarmonicPacker:
    """Per-task bin packer with at most one open bin per size class, about ``2 * sqrt(capacity)``."""

    def __init__(self, capacity: int, max_waste: float):
        self._capacity = capacity
        self._max_waste = max_waste
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> Iterator[Bin]:
        """Add a document and yield any bins it completes, each with its size class."""
        start = 0
        for length in piece_lengths(len(token_ids), self._capacity, self._max_waste):
            size_class = self._capacity // length
            piece = Piece(
                doc_id,
                start,
                len(token_ids),
                token_ids[start : start + length].tobytes(),
            )
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield size_class, self._open.pop(size_class)
            start += length

    def finish(self) -> Iterator[Bin]:
        """Flush the open bins, repacking them into full bins and then power-of-two-sized bins."""
        pending = deque(
            piece for key in sorted(self._open) for piece in self._open.pop(key)
        )
        remaining_tokens = sum(piece.length for piece in pending)
        while remaining_tokens:
            free_space = (
                self._capacity
                if remaining_tokens >= self._capacity
                else 1 << (remaining_tokens.bit_length() - 1)
            )
            remaining_tokens -= free_space
            pieces = []
            while free_space:
                piece, remainder = pending.popleft().split(free_space)
                if remainder.length:
                    pending.appendleft(remainder)
                pieces.append(piece)
                free_space -= piece.length
            yield None, pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_waste: float = 0.01,
) -> DataFrame:
    """Tokenise ``docs`` and pack each token into exactly one sequence of at most ``capacity``.

    Returns one row per sequence. ``token_ids`` holds unpadded little-endian uint32 ids, and
    ``pieces`` maps each slice to its source document. ``sequence_id`` is unique but not consecutive.

    A document is split at multiples of ``capacity``, and again wherever padding its slot would
    exceed ``max_waste`` times the document length; set it to 1 to disable these extra splits. Bins
    still open at the end of a task are flushed as sequences with a null ``size_class``, whose
    length is ``capacity`` or a power of two.

    A null or empty text is encoded as just ``end_id``. Rows with a null or duplicate ``doc_id`` are
    packed as separate documents. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = DocumentEncoder.broadcast(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        packer = HarmonicPacker(capacity, max_waste)
        sequence_ids = None
        for batch, texts in iter_text_chunks(batches, CHUNK_BYTES):
            sequence_ids = sequence_ids or count(batch["row_no"][0].as_py())
            token_ids, offsets = encoder.value.encode(texts)
            documents = zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )
            yield _bins_to_columns(
                [full_bin for doc in documents for full_bin in packer.add(*doc)],
                sequence_ids,
            )
        if sequence_ids:
            yield _bins_to_columns(list(packer.finish()), sequence_ids)

    # Each task's sequence ids start at its first row number, far from any other task's range.
    numbered_df = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("row_no")
    )
    return map_texts(numbered_df, pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a CRC-32 checksum of its token ids."""
    piece_ids = substring(
        "token_ids", col("offset") * _ID_BYTES + 1, col("length") * _ID_BYTES
    )
    checksum = crc32(piece_ids).alias("ids_crc32")
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _bins_to_columns(bins: list[Bin], sequence_ids: Iterator[int]) -> list[list]:
    def to_structs(pieces: list[Piece]) -> list[tuple]:
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        return [
            (p.doc_id, p.start, p.length, p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ]

    token_buffers = [b"".join(piece.ids for piece in pieces) for _, pieces in bins]
    return [
        [next(sequence_ids) for _ in bins],
        [size_class for size_class, _ in bins],
        [len(buffer) // _ID_BYTES for buffer in token_buffers],
        token_buffers,
        [to_structs(pieces) for _, pieces in bins],
    ]
