"""A segment-level cache that avoids tokenising the same word repeatedly.

A tokenizer never merges across certain byte pairs, such as a letter followed by a space. Splitting
a corpus at those boundaries yields mostly short, repeated segments whose token ids can be cached.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightloom.llm.texts import to_binary_array, get_bytes_and_offsets

# Larger chunks contain more repeated segments but use more memory.
CHUNK_BYTES = 3 << 20

ID_LIST_TYPE = pa.list_(pa.uint32())

_CACHE_BYTES = 48 << 20
_SEGMENTS_PER_CALL = 10_000
_SCAN_BYTES = 1 << 18

# A short segment's key is its bytes padded with 0xFF, which never occurs in UTF-8. The last mask
# overwrites the entire key and applies to any longer segment.
_KEY_BYTES = 16
_KEY_PADDING_MASKS = np.frombuffer(
    b"".join(
        bytes(size).ljust(_KEY_BYTES, b"\xff") for size in [*range(_KEY_BYTES + 1), 0]
    ),
    "<u8",
).reshape(-1, 2)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


class SegmentCache:
    """Encodes texts segment by segment, using a size-bounded cache of token ids.

    ``can_cut[a, b]`` is true if splitting a text between bytes ``a`` and ``b`` never changes its
    token ids. ``encode`` is called to tokenise segments on a cache miss.

    Most segments are stored in a direct-mapped hash table. Long segments and hash collisions go to
    an overflow list that is searched once per chunk. Both lookups compare the full segment.
    """

    def __init__(
        self,
        can_cut: np.ndarray,
        encode: Callable[[list[str]], pa.ListArray],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._can_cut = can_cut.ravel()
        self._encode = encode
        self._max_bytes = max_bytes
        self._slot_bits = max(1, (max_bytes // 32).bit_length())
        # Empty slots point to entry 0, a sentinel whose key matches no segment.
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._keys = _KEY_PADDING_MASKS[:1] - 1
        self._ids = pa.array([[]], ID_LIST_TYPE)
        self._listed = pa.array([], pa.binary())
        self._listed_entries = np.empty(0, np.int64)

    def encode(
        self, texts: pa.StringArray | pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        self._make_room()
        data, text_offsets = get_bytes_and_offsets(texts)
        segment_offsets = self._cuts(data, text_offsets)
        keys = _segment_keys(data, segment_offsets)
        entries = self._slots.take(self._slots_of(keys))
        miss_indices = np.flatnonzero(
            (self._keys.take(entries, axis=0) != keys).view(np.uint16) != 0
        )
        misses = (
            to_binary_array(data, segment_offsets)
            .take(miss_indices)
            .dictionary_encode()
        )
        entries[miss_indices] = self._look_up(misses.dictionary).take(
            misses.indices.to_numpy()
        )
        ids = self._ids.take(entries)
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), id_offsets.astype(np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _SCAN_BYTES):
            block = data[start : start + _SCAN_BYTES + 1].astype(np.uint16)
            is_boundary[start + 1 : start + len(block)] = self._can_cut.take(
                block[:-1] << 8 | block[1:]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _HASH_MULTIPLIERS[0]
        hashes += keys[:, 1] * _HASH_MULTIPLIERS[1]
        hashes >>= 64 - self._slot_bits
        return hashes.view(np.int64)

    def _make_room(self) -> None:
        # Frequent segments tend to be cached early, so evict the newer half of the entries.
        while (half := len(self._ids) // 2) and (
            self._keys.nbytes + self._ids.nbytes + self._listed.nbytes > self._max_bytes
        ):
            self._slots[self._slots >= half] = 0
            self._keys, self._ids = self._keys[:half], self._ids[:half]
            retained = slice(np.searchsorted(self._listed_entries, half))
            self._listed, self._listed_entries = (
                self._listed[retained],
                self._listed_entries[retained],
            )

    def _look_up(self, distinct_segments: pa.BinaryArray) -> np.ndarray:
        """Return entry indices for segments not in the hash table, caching any new ones."""
        matches = (
            pc.index_in(self._listed, value_set=distinct_segments)
            .fill_null(-1)
            .to_numpy()
        )
        entries = np.zeros(len(distinct_segments), np.int32)
        entries[matches[matches >= 0]] = self._listed_entries[matches >= 0]
        if (is_uncached := entries == 0).any():
            entries[is_uncached] = self._remember(distinct_segments.filter(is_uncached))
        return entries

    def _remember(self, segments: pa.BinaryArray) -> np.ndarray:
        """Encode and cache new segments, and return their entry indices."""
        entries = len(self._ids) + np.arange(len(segments))
        texts = segments.cast(pa.string())
        encoded = [
            self._encode(np.asarray(texts[start : start + _SEGMENTS_PER_CALL]).tolist())
            for start in range(0, len(segments), _SEGMENTS_PER_CALL)
        ]
        data, offsets = get_bytes_and_offsets(segments)
        keys = _segment_keys(data, offsets)
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._keys = np.concatenate([self._keys, keys])

        slots = self._slots_of(keys)
        can_insert = (np.diff(offsets) <= _KEY_BYTES) & (self._slots[slots] == 0)
        self._slots[slots[can_insert]] = entries[can_insert]
        is_overflow = self._slots[slots] != entries
        self._listed = pa.concat_arrays([self._listed, segments.filter(is_overflow)])
        self._listed_entries = np.concatenate(
            [self._listed_entries, entries[is_overflow]]
        )
        return entries


def _segment_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each segment's cache key as a row of two 64-bit integers."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    prefixes = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))[
        offsets[:-1]
    ]
    keys = _KEY_PADDING_MASKS.take(np.diff(offsets), axis=0, mode="clip")
    keys |= prefixes.view("<u8").reshape(-1, 2)
    return keys


def add_marker_token(
    ids: np.ndarray, offsets: np.ndarray, marker_id: int, at_end: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``marker_id`` to each text's token ids, or prepend it if ``at_end`` is false."""
    positions = offsets[1:] if at_end else offsets[:-1]
    return np.insert(ids, positions, marker_id), offsets + np.arange(len(offsets))
