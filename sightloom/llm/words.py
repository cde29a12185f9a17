"""Vectorised word tokenisation with constant-time substring hashes for feature hashing."""

from __future__ import annotations

import unicodedata
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from sightloom.llm.texts import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Higher code points, nearly all of them rare ideographs, are clipped to this one before hashing.
_CODE_POINT_LIMIT = 0x20000


class TokenizedTexts:
    """A batch of texts split into words, with case-insensitive hashing.

    A word is a run of letters, marks and digits, or any run of non-whitespace if ``symbols`` is
    set. ``text_no`` maps each word to its text's index, and ``bounds`` holds each text's offsets
    into the word arrays.
    """

    def __init__(self, texts: pa.StringArray, symbols: bool = False):
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        codes = _character_codes(symbols).take(code_points, mode="clip")
        word_boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
        self._starts = word_boundaries[::2].copy()
        self._ends = word_boundaries[1::2].copy()
        self._text_starts = (
            lengths_to_offsets([len(string) + 1 for string in strings]) + 1
        )
        self.lengths = self._ends - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.text_no = np.repeat(np.arange(len(strings)), np.diff(self.bounds))

        powers, self._inverse_powers = _hash_base_powers(len(codes).bit_length())
        self._sums = np.cumsum(codes * powers[: len(codes)])

    def __len__(self) -> int:
        return len(self.lengths)

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        starts = self._starts - self._text_starts[self.text_no]
        return starts, starts + self.lengths

    def whole(self) -> np.ndarray:
        """Return the hash of each word."""
        return self._hash(self._starts, self._ends)

    def prefixes(self, length: int) -> np.ndarray:
        """Return the hash of each word's first ``length`` characters."""
        return self._hash(self._starts, np.minimum(self._starts + length, self._ends))

    def suffixes(self, length: int) -> np.ndarray:
        """Return the hash of each word's last ``length`` characters."""
        return self._hash(np.maximum(self._ends - length, self._starts), self._ends)

    def shifted(self, hashes: np.ndarray, offset: int) -> np.ndarray:
        """Return the hash of the word ``offset`` positions ahead in the same text, or 0 if none."""
        neighbour_idx = np.arange(len(self)) + offset
        in_same_text = (neighbour_idx >= self.bounds[self.text_no]) & (
            neighbour_idx < self.bounds[self.text_no + 1]
        )
        return np.roll(hashes, -offset) * in_same_text

    def triples(self) -> np.ndarray:
        """Return the hash of the trigram ending at each word."""
        hashes = self.whole()
        return (
            mix_hashes(hashes, 0)
            + mix_hashes(self.shifted(hashes, -1), 1)
            + mix_hashes(self.shifted(hashes, -2), 2)
        )

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        range_sums = self._sums.take(ends - 1) - self._sums.take(starts - 1)
        return range_sums * self._inverse_powers.take(starts)


def mix_hashes(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Rehash 64-bit values with ``salt`` so that the high bits depend on all input bits."""
    mixed = (hashes + np.uint64((salt + 1) * _HASH_BASE % (1 << 64))) * _MIX_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed * _MIX_MULTIPLIER


@cache
def _character_codes(symbols: bool) -> np.ndarray:
    """Build a lookup table from code point to case-insensitive code, with 0 for delimiters."""

    def encode_char(char: str) -> int:
        is_word_char = (
            not char.isspace() if symbols else unicodedata.category(char)[0] in "LMN"
        )
        return ord(char.lower()[0]) + 1 if is_word_char else 0

    return np.array(
        [encode_char(chr(code_point)) for code_point in range(_CODE_POINT_LIMIT + 1)],
        np.uint32,
    )


@lru_cache(3)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    """Return the first ``2 ** bits`` powers of the hash base and its inverse, mod ``2 ** 64``."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
