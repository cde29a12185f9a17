"""Encode text as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
import string
from functools import cached_property
from itertools import compress, product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from sightloom.llm.segments import ID_LIST_TYPE, SegmentCache, add_marker_token
from sightloom.llm.texts import to_binary_array, get_bytes_and_offsets
from sightloom.sources import storage

_UPPERCASE_LETTERS = string.ascii_uppercase
_PUNCTUATION = ".,;:!?"

_LOWERCASE_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f" [{_LOWERCASE_LETTERS}]+")

# UTF-8 characters with a lower leading byte never combine with the preceding letter.
_FIRST_COMBINING_BYTE = 0xCC

# Delimits segments batched into one tokenizer call. Chosen because it is rare in real text.
_SEGMENT_SEPARATOR = " \x7f "
_SEGMENTS_PER_TEXT = 100

# Covers every type of split point, with the adjacent characters most likely to affect tokenisation.
_PROBE_SEGMENTS = [
    *("It's", " ", " A ", " ", "\n", "\nb", "\tc", "\r", " ́e", " 12", " 3", "\x0bΣ"),
    *(
        part
        for mark in _PUNCTUATION
        for part in (" word", f"{mark}{mark}'s", f"{mark}́x")
    ),
]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file. A path without a scheme is driver-local; executors need no copy."""
    return (
        storage.read_bytes(spark, path)
        if urlparse(path).scheme
        else Path(path).read_bytes()
    )


class _PlainWordEncoder:
    """Fast path that runs only the tokenizer's model, skipping normalisation and pre-tokenisation.

    Those two steps dominate the tokenizer's run time, and plain words need neither. The vocabulary
    must have an end-of-word suffix.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        replacements = {
            c: "".join(part for part, _ in pre_tokenize(c)) for c in _LOWERCASE_LETTERS
        }
        self._spellings = {
            c: replacement
            for c, replacement in replacements.items()
            if c != replacement
        }
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Every word must start with a space."""
        id_list = []
        for start in range(0, len(words), _SEGMENTS_PER_TEXT):
            text = "".join(words[start : start + _SEGMENTS_PER_TEXT])
            for letter, replacement in self._spellings.items():
                text = text.replace(letter, replacement)
            id_list += self._model.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        token_ids = np.fromiter(id_list, np.uint32, len(id_list))
        offsets = np.append(0, np.flatnonzero(self._ends_word[token_ids]) + 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)


class DocumentEncoder:
    """Encodes documents to the tokenizer's ids, without special tokens, and appends ``end_id``.

    If the tokenizer drops whitespace and splits on punctuation, results are cached so that each
    distinct word is tokenised only once. Otherwise, texts are passed to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id

    @classmethod
    def broadcast(
        cls, spark: SparkSession, path: str, end_id: int
    ) -> Broadcast[DocumentEncoder]:
        """Broadcast an encoder so that each Python worker reuses its word cache across tasks."""
        return spark.sparkContext.broadcast(cls(read_vocabulary(spark, path), end_id))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and each text's offsets."""
        if self._ignores_capitals:
            texts = _normalise_texts(texts)
        return add_marker_token(*self._cache.encode(texts), self._end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threading, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> SegmentCache:
        can_split = np.zeros((256, 256), bool)
        if not self._encodes_words_alone():
            return SegmentCache(can_split, self._encode_each)
        can_split[:, list(string.whitespace.encode())] = True
        can_split[
            np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
        ] = True
        return SegmentCache(
            can_split, self._encode_by_kind if self._plain else self._encode_together
        )

    @cached_property
    def _plain(self) -> _PlainWordEncoder | None:
        """The plain-word fast path, if it matches the full tokenizer on every two-letter word."""
        end_of_word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not (
            end_of_word_suffix
            and self._tokenizer.pre_tokenizer
            and self._ignores_capitals
        ):
            return None
        encoder = _PlainWordEncoder(self._tokenizer)
        probe = [
            f" {first}{second}"
            for first, second in product(_LOWERCASE_LETTERS, repeat=2)
        ]
        return (
            encoder if encoder.encode(probe) == self._encode_together(probe) else None
        )

    @cached_property
    def _ignores_capitals(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = "".join(
            f"{space}{letter}b"
            for space in string.whitespace
            for letter in _UPPERCASE_LETTERS
        )
        return (
            self._encodes_words_alone()
            and not any(
                text[:1].isalpha() or text.split() != [text] for text in added_tokens
            )
            and self._ids(probe) == self._ids(" ".join(probe.lower().split()))
        )

    def _encodes_words_alone(self) -> bool:
        per_word_ids = [
            token_id
            for segment in _PROBE_SEGMENTS
            for token_id in self._ids(segment.strip())
        ]
        return len(self._ids(_SEGMENT_SEPARATOR)) == 1 and per_word_ids == self._ids(
            "".join(_PROBE_SEGMENTS)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, segments: list[str]) -> pa.ListArray:
        return pa.array(map(self._ids, segments), ID_LIST_TYPE)

    def _encode_by_kind(self, segments: list[str]) -> pa.ListArray:
        is_plain = np.fromiter(map(bool, map(_PLAIN_WORD.fullmatch, segments)), bool)
        plain_ids = self._plain.encode(list(compress(segments, is_plain.tolist())))
        other_ids = self._encode_together(
            list(compress(segments, (~is_plain).tolist()))
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_together(self, segments: list[str]) -> pa.ListArray:
        """Encode segments in batches, since per-call overhead costs as much as encoding a word."""
        [separator_id], arrays = self._ids(_SEGMENT_SEPARATOR), [
            pa.array([], ID_LIST_TYPE)
        ]
        for start in range(0, len(segments), _SEGMENTS_PER_TEXT):
            batch = segments[start : start + _SEGMENTS_PER_TEXT]
            token_ids = np.array(
                self._ids(_SEGMENT_SEPARATOR.join(["", *batch, ""])), np.uint32
            )
            separator_positions = np.flatnonzero(token_ids == separator_id)
            if len(separator_positions) == len(batch) + 1:
                offsets = (
                    separator_positions - np.arange(len(separator_positions))
                ).astype(np.int32)
                arrays.append(
                    pa.ListArray.from_arrays(
                        offsets, token_ids[token_ids != separator_id]
                    )
                )
            else:
                arrays.append(self._encode_each(batch))
        return pa.concat_arrays(arrays)


def _normalise_texts(texts: pa.StringArray) -> pa.BinaryArray:
    """Normalise ASCII whitespace and lowercase word-initial letters to reduce cache misses."""
    data, offsets = get_bytes_and_offsets(texts)
    data = data.copy()
    data[np.flatnonzero((data >= ord("\t")) & (data <= ord("\r")))] = ord(" ")
    prev_bytes = data[:-2]
    curr_bytes = data[1:-1]
    next_bytes = data[2:]
    is_initial_capital = (
        (prev_bytes == ord(" ")) & (curr_bytes >= ord("A")) & (curr_bytes <= ord("Z"))
    )
    curr_bytes[
        np.flatnonzero(is_initial_capital & (next_bytes < _FIRST_COMBINING_BYTE))
    ] += ord("a") - ord("A")
    return to_binary_array(data, offsets)
