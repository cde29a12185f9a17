"""SentencePiece BPE encoding and decoding, with a prefix-table encoder.

A token list is the BPE encoding of its text if and only if every adjacent pair is *compatible*,
meaning their concatenated text encodes to exactly those two tokens. Each prefix of a text therefore
has one possible last token: the piece that ends there and is compatible with the last token of the
preceding prefix. An Aho-Corasick automaton finds the pieces ending at each position, a single pass
fills the table, and backtracking recovers the ids. No merges are applied to the input text, and
encoding runs in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from sightloom.llm.segments import (
    CHUNK_BYTES,
    ID_LIST_TYPE,
    SegmentCache,
    add_marker_token,
)
from sightloom.llm.texts import add_text_columns, to_binary_array, get_bytes_and_offsets
from sightloom.llm.tokens import read_vocabulary
from sightloom.session import ship_package

_SPACE_MARKER = "▁"

# Prefix table sentinel for the start of the text or a character encoded with byte fallback.
_BOUNDARY = -1

_MAX_CACHED_PAIRS = 1 << 18

# These two bytes never occur in valid UTF-8, so decoding uses them as sentinels: 0xFF represents a
# control token, and 0xFE replaces the byte token 0xFF.
_CONTROL, _BROKEN = b"\xff", b"\xfe"
_INVALID_BYTE_REPLACEMENTS = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {
    0xDCFF: ""
}


class PrefixTableEncoder:
    """BPE encoder over ``pieces``, a mapping of piece to (id, rank). Lower ranks merge first."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: Sequence[int]):
        self._byte_ids = byte_ids
        self._ranks = {piece: rank for piece, (_, rank) in pieces.items()}
        self._histories, self._lengths = {}, {}
        self._automaton = ahocorasick.Automaton()
        for piece, (token_id, _) in pieces.items():
            history = self._merge_history(piece)
            # Skip unreachable pieces: if its own text does not merge into a piece, no text does.
            if history[-1][0] == piece:
                self._histories[token_id], self._lengths[token_id] = history, len(piece)
                self._automaton.add_word(piece, (token_id, len(piece)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids."""
        # Entry n is the last token of the prefix ending at character n; -1 is the empty prefix.
        last_token = [_BOUNDARY] * (len(text) + 1)
        is_compatible = self._compatible
        for end, (token_id, length) in self._automaton.iter(text):
            if last_token[end] == _BOUNDARY:
                prev_id = last_token[end - length]
                if prev_id == _BOUNDARY or is_compatible(prev_id, token_id):
                    last_token[end] = token_id
        ids, end = [], len(text) - 1
        while end >= 0:
            if last_token[end] == _BOUNDARY:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
                end -= 1
            else:
                ids.append(last_token[end])
                end -= self._lengths[last_token[end]]
        return ids[::-1]

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on ``piece`` and return (first symbol, last symbol, next merge rank) per step."""
        symbols, history = list(piece), []
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            min_rank = min(ranks, default=inf)
            history.append((symbols[0], symbols[-1], min_rank))
            if min_rank == inf:
                return history
            pos = ranks.index(min_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both tokens' merges and return True if no cross-boundary merge takes priority."""
        left_steps = iter(self._histories[left_id])
        right_steps = iter(self._histories[right_id])
        (_, tail, left_rank), (head, _, right_rank) = next(left_steps), next(
            right_steps
        )
        while True:
            # Rank ties are broken in favour of the leftmost merge.
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                _, tail, left_rank = next(left_steps)
            else:
                head, _, right_rank = next(right_steps)


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation beyond a leading space.

    The SentencePiece library is only used to read the model file. Lookup tables are built lazily,
    once per worker.
    """

    def __init__(self, model_proto: bytes):
        self._definition = model_proto

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast[PieceModel]:
        """Load the model at ``path`` and broadcast it to the executors."""
        return spark.sparkContext.broadcast(cls(read_vocabulary(spark, path)))

    def encode(
        self, texts: pa.StringArray, markers: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets; ``markers`` adds BOS and EOS."""
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, _SPACE_MARKER, " "), ""
        )
        encoded = self._cache.encode(pc.if_else(pc.equal(texts, ""), "", prefixed))
        if markers:
            encoded = add_marker_token(
                *encoded, self._vocabulary.bos_id(), at_end=False
            )
            encoded = add_marker_token(*encoded, self._vocabulary.eos_id())
        return encoded

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice of ``ids`` to text, replacing every invalid UTF-8 byte with U+FFFD."""
        data, byte_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(offsets.tolist()):
            raw_bytes = (
                data[byte_offsets[start] : byte_offsets[end]].tobytes().rstrip(_CONTROL)
            )
            content = raw_bytes.lstrip(_CONTROL)
            if content and self._is_piece(
                int(ids[start + len(raw_bytes) - len(content)])
            ):
                content = content.removeprefix(b" ")
            try:
                texts.append(content.decode())
            except UnicodeDecodeError:
                texts.append(
                    content.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                )
        return texts

    @cached_property
    def _vocabulary(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _is_piece(self, token_id: int) -> bool:
        model = self._vocabulary
        return not (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_byte(token_id)
        )

    def _spelling(self, token_id: int) -> str:
        return self._vocabulary.id_to_piece(token_id).replace(_SPACE_MARKER, " ")

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self._vocabulary.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        model = self._vocabulary
        texts = (
            (
                self._spelling(token_id)
                if self._is_piece(token_id)
                else model.decode([token_id])
            )
            for token_id in range(len(model))
        )
        surfaces = [text.encode() or _CONTROL for text in texts]
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte]).replace(_CONTROL, _BROKEN)
        return pa.array(surfaces, pa.binary())

    @cached_property
    def _cache(self) -> SegmentCache:
        model = self._vocabulary
        token_ids = filter(self._is_piece, range(len(model)))
        pieces = {
            self._spelling(token_id): (token_id, -model.get_score(token_id))
            for token_id in token_ids
        }
        encoder = PrefixTableEncoder(pieces, self._byte_ids)
        test_text = "  ﬁ\t\U0010fffd " + "".join(list(pieces)[::37])
        if encoder.encode(f" {test_text}") != model.encode(test_text):
            raise ValueError(
                "only BPE models with byte fallback and no normalisation are supported"
            )

        can_split = np.ones((256, 256), bool)
        # Never split inside a UTF-8 character or between bytes that are adjacent in any piece.
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return SegmentCache(
            can_split,
            lambda segments: pa.array(map(encoder.encode, segments), ID_LIST_TYPE),
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    markers: bool = True,
    round_trip: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian uint32) to every row, without a shuffle.

    The ids match the SentencePiece library's output for texts of any length. ``markers`` adds the
    BOS and EOS ids, which are the only tokens of a null or empty text. ``round_trip`` also decodes
    the ids into a ``decoded`` column in the same pass. Empty input gives empty output.
    """
    model = PieceModel.broadcast(docs.sparkSession, model_path)

    def encode_batch(texts: pa.StringArray) -> list:
        ids, offsets = model.value.encode(texts, markers)
        columns = [np.diff(offsets), to_binary_array(ids, offsets)]
        return [*columns, model.value.decode(ids, offsets)] if round_trip else columns

    added_schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return add_text_columns(docs, encode_batch, added_schema, keep, CHUNK_BYTES)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null gives an empty string; out-of-range ids fail."""
    ship_package(df.sparkSession)
    model = PieceModel.broadcast(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        data, byte_offsets = get_bytes_and_offsets(
            token_ids.cast(pa.binary()).fill_null(b"")
        )
        return pa.array(
            model.value.decode(data.view("<u4"), byte_offsets // 4), pa.string()
        )

    return df.withColumn("decoded", decode("token_ids"))
