"""Test both token encoders against their reference libraries on synthetic texts."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sightloom.llm.pieces import (
    PieceModel,
    PrefixTableEncoder,
    decode_pieces,
    encode_pieces,
)
from sightloom.llm.segments import ID_LIST_TYPE, SegmentCache
from sightloom.llm.tokens import DocumentEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_partitioned_df,
    prose,
    unpack,
)
from tests.support import index_by, rows

FRAGMENTS = [*" \n\t.,'!:▁\x7f́\xa0Σé1", "  ", "'s", "the", "ing", "A", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
        "".join
    ),
    min_size=1,
    max_size=4,
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=300)


def split(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def word_encoder(word_path):
    return DocumentEncoder(Path(word_path).read_bytes(), end_id=7)


@pytest.fixture(scope="module")
def piece_model(piece_path):
    return PieceModel(Path(piece_path).read_bytes())


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_library(word_encoder, word_ids, texts):
    assert split(*word_encoder.encode(pa.array(texts))) == [
        [*word_ids(text), 7] for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("  aeghinrst" + bytes(range(0xDD, 0x100)).decode("latin-1")), min_size=1
    )
)
def test_plain_word_fast_path_matches_library(word_encoder, word_ids, texts):
    assert word_encoder._plain is not None
    assert split(*word_encoder.encode(pa.array(texts))) == [
        [*word_ids(text), 7] for text in texts
    ]


def test_case_is_preserved_where_it_affects_token_ids(word_encoder, word_ids):
    accented = [
        f" {letter}{chr(mark)}x" for letter in "AHIJTWY" for mark in range(0x2F0, 0x370)
    ]
    texts = [
        *accented,
        "a <|ENDOFTEXT|> <|endoftext|>",
        "a ",
        "Word\fWord word\nÉa Aé 'S",
        " Z",
    ]
    assert split(*word_encoder.encode(pa.array(texts))) == [
        [*word_ids(text), 7] for text in texts
    ]


@pytest.mark.parametrize("max_bytes", [0, 2000, 1 << 20])
def test_cache_distinguishes_segments_differing_only_in_suffix(max_bytes):
    texts = [
        "x" * size + suffix
        for size in range(20)
        for suffix in ("", "\0", "\0\0", "y", "é")
    ]
    cache = SegmentCache(
        np.zeros((256, 256), bool),
        lambda segments: pa.array(
            [list(segment.encode()) for segment in segments], ID_LIST_TYPE
        ),
        max_bytes,
    )
    for batch in (texts, texts[::-1], [""], texts[::3]):
        assert split(*cache.encode(pa.array(batch))) == [
            list(text.encode()) for text in batch
        ]


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoded = DocumentEncoder(Path(path).read_bytes(), end_id=0).encode(pa.array(texts))
    assert split(*encoded) == [[*encoding.ids, 0] for encoding in expected]


@pytest.mark.parametrize(
    ("max_bytes", "forgets"), [(0, True), (500, True), (1 << 20, False)]
)
def test_cache_eviction_does_not_change_token_ids(max_bytes, forgets):
    can_split = np.zeros((256, 256), bool)
    cache_misses = []
    can_split[:, ord(" ")] = True

    def encode_segments(segments):
        cache_misses.extend(segments)
        return pa.array([list(segment.encode()) for segment in segments], ID_LIST_TYPE)

    cache = SegmentCache(can_split, encode_segments, max_bytes)
    for text in map(prose, range(5)):
        assert split(*cache.encode(pa.array([text, ""]))) == [list(text.encode()), []]
    assert (len(cache_misses) > len(set(cache_misses))) == forgets


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=25
    ),
    st.text("ab", max_size=30),
)
def test_prefix_table_matches_bpe_merging_for_any_ranks_and_ties(ranks, text):
    pieces = {
        piece: (i, ranks.get(piece, 0)) for i, piece in enumerate(["a", "b", *ranks])
    }
    symbols = list(text)
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        pos = min(merges)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert PrefixTableEncoder(pieces, []).encode(text) == [
        pieces[symbol][0] for symbol in symbols
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_piece_encoding_matches_library(piece_model, piece_library, texts):
    assert split(
        *piece_model.encode(pa.array(texts), markers=False)
    ) == piece_library.encode(texts)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 172, 198, 258, 259, 28705]) | st.integers(0, 400)
    )
)
def test_piece_decoding_matches_library(piece_model, piece_library, ids):
    [text] = piece_model.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert text == piece_library.decode(ids)


def test_encodes_and_decodes_dataframe(spark, piece_path, piece_library):
    encoded_df = encode_pieces(
        make_partitioned_df(spark, EDGE_CASE_DOCUMENTS), piece_path
    )
    actual = index_by(rows(decode_pieces(encoded_df, piece_path)), "doc_id")
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = piece_library.encode(text or "", add_bos=True, add_eos=True)
        assert (unpack(actual[doc_id]["token_ids"]), actual[doc_id]["n_tokens"]) == (
            ids,
            len(ids),
        )
        assert actual[doc_id]["decoded"] == piece_library.decode(ids)


def test_null_ids_decode_to_empty_string(spark, piece_path):
    [row] = rows(
        decode_pieces(
            make_partitioned_df(spark, [(None,)], "token_ids binary"), piece_path
        )
    )
    assert row["decoded"] == ""
