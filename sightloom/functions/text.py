"""Tokenisers and helpers for token sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_repeat,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
)

from sightloom.functions.common import ColumnOrName

# Special tokens in the caption vocabulary: start of sentence, end of sentence and unknown word.
START_TOKEN = "<S>"
END_TOKEN = "</S>"
UNKNOWN_TOKEN = "<UNK>"

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def split_tokens(text: ColumnOrName) -> Column:
    """Split on spaces and line breaks, dropping empty tokens. Tabs are not delimiters."""
    return array_remove(split(text, "[ \r\n]"), "")


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and extract its alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def tokenize_caption(text: ColumnOrName) -> Column:
    """Tokenise into lowercase words and single punctuation marks, adding start and end tokens."""
    tokens = regexp_extract_all(
        lower(text), lit(rf"{_WORD_PATTERN}|\P{{IsWhite_Space}}"), 0
    )
    return concat(array(lit(START_TOKEN)), tokens, array(lit(END_TOKEN)))


def sentence(tokens: ColumnOrName) -> Column:
    """Drop the first and last tokens and join the rest with spaces."""
    return array_join(F.slice(tokens, 2, greatest(size(tokens) - 2, lit(0))), " ")


def shift_sequence(ids: ColumnOrName) -> dict[str, Column]:
    """Build the training inputs, next-token targets and mask from a sequence of token ids."""
    length = size(ids) - 1
    return {
        "input_ids": F.slice(ids, 1, length),
        "target_ids": F.slice(ids, 2, length),
        "mask": array_repeat(lit(1), length),
    }


def pad_with_zeros(values: ColumnOrName, length: Column) -> Column:
    """Right-pad ``values`` with zeros to ``length``."""
    return concat(values, array_repeat(lit(0), length - size(values)))
