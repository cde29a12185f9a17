"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sightloom.operators.arrow import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [
    "an",
    "ber",
    "cho",
    "dé",
    "el",
    "fin",
    "go",
    "hu",
    "is",
    "ko",
    "lün",
    "ma",
    "or",
    "ta",
]
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES[:4]] for b in _SYLLABLES for a in _SYLLABLES
]
_CUMULATIVE_WEIGHTS = np.cumsum(1 / np.arange(5, len(_VOCABULARY) + 5)).tolist()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences and lines of synthetic words with Zipf-like frequencies."""
    rng = Random(seed)
    sampled_words = rng.choices(_VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(sampled_words, separators)
    ).strip()


def prose_entropy(n_words: int) -> float:
    """Return the entropy in bits of ``n_words`` of ``prose``, treating all whitespace as equal."""
    distributions = np.diff([0, *_CUMULATIVE_WEIGHTS]), np.array([20, 2, 3])
    return n_words * sum(
        np.average(np.log2(w.sum() / w), weights=w) for w in distributions
    )


def words(text: str | None, lower: bool = False) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  It's ÉTÉ, İstanbul; ΟΔΟΣ!?  é ́x y z\x1c\x85 ﬁn.,'s \n",
    "漢字かな😀\U0010fffd \x00 nul \x7f del ▁ ▁▁x <s> <0x41> <|endoftext|> <|ENDOFTEXT|>",
    "a" * 3000 + " " * 70 + "ab" * 500,
    "same line\nsame line\n\n \nsame line \nsame line",
    prose(1),
    prose(1),
    prose(2, 60_000),
]

# The ids are deliberately unsorted, sparse and sometimes negative.
EDGE_CASE_DOCUMENTS = [
    ((-1) ** n * n**9, text) for n, text in enumerate(EDGE_CASE_TEXTS)
]


def make_partitioned_df(
    spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA, parts: int = 2
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(parts)


def unpack(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()
