"""Parse chat and upload request bodies and format the responses."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    from_json,
    lit,
    map_filter,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    unbase64,
    when,
    xxhash64,
)

from sightloom.functions.common import ColumnOrName, as_column, bind_once

BODY_SCHEMA = "result struct<resolvedQuery variant, parameters map<string, string>>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATA_URL_PREFIX = r"\Adata:image/(png|jpg|jpeg);base64,"


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. Returns false for null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.hex(xxhash64(text))
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    items = from_json(wrapped, "array<string>", _STRICT_JSON)
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def parse_body(body: ColumnOrName) -> Column:
    """Parse a chat request into ``struct<utterance, parameters>``, or null if it is not valid JSON.

    Null parameters and non-string utterances are treated as missing.
    """

    def extract_fields(result: Column) -> Column:
        query = result["resolvedQuery"]
        utterance = when(schema_of_variant(query) == "STRING", query.cast("string"))
        parameters = map_filter(
            result["parameters"], lambda _, value: value.isNotNull()
        )
        return struct(utterance.alias("utterance"), parameters.alias("parameters"))

    result = from_json(body, BODY_SCHEMA, _STRICT_JSON)["result"]
    return when(is_json(body), bind_once(result, extract_fields))


def decode_payload(body: ColumnOrName) -> Column:
    """Decode an upload to bytes, returning null unless it is non-empty, padded, standard base64.

    A leading data URL prefix and all line breaks are ignored.
    """

    def decode(text: Column) -> Column:
        is_base64 = (octet_length(text) % 4 == 0) & text.rlike(
            r"\A[A-Za-z0-9+/]++={0,2}\z"
        )
        return when(is_base64, unbase64(text))

    payload = regexp_replace(body, _DATA_URL_PREFIX, "")
    return bind_once(replace(replace(payload, lit("\r")), lit("\n")), decode)


def encode_payload(content: ColumnOrName) -> Column:
    """Encode bytes as padded standard base64 without line breaks."""
    return replace(base64(content), lit("\r\n"))


def render_template(template: str) -> Column:
    """Fill each ``{column}`` placeholder with its column value. Returns null if any is null."""
    parts = []
    for text, col_name, _, _ in Formatter().parse(template):
        parts += [lit(text), col(col_name)] if col_name else [lit(text)]
    return concat(*parts)


def build_reply_json(speech: ColumnOrName, source: str, *keys: ColumnOrName) -> Column:
    """Build the JSON response for a chat client, starting with the recipient's ``keys``."""
    speech = as_column(speech)
    fields = (
        speech.alias("speech"),
        speech.alias("displayText"),
        lit(source).alias("source"),
    )
    return to_json(struct(*keys, *fields))


def build_selection_json(links: ColumnOrName, *keys: ColumnOrName) -> Column:
    """Build the JSON payload listing the images a gallery page should display."""
    return to_json(struct(*keys, as_column(links).alias("data")))
