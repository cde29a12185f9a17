"""Derive an image's root directory, class label and deterministic split from its relative path."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    lower,
    regexp_replace,
    replace,
    sha1,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

from sightloom.functions.common import ColumnOrName, as_column

IMAGE_EXTENSIONS = ("png", "PNG", "jpg", "JPG", "jpeg", "JPEG")

# Hash-based split: the maximum class size, and the marker that ends the hashed prefix of a path.
MAX_IMAGES_PER_CLASS = 2**27 - 1
NO_HASH_MARKER = "_nohash_"

_SCHEME_AND_HOST = r"^[a-z0-9]+:(//[^/]*)?"
_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def relative_to(base_dir: str, uri: ColumnOrName) -> Column:
    """Decode a file URI from a Spark reader into a path relative to the qualified ``base_dir``."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    prefix_length = len(re.sub(_SCHEME_AND_HOST, "", base_dir).rstrip("/")) + 1
    return substr(regexp_replace(decoded, _SCHEME_AND_HOST, ""), lit(prefix_length + 1))


def is_class_image(path: ColumnOrName) -> Column:
    """Check whether a path has the form ``train|test/<folder>/<name>.<image extension>``."""
    extensions = "|".join(IMAGE_EXTENSIONS)
    return as_column(path).rlike(rf"\A(?:train|test)/[^/]+/[^/]+\.(?:{extensions})\z")


def path_root(path: ColumnOrName) -> Column:
    """Return the first segment of a path."""
    return substring_index(path, "/", 1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the name of a file's parent directory."""
    return substring_index(substring_index(path, "/", -2), "/", 1)


def label_from_path(path: ColumnOrName) -> Column:
    """Lowercase the parent directory name and replace each run outside a-z and 0-9 with a space."""
    return regexp_replace(lower(parent_folder(path)), "[^a-z0-9]+", " ")


def hash_percent(path: ColumnOrName) -> Column:
    """Hash the path up to ``NO_HASH_MARKER`` to a number in ``[0, 100]``."""
    digest = sha1(substring_index(path, NO_HASH_MARKER, 1))
    low_bits = conv(substring(digest, -7, 7), 16, 10).cast("bigint")
    return low_bits % (MAX_IMAGES_PER_CLASS + 1) * (100.0 / MAX_IMAGES_PER_CLASS)


def hash_split(
    percent: ColumnOrName, validation_pct: float = 10.0, testing_pct: float = 10.0
) -> Column:
    """Map a ``hash_percent`` value to a dataset split. Adding files never reassigns existing ones."""
    percent = as_column(percent)
    return (
        when(percent < validation_pct, "validation")
        .when(percent < validation_pct + testing_pct, "testing")
        .otherwise("training")
    )


def matches_any(path: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Check whether a path matches any glob pattern. Only ``**`` matches across directories."""

    def glob_to_regex(pattern: str) -> str:
        parts = re.split(r"(\*\*|\*|\?)", pattern)
        return "".join(_WILDCARDS.get(part, re.escape(part)) for part in parts)

    return as_column(path).rlike(
        rf"(?s)\A(?:{'|'.join(map(glob_to_regex, patterns))})\z"
    )
