"""Clean, deduplicate and rank the tags returned by an image tagging service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    sort_array,
    struct,
    transform,
)

from sightloom.functions.common import ColumnOrName, bind_once
from sightloom.functions.vectors import is_finite


def rank_tags(concepts: ColumnOrName) -> Column:
    """Keep the highest finite score per tag and sort by descending score, breaking ties by tag.

    Returns an array of ``struct<tag, score>``, which is empty if there are no valid entries.
    """
    valid = F.filter(
        concepts, lambda item: item["tag"].isNotNull() & is_finite(item["score"])
    )
    keyed = transform(valid, lambda item: struct(-item["score"], item.alias("item")))

    def deduplicate_by_tag(ranked: Column) -> Column:
        def keep_first(tags: Column) -> Column:
            return F.filter(
                ranked, lambda item, i: array_position(tags, item["tag"]) == i + 1
            )

        return bind_once(ranked["tag"], keep_first)

    return coalesce(bind_once(sort_array(keyed)["item"], deduplicate_by_tag), array())
