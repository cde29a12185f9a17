"""Shared helpers for the column expression modules."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def complex_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts in one JVM call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, avoiding per-element re-evaluation in array lambdas."""
    return transform(array(value), func)[0]
