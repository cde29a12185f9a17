"""Parse and format numeric text lines in the ``v1 v2 ...`` and ``label,v1 v2 ...`` layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    concat,
    greatest,
    instr,
    lit,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from sightloom.functions.common import ColumnOrName, as_column, bind_once
from sightloom.functions.vectors import is_finite

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
NUMBER_PATTERN = r"[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def parse_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, returning null unless the whole string is a finite number."""
    value = as_column(text).try_cast("double")
    return when(
        as_column(text).rlike(rf"\A{NUMBER_PATTERN}\z") & is_finite(value), value
    )


@dataclass(frozen=True)
class LineLayout:
    """A line format of ``width`` numbers delimited by single separators.

    If ``label`` is set, the line must start with a label matching that regex, followed by a comma.
    One trailing separator is allowed.
    """

    width: int
    label: str | None = None
    separator: str = " "

    @property
    def pattern(self) -> str:
        """The regex that matches a full line."""
        prefix = f"(?:{self.label})," if self.label else ""
        sep = rf"\Q{self.separator}\E"
        return rf"\A{prefix}{NUMBER_PATTERN}(?:{sep}{NUMBER_PATTERN}){{{self.width - 1}}}+(?:{sep})?\z"

    def parse(self, line: ColumnOrName) -> Column:
        """``struct<label double, features array<double>>``, or null for a malformed line."""
        line = as_column(line)
        label, body = lit(None), line
        if self.label:
            label = substring_index(line, ",", 1)
            body = substr(line, instr(line, ",") + 1)
        fields = F.slice(split(body, _split_pattern(self.separator)), 1, self.width)
        point = struct(
            label.try_cast("double").alias("label"),
            fields.try_cast("array<double>").alias("features"),
        )
        return when(line.rlike(self.pattern), bind_once(point, _null_unless_finite))


def _split_pattern(separator: str) -> str:
    return separator if separator in " ,;\t" else rf"\Q{separator}\E"


def _null_unless_finite(point: Column) -> Column:
    features = point["features"]
    max_abs = greatest(array_max(features), -array_min(features), F.abs(point["label"]))
    return when(is_finite(max_abs), point)


def format_vector_line(values: ColumnOrName, separator: str = " ") -> Column:
    """Format a numeric array as one line, with enough precision to round-trip exactly."""
    return array_join(as_column(values).cast("array<string>"), separator)


def format_labelled_line(label: ColumnOrName, values: ColumnOrName) -> Column:
    """Format a label and its values as a ``label,v1 v2 ...`` line."""
    return concat(as_column(label).cast("string"), lit(","), format_vector_line(values))
