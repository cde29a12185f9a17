"""Vector operations on short numeric arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    exp,
    flatten,
    get,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from sightloom.functions.common import (
    ColumnOrName,
    as_column,
    bind_once,
    complex_literal,
)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_complete_array(values: ColumnOrName, length: int) -> Column:
    """Check that an array has exactly ``length`` elements and no nulls. Never returns null."""
    # For an absent value, array_contains returns null if and only if the array contains a null.
    # Unlike a lambda, it is compiled with the scan by whole-stage codegen.
    probe = lit(-128).cast("tinyint")
    found = array_contains(values, probe)
    found = when(found, array_contains(array_remove(values, probe), probe)).otherwise(
        found
    )
    return coalesce((size(values) == length) & found.isNotNull(), lit(False))


def is_finite_vector(values: ColumnOrName, length: int) -> Column:
    """Check that an array has exactly ``length`` elements, all finite."""
    has_finite_bounds = is_finite(array_min(values)) & is_finite(array_max(values))
    return is_complete_array(values, length) & has_finite_bounds


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def one_hot(index: ColumnOrName, length: int) -> Column:
    """One-hot encode ``index`` into ``length`` elements. An out-of-range index gives all zeros."""
    zeros = array_repeat(lit(0), length)
    return transform(zeros, lambda _, i: (i == as_column(index)).cast("int"))


def densify(entries: ColumnOrName, length: int) -> Column:
    """Convert sparse ``struct<index, value>`` entries to a dense array of ``length`` elements.

    Indexes must be distinct. Missing positions are filled with zeros.
    """

    def fill_gaps(sorted_entries: Column) -> Column:
        def prepend_zeros(entry: Column, i: Column) -> Column:
            prev_index = coalesce(get(sorted_entries, i - 1)["index"], lit(-1))
            padding = array_repeat(lit(0.0), entry["index"] - prev_index - 1)
            return concat(padding, array(entry["value"].cast("double")))

        return flatten(transform(sorted_entries, prepend_zeros))

    zeros = array_repeat(lit(0.0), length)
    dense = F.slice(concat(bind_once(sort_array(entries), fill_gaps), zeros), 1, length)
    return coalesce(dense, zeros)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(values: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column and a constant weight vector."""
    weights_col = complex_literal(
        [float(weight) for weight in weights], "array<double>"
    )
    return _array_sum(
        zip_with(values, weights_col, lambda value, weight: value * weight)
    )


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to probabilities, subtracting the maximum for numerical stability."""

    def shifted_exp(max_logit: Column) -> Column:
        return transform(logits, lambda logit: exp(logit - max_logit))

    def normalise(exps: Column) -> Column:
        return bind_once(
            _array_sum(exps), lambda total: transform(exps, lambda x: x / total)
        )

    return bind_once(
        bind_once(array_max(logits).cast("double"), shifted_exp), normalise
    )


def cross_entropy(logits: ColumnOrName, label: ColumnOrName, n_classes: int) -> Column:
    """Compute the softmax cross-entropy loss, in nats, for the true class ``label``.

    The sum over classes is unrolled because Spark has no codegen for array lambdas.
    """
    max_logit = array_max(logits).cast("double")
    sum_exp = sum(exp(get(logits, i) - max_logit) for i in range(n_classes))
    return log(sum_exp) + (max_logit - get(logits, as_column(label)))


def rank_labels(scores: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return ``struct<label, score>`` entries by descending score, breaking ties by label index."""
    labels_col = complex_literal(list(labels), "array<string>")
    keyed = transform(
        scores, lambda score, i: struct((-score).alias("key"), i.alias("place"))
    )
    return transform(
        sort_array(keyed),
        lambda item: struct(
            labels_col[item["place"]].alias("label"), (-item["key"]).alias("score")
        ),
    )
