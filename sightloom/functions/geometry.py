"""Geometric predicates on quadrilaterals, represented as arrays of four x and four y coordinates."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, transform, try_divide

from sightloom.functions.common import ColumnOrName, as_column


def _corner_points(xs: ColumnOrName, ys: ColumnOrName) -> list[tuple[Column, Column]]:
    return [(as_column(xs)[i], as_column(ys)[i]) for i in range(4)]


def is_convex(xs: ColumnOrName, ys: ColumnOrName) -> Column:
    """Check convexity: the edge cross products must have the same sign at all four corners."""
    corners = _corner_points(xs, ys)
    orientations = []
    for index, (cx, cy) in enumerate(corners):
        (ax, ay), (bx, by) = corners[index - 2], corners[index - 1]
        orientations.append(signum((bx - ax) * (cy - by) - (by - ay) * (cx - bx)))
    return F.abs(reduce(operator.add, orientations)) == 4


def truncate_values(values: ColumnOrName) -> Column:
    """Truncate each element toward zero, keeping the double type."""
    return transform(values, lambda value: value - value % 1)


def contains(
    xs: ColumnOrName, ys: ColumnOrName, x: ColumnOrName, y: ColumnOrName
) -> Column:
    """Check whether the point is inside the quadrilateral by ray casting (even-odd rule)."""
    x, y = as_column(x), as_column(y)
    corners = _corner_points(xs, ys)
    crossings = []
    for index, (bx, by) in enumerate(corners):
        ax, ay = corners[index - 1]
        edge_x = ax + try_divide((y - ay) * (bx - ax), by - ay)
        crossings.append(((ay > y) != (by > y)) & (x < edge_x))
    return reduce(operator.ne, crossings)
