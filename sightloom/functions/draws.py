"""Deterministic pseudo-random values derived from a seed, a salt and the row's key.

Unlike ``rand``, the values are stable across row order, partitioning and task retries. Different
salts produce independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from sightloom.functions.common import ColumnOrName


def keyed_hash(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a 64-bit hash of the seed, salt and keys."""
    return xxhash64(lit(f"{seed}/{salt}"), *keys)


def uniform(
    seed: int, salt: str, *keys: ColumnOrName, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed double in ``[low, high)``."""
    fraction = shiftrightunsigned(keyed_hash(seed, salt, *keys), 11) / float(1 << 53)
    return fraction * (high - low) + low


def uniform_index(
    size: int | Column, seed: int, salt: str, *keys: ColumnOrName
) -> Column:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return pmod(keyed_hash(seed, salt, *keys), lit(size))
