"""Numeric column expressions for counts and vertex ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_pair(first: Column | str, second: Column | str) -> list[Column]:
    """Return the smaller of two non-null values as ``u`` and the larger as ``v``."""
    return [F.least(first, second).alias("u"), F.greatest(first, second).alias("v")]


def median_of_three(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Return the median of three non-null values."""
    return F.greatest(F.least(x, y), F.least(F.greatest(x, y), z))


def ordered_triple(x: str, y: str, z: str) -> list[Column]:
    """Sort three non-null values in ascending order within each row, reusing the column names."""
    return [
        F.least(x, y, z).alias(x),
        median_of_three(x, y, z).alias(y),
        F.greatest(x, y, z).alias(z),
    ]


def pair_count(size: str) -> Column:
    """Count the unordered pairs of ``size`` items, halving first to avoid intermediate overflow."""
    return F.expr(f"({size} div 2) * ({size} - 1 + {size} % 2)")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.zeroifnull(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def clustering_coefficient(
    triangles: str = "triangles", degree: str = "degree"
) -> Column:
    """Return the fraction of a vertex's neighbour pairs that are adjacent, or 0 if degree < 2."""
    return safe_divide(triangles, F.expr(f"double({degree}) * ({degree} - 1) / 2"))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a pseudo-random number in [0, 1).

    Unlike ``rand``, the result is stable across task retries and independent of partitioning.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
