"""Numeric and statistical expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    element_at,
    lit,
    rint,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

# Digits beyond this are floating-point noise from the order in which partitions were summed.
_SIGNIFICANT_DECIMALS = 9


def round_half_away(value: Column | str, digits: int) -> Column:
    """Round half away from zero, with the same result regardless of input partitioning."""
    return F.round(F.round(value, _SIGNIFICANT_DECIMALS), digits)


def compensated_sum(value: Column) -> Column:
    """Sum a column without losing the precision of small terms to a few very large ones.

    The integer parts sum exactly in any order, and the fractional parts have similar magnitudes.
    """
    integer_part = rint(value)
    return F.sum(integer_part) + F.sum(value - integer_part)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100.0 * part, total)


def array_sum(values: Column) -> Column:
    """Sum the non-null elements of an array; return null if there are none."""
    return aggregate(
        values,
        lit(None).cast("double"),
        lambda acc, x: coalesce(acc + x, acc, x),
    )


def dot_product(left: Column | str, right: Column | str) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def binomial_tail_probability(successes: Column, trials: Column) -> Column:
    """Return ``P(X >= successes)`` for ``X ~ Binomial(trials, 0.5)``, exact up to 50 trials."""

    def add_term(acc: Column, k: Column) -> Column:
        coefficient = acc["ways"]
        return struct(
            (coefficient * k / (trials - k + 1)).alias("ways"),
            (acc["total"] + coefficient).alias("total"),
        )

    initial = struct(lit(1.0).alias("ways"), lit(0.0).alias("total"))
    tail_count = aggregate(sequence(trials, successes), initial, add_term)["total"]
    return tail_count / F.pow(lit(2.0), trials)


def solve_linear(augmented: Column) -> Column:
    """Solve ``A x = b``, given the rows of ``[A | b]`` as an array of arrays.

    Uses Gauss-Jordan elimination without row swaps, so ``A`` must be positive definite.
    """

    def eliminate(matrix: Column, k: Column) -> Column:
        def update_cell(row: Column, i: Column, value: Column, j: Column) -> Column:
            scaled = matrix[k][j] / matrix[k][k]
            return when(i == k, scaled).otherwise(value - row[k] * scaled)

        return transform(
            matrix,
            lambda row, i: transform(
                row, lambda value, j: update_cell(row, i, value, j)
            ),
        )

    pivots = sequence(lit(0), array_size(augmented) - 1)
    return transform(
        aggregate(pivots, augmented, eliminate), lambda row: element_at(row, -1)
    )
