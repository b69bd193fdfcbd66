"""Conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def case_when(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` pairs. A null condition counts as false."""
    expr = when(*cases[0])
    for condition, value in cases[1:]:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))
