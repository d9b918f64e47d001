"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of in every branch."""
    return transform(array(value), lambda x: func(x))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a one-row generator, which must be selected as a top-level column.

    Catalyst pushes filters below a projection by inlining its expressions, so a parser would run
    once for every field tested. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))
