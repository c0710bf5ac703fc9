"""Helpers to avoid evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, but cannot do so through a
    generator. The result must be selected as a top-level column.
    """
    return F.explode(F.array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
