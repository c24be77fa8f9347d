"""Conditional aggregates over rows matching a SQL predicate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_if(condition: str) -> Column:
    """Count the rows matching `condition`."""
    return F.count_if(F.expr(condition))


def sum_if(condition: str, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(F.expr(condition), F.col(column)).otherwise(0))


def min_if(condition: str, column: str) -> Column:
    """Return the minimum of `column` over the rows matching `condition`."""
    return F.min(F.when(F.expr(condition), F.col(column)))


def max_if(condition: str, column: str) -> Column:
    """Return the maximum of `column` over the rows matching `condition`."""
    return F.max(F.when(F.expr(condition), F.col(column)))
