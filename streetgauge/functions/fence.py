"""Predicate pushdown barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown.

    When Catalyst pushes a filter below a projection, it inlines the projected expression at every reference
    in the filter. Filters on generator output cannot be pushed down, so these columns are evaluated once.
    """
    struct_col = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(struct_col)))
