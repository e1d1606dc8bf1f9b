"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so Spark cannot inline it into downstream filters.

    Predicate pushdown duplicates every expression a filter references, multiplying parsing cost.
    Filters on a generator's output are not pushed down, so the value is emitted unchanged by one.
    """
    return F.explode(F.array(expr))


def all_with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Like ``with_pushdown_barrier``, but for multiple named columns in one ``select``."""
    return F.inline(
        F.array(F.struct([expr.alias(name) for name, expr in columns.items()]))
    )
