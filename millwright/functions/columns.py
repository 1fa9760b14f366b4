"""Small helpers for functions that accept a column or its name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(identifier: str) -> str:
    """Quote an identifier with backticks so dots, spaces and keywords are treated literally."""
    return "`" + identifier.replace("`", "``") + "`"


def select_by_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names. Plans faster than ``select`` on wide tables."""
    return df.selectExpr(*map(quoted, names))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but does
    not inline generator output.
    """
    return explode(array(expr))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, lit(False))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 otherwise, never null."""
    return when(condition, 1).otherwise(0)
