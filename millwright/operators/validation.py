"""Named row-level validation checks, used to filter rows and report rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

from millwright.functions.columns import quoted


@dataclass(frozen=True)
class Check:
    """A SQL predicate that valid rows satisfy. It must never evaluate to null."""

    name: str
    condition: str


def not_null(column: str, name: str | None = None) -> Check:
    """Check that ``column`` is not null. ``name`` labels failures (default: the column name)."""
    return Check(name or column, f"{quoted(column)} IS NOT NULL")


def not_negative(column: str) -> Check:
    """Check that ``column`` is non-negative or null."""
    return Check(column, f"({quoted(column)} < 0) IS NOT TRUE")


def in_order(lower_col: str, upper_col: str, name: str) -> Check:
    """Check that ``lower_col <= upper_col``. Passes if either is null."""
    return Check(name, f"({quoted(upper_col)} < {quoted(lower_col)}) IS NOT TRUE")


def passes_checks(checks: Sequence[Check]) -> Column:
    """Return a boolean column that is true for rows that pass all checks."""
    return expr(" AND ".join(f"({check.condition})" for check in checks) or "TRUE")


def failed_checks(checks: Sequence[Check]) -> Column:
    """Return the comma-separated names of the checks a row fails, in the order given."""
    return concat_ws(
        ",", *[when(~expr(check.condition), check.name) for check in checks]
    )
