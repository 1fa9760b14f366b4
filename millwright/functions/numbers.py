"""Validation and aggregation helpers for measurements that may be null or out of range."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, when

from millwright.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def valid_rate_or_null(value: ColumnOrName) -> Column:
    """Replace values outside [0, 1] with null so that aggregates skip them."""
    rate = as_column(value)
    return when(rate.between(0, 1), rate)


def null_as_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type and NaN values."""
    return coalesce(value, lit(0))


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: sum ``value`` over rows matching the condition, or return 0 if none match."""
    return null_as_zero(F.sum(when(condition, as_column(value))))


def varies(value: ColumnOrName) -> Column:
    """Aggregate: check for multiple distinct values in a group. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)
