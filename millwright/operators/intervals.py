"""The input type shared by the interval operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Intervals:
    """A DataFrame of closed time intervals (both endpoints inclusive).

    Attributes:
        on: Key columns. An interval only matches points and intervals with the same non-null key.
    """

    rows: DataFrame
    on: Sequence[str]
    start: str = "start_ts"
    end: str = "end_ts"
