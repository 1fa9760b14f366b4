"""As-of joins that find the last match before or the next match after a row, at any time distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwright.functions.columns import ColumnOrName, as_column
from millwright.operators.scans import Running, with_running_aggregates


@dataclass(frozen=True)
class AsofSearch:
    """An as-of search in another table. Created by ``greatest_before`` and ``least_after``."""

    table: DataFrame
    at: str
    value: ColumnOrName
    ahead: bool


def greatest_before(table: DataFrame, time_col: str, value: ColumnOrName) -> AsofSearch:
    """Build a search for the maximum ``value`` among the strictly earlier rows of ``table``.

    To find the latest row, pass a struct that starts with the time; its other fields break ties.
    """
    return AsofSearch(table, time_col, value, ahead=False)


def least_after(table: DataFrame, time_col: str, value: ColumnOrName) -> AsofSearch:
    """Build a search for the minimum ``value`` among the strictly later rows of ``table``."""
    return AsofSearch(table, time_col, value, ahead=True)


def asof_join(
    df: DataFrame, on: Sequence[str], time_col: str, **searches: AsofSearch
) -> DataFrame:
    """Add one column per search, matched on the join keys ``on``; null where there is no match.

    No row pairs are generated. All inputs are unioned into one timeline, over which each search
    is a running maximum or minimum, so the cost is that of a single sort.
    """
    # The hash acts as a salt, so many rows with the same key and time can span several slices.
    timeline = df.withColumns(
        {"_at": col(time_col), "_side": lit(0), "_spread": F.hash("*")}
    )
    for name, search in searches.items():
        # On equal timestamps, _side sorts the candidate outside the row's frame, excluding the match.
        candidates = search.table.select(
            *on,
            col(search.at).alias("_at"),
            lit(-1 if search.ahead else 1).alias("_side"),
            as_column(search.value).alias(name),
        )
        best_value = (F.min if search.ahead else F.max)(name).alias(name)
        timeline = timeline.unionByName(
            candidates.groupBy(*on, "_at", "_side").agg(best_value),
            allowMissingColumns=True,
        )
    aggregates = {
        name: Running(F.min if search.ahead else F.max, name, reverse=search.ahead)
        for name, search in searches.items()
    }
    order_by = ["_at", "_side", "_spread"]
    return (
        with_running_aggregates(timeline, on, order_by, **aggregates)
        .filter(col("_side") == 0)
        .drop(*order_by)
    )
