"""The five maintenance KPIs.

KPIs are computed from the raw export, not the clean events: duplicates are counted, rows with a
null cost or downtime are excluded, and breakdowns require an exact match on the reason.
``reconcile_kpis`` compares the raw and clean results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, col, count, grouping_id, lit

from millwright.functions.columns import flag
from millwright.functions.numbers import sum_where
from millwright.functions.text import normalize_text
from millwright.plans.terms import LINE, is_breakdown

# The reason that the KPIs count as a breakdown; matching is case- and whitespace-sensitive.
BREAKDOWN_REASON = "Unplanned Breakdown"


def filter_kpi_events(raw_events: DataFrame) -> DataFrame:
    """Keep events whose downtime and cost are both non-null and non-negative."""
    return raw_events.filter((col("downtime_min") >= 0) & (col("cost_eur") >= 0))


def maintenance_kpis(raw_events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the KPIs overall or per group. Supports streaming.

    The ungrouped result is always one row, with a count of 0 and nulls if no events qualify.
    """
    return filter_kpi_events(raw_events).groupBy(*by).agg(*_kpi_aggregates())


def kpi_rollup(raw_events: DataFrame) -> DataFrame:
    """Roll up the KPIs overall (depth 0) and by factory (1), line (2) and maintenance type (3)."""
    levels = [*LINE, "maintenance_type_norm"]
    events = filter_kpi_events(raw_events).withColumn(
        levels[-1], normalize_text("maintenance_type")
    )
    grouping_sets = [levels[:depth] for depth in range(1, len(levels) + 1)]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    subtotals = events.groupingSets(grouping_sets, *levels).agg(
        depth, *_kpi_aggregates()
    )
    # A rollup has no grand total row for empty input, so compute that row separately.
    grand_total = events.agg(*_kpi_aggregates())
    return subtotals.unionByName(
        grand_total.withColumn("depth", lit(0)), allowMissingColumns=True
    ).select("depth", *levels, *grand_total.columns)


def reconcile_kpis(raw_events: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each factory's KPI totals for raw and clean events."""

    def select_metrics(
        df: DataFrame, label: str, breakdown_condition: Column
    ) -> DataFrame:
        return df.select(
            "factory_id",
            lit(label).alias("side"),
            lit(1).alias("events"),
            flag(breakdown_condition).alias("breakdowns"),
            "downtime_min",
            "cost_eur",
        )

    raw_metrics = select_metrics(
        filter_kpi_events(raw_events), "raw", col("reason") == BREAKDOWN_REASON
    )
    totals = [
        sum_where(col("side") == label, metric).alias(f"{label}_{metric}")
        for metric in ("events", "breakdowns", "downtime_min", "cost_eur")
        for label in ("raw", "clean")
    ]
    return (
        raw_metrics.union(select_metrics(events, "clean", is_breakdown()))
        .groupBy("factory_id")
        .agg(*totals)
    )


def _kpi_aggregates() -> list[Column]:
    return [
        F.sum("cost_eur").alias("total_maintenance_cost"),
        F.sum("downtime_min").alias("total_downtime_minutes"),
        count("*").alias("total_maintenance_events"),
        F.sum(flag(col("reason") == BREAKDOWN_REASON)).alias("unplanned_breakdowns"),
        avg("downtime_min").alias("avg_downtime_per_event"),
    ]
