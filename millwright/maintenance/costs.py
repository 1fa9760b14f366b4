"""Allocate maintenance costs to lines, units produced and work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from millwright.functions.numbers import null_as_zero
from millwright.operators.interval_join import interval_join
from millwright.operators.intervals import Intervals
from millwright.operators.joins import lookup
from millwright.plans.terms import LINE


def compute_cost_per_line(fact: DataFrame) -> DataFrame:
    """Compute total and per-unit maintenance cost for each line, counting each event once."""
    event_totals = fact.groupBy(*LINE, "maintenance_event_id").agg(
        count("*").alias("readings"),
        F.sum("in_maintenance_window").alias("window_readings"),
        F.sum("produced_qty").alias("produced_qty"),
        F.max("maintenance_downtime_min").alias("downtime_min"),
        F.max("maintenance_cost_eur").alias("cost_eur"),
    )
    return (
        event_totals.groupBy(*LINE)
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("window_readings").alias("window_readings"),
            F.sum("produced_qty").alias("produced_qty"),
            count("maintenance_event_id").alias("event_count"),
            null_as_zero(F.sum("downtime_min")).alias("downtime_min"),
            null_as_zero(F.sum("cost_eur")).alias("cost_eur"),
        )
        .withColumn("cost_per_unit", try_divide("cost_eur", "produced_qty"))
    )


def allocate_cost_by_order(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Allocate each event's cost and downtime evenly to the readings it covers, then sum by order.

    Events with no matching readings are assigned to a null ``order_id`` in their factory, so totals
    are preserved. Identical windows are pre-aggregated before the join, and matches are
    pre-aggregated before the shuffle.
    """
    window_keys = [*LINE, "start_ts", "end_ts"]
    windows = events.groupBy(*window_keys).agg(
        count("*").alias("events"),
        F.sum("cost_eur").alias("cost_eur"),
        F.sum("downtime_min").alias("downtime_min"),
    )
    reading_times = readings.select(*LINE, "timestamp_ts", "order_id")
    counts_by_order = (
        interval_join(
            reading_times,
            "timestamp_ts",
            Intervals(windows.select(window_keys), LINE),
            "inner",
        )
        .groupBy(*window_keys, "order_id")
        .agg(count("*").alias("order_readings"))
    )
    counts_by_window = counts_by_order.groupBy(*window_keys).agg(
        F.sum("order_readings").alias("window_readings")
    )
    window_totals = windows.join(counts_by_window, window_keys, "left")
    share = coalesce(col("order_readings") / col("window_readings"), lit(1.0))
    # Union unmatched windows separately: an outer join that preserved them could not split a
    # skewed window with many orders.
    return (
        lookup(counts_by_order, window_totals, window_keys)
        .unionByName(
            window_totals.filter(col("window_readings").isNull()),
            allowMissingColumns=True,
        )
        .groupBy("factory_id", "order_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum(share * col("cost_eur")).alias("allocated_cost_eur"),
            F.sum(share * col("downtime_min")).alias("allocated_downtime_min"),
        )
    )
