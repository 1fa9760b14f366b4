"""Production output, OEE, machine state and energy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping_id, try_divide, unix_date

from millwright.functions.numbers import is_finite, sum_where, valid_rate_or_null
from millwright.functions.times import time_between, utc_date
from millwright.operators.joins import lookup
from millwright.operators.runs import collapse_runs
from millwright.plans.terms import LINE, RATES, READING_KEY, good_units, is_producing

CUBE_DIMENSIONS = ("factory_id", "shift", "operator_team", "operator_skill_level")


def shift_report(fact: DataFrame) -> DataFrame:
    """Aggregate quantities, maintenance readings and mean valid rates by line, UTC day and shift."""
    return fact.groupBy(*LINE, utc_date("timestamp").alias("work_date"), "shift").agg(
        count("*").alias("reading_count"),
        *[
            F.sum(name).alias(name)
            for name in ("planned_qty", "produced_qty", "scrap_qty")
        ],
        F.sum("in_maintenance_window").alias("window_readings"),
        F.sum("is_unplanned_breakdown").alias("breakdown_readings"),
        *[avg(valid_rate_or_null(rate)).alias(f"avg_{rate}") for rate in RATES],
    )


def production_cube(fact: DataFrame) -> DataFrame:
    """Aggregate output and scrap for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID: one bit per dimension, set when that dimension is rolled up.
    The first dimension is the most significant bit.
    """
    measures = {
        "reading_count": count("*"),
        "produced_qty": F.sum("produced_qty"),
        "scrap_qty": F.sum("scrap_qty"),
        "breakdown_readings": F.sum("is_unplanned_breakdown"),
    }
    # Pre-aggregate to the finest grain, because a cube copies each row once per grouping set.
    return (
        fact.groupBy(*CUBE_DIMENSIONS)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *measures)
        .withColumn("scrap_rate", try_divide("scrap_qty", "produced_qty"))
    )


def rolling_oee(readings: DataFrame) -> DataFrame:
    """Compute each line's mean valid OEE per UTC day and over the seven days ending on that day."""
    daily_totals = (
        readings.filter(col("oee").between(0, 1))
        .groupBy(*LINE, utc_date("timestamp_ts").alias("work_date"))
        .agg(count("*").alias("day_readings"), F.sum("oee").alias("oee_sum"))
    )
    week_window = (
        Window.partitionBy(*LINE).orderBy(unix_date("work_date")).rangeBetween(-6, 0)
    )
    week_readings = F.sum("day_readings").over(week_window)
    return daily_totals.select(
        *LINE,
        "work_date",
        "day_readings",
        (col("oee_sum") / col("day_readings")).alias("day_oee"),
        week_readings.alias("week_readings"),
        (F.sum("oee_sum").over(week_window) / week_readings).alias("week_oee"),
    )


def machine_state_runs(readings: DataFrame) -> DataFrame:
    """Collapse each line's consecutive readings with the same machine state into runs.

    A run's duration is measured up to the start of the next run.
    """
    state_col = "machine_state_norm"
    order_by = ["timestamp_ts", "order_id", "product_id"]
    return collapse_runs(
        readings.select(*READING_KEY, state_col), LINE, order_by, state_col
    ).select(
        *LINE,
        "run_no",
        state_col,
        col("first_at").alias("first_ts"),
        col("last_at").alias("last_ts"),
        col("row_count").alias("reading_count"),
        time_between("first_at", "next_at").alias("duration_s"),
    )


def energy_intensity(readings: DataFrame) -> DataFrame:
    """Compute each product's energy per good unit, by factory and across all factories."""
    per_factory = (
        readings.filter(is_finite("energy_kwh") & (col("energy_kwh") >= 0))
        .groupBy("factory_id", "product_id")
        .agg(
            F.sum("energy_kwh").alias("energy_kwh"),
            sum_where(~is_producing(), "energy_kwh").alias("idle_kwh"),
            F.sum(good_units()).alias("good_qty"),
        )
        .withColumn("kwh_per_good_unit", try_divide("energy_kwh", "good_qty"))
    )
    overall_intensity = try_divide(F.sum("energy_kwh"), F.sum("good_qty"))
    per_product = per_factory.groupBy("product_id").agg(
        overall_intensity.alias("all_factories_kwh_per_good_unit")
    )
    return lookup(per_factory, per_product, ["product_id"])
