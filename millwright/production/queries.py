"""Entry points for running production reports on a folder of Parquet exports.

Reports that persist a table write it to ``out``, or to scratch space if ``out`` is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.plans.plant import Plant
from millwright.plans.terms import RATES, SENSORS
from millwright.production import (
    changeovers,
    losses,
    orders,
    output,
    sketches,
    telemetry,
    workforce,
)
from millwright.sources.scratch import resolve_output_folder
from millwright.sources.sinks import save_as_parquet

_YIELD_COLUMNS = ("produced_qty", "scrap_qty")


def shift_oee(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily shift report for each line."""
    fact = Plant(spark, folder).fact(
        "shift",
        "planned_qty",
        *_YIELD_COLUMNS,
        *RATES,
        "in_maintenance_window",
        "is_unplanned_breakdown",
    )
    return output.shift_report(fact)


def production_cube(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build and save the output and scrap cube by factory, shift, team and skill level."""
    fact = Plant(spark, folder).fact(
        *output.CUBE_DIMENSIONS, *_YIELD_COLUMNS, "is_unplanned_breakdown"
    )
    return save_as_parquet(
        output.production_cube(fact), resolve_output_folder(spark, out)
    )


def rolling_line_oee(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's daily and rolling seven-day OEE."""
    return output.rolling_oee(Plant(spark, folder).readings("oee"))


def machine_state_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's runs of consecutive readings with the same machine state."""
    return output.machine_state_runs(
        Plant(spark, folder).readings("machine_state_norm")
    )


def product_energy_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute energy per good unit and idle energy by factory and product."""
    return output.energy_intensity(
        Plant(spark, folder).readings(*_YIELD_COLUMNS, "energy_kwh")
    )


def defect_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each product's defect types and compute their cumulative share."""
    return losses.defect_pareto(
        Plant(spark, folder).readings("defects_count", "defect_type")
    )


def downtime_reason_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each factory's top five downtime reasons by lost planned output."""
    readings = Plant(spark, folder).readings(
        "planned_qty", "produced_qty", "downtime_reason_norm"
    )
    return losses.top_downtime_reasons(readings)


def oee_loss_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line's lost planned units into availability, performance and quality losses."""
    return losses.oee_losses(Plant(spark, folder).readings("planned_qty", *RATES))


def scrap_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's daily scrap rate and flag days outside its control limits."""
    return losses.scrap_control_chart(Plant(spark, folder).readings(*_YIELD_COLUMNS))


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Report each work order's run time, good output against plan and latest status."""
    readings = Plant(spark, folder).readings(
        "planned_qty", *_YIELD_COLUMNS, "workorder_status_norm"
    )
    return orders.order_fulfilment(readings)


def product_changeovers(spark: SparkSession, folder: str) -> DataFrame:
    """Report line changeover times by factory and product pair."""
    readings = Plant(spark, folder).readings(*_YIELD_COLUMNS, "machine_state_norm")
    return changeovers.changeover_matrix(readings)


def order_labour_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate the cost of operators' paid hours to the work orders they ran."""
    plant = Plant(spark, folder)
    operators = plant.operators("hourly_rate_eur")
    return orders.order_labour_cost(plant.readings("operator_id"), operators)


def operator_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each operator's output, scrap and OEE, ranked by scrap rate within their factory."""
    plant = Plant(spark, folder)
    return workforce.operator_scorecard(
        plant.operators("factory_id", "team_norm", "skill_level_norm"),
        plant.fact("operator_id", *_YIELD_COLUMNS, "oee", "in_maintenance_window"),
    )


def certification_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the operators in each shift crew who hold each certification."""
    columns = (*workforce.CREW_KEY, "certifications", "overtime_eligible")
    return workforce.certification_coverage(Plant(spark, folder).operators(*columns))


def staffing_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Group lines into pools connected by shared operators."""
    return workforce.staffing_pools(Plant(spark, folder).readings("operator_id"))


def hourly_sensor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each line's telemetry to an hourly series, forward-filling short gaps."""
    return telemetry.hourly_series(Plant(spark, folder).readings(*SENSORS))


def sensor_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose vibration is an outlier relative to the line's previous 24 hours."""
    return telemetry.sensor_spikes(
        Plant(spark, folder).readings("produced_qty", "vibration_mm_s")
    )


def sensor_scrap_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each sensor and the scrap rate, per line."""
    return telemetry.sensor_scrap_correlation(
        Plant(spark, folder).readings(*_YIELD_COLUMNS, *SENSORS)
    )


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of sensor values and cycle time per factory."""
    return sketches.sensor_quantiles(Plant(spark, folder).readings(*sketches.MEASURES))


def approx_distinct_activity(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate distinct order, product and operator counts."""
    daily_sketches = sketches.daily_activity_sketches(
        Plant(spark, folder).readings("operator_id")
    )
    return sketches.distinct_activity(
        save_as_parquet(daily_sketches, resolve_output_folder(spark, out))
    )


def approx_frequent_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent combinations of product and defect type."""
    return sketches.frequent_defects(
        Plant(spark, folder).readings("defects_count", "defect_type")
    )
