"""Model each line's energy use as a base load plus energy per unit produced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from millwright.functions.numbers import is_finite, varies
from millwright.plans.terms import LINE


def fit_energy_baselines(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of energy on output per line; null if output is constant.

    Readings without positive energy are excluded, since cleaning fills missing values with 0.
    """
    energy_col = "energy_kwh"
    units_col = "produced_qty"
    has_fit = varies(units_col)
    return (
        readings.filter(is_finite(energy_col) & (col(energy_col) > 0))
        .groupBy(*LINE)
        .agg(
            count("*").alias("reading_count"),
            when(has_fit, regr_intercept(energy_col, units_col)).alias("base_kwh"),
            when(has_fit, regr_slope(energy_col, units_col)).alias("kwh_per_unit"),
            when(has_fit & varies(energy_col), regr_r2(energy_col, units_col)).alias(
                "r_squared"
            ),
        )
    )
