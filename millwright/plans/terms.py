"""Keys and business definitions shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when, xxhash64

from millwright.functions.columns import all_of, null_as_false
from millwright.functions.numbers import clamp_non_negative, is_finite
from millwright.functions.times import DAY, period_index

# Line ids are not unique across factories, so a line needs a composite key.
LINE = ("factory_id", "line_id")
READING_KEY = ("timestamp_ts", *LINE, "order_id", "product_id")
FACT_KEY = ("timestamp", *LINE, "order_id", "product_id")
WORKDAY = ("operator_id", "work_date")

RATES = ("oee", "availability", "performance", "quality")
SENSORS = ("vibration_mm_s", "temperature_c", "pressure_bar")
ABSOLUTE_ZERO_C = -273.15

# Regex that identifies a normalised maintenance reason as a breakdown.
BREAKDOWN_PATTERN = "unplanned|breakdown"
# Normalised placeholder values meaning no downtime reason or no maintenance.
EMPTY_CATEGORY_VALUES = ("", "none")


def daily_series_key(timestamp_column: str = "timestamp") -> Column:
    """Return the shuffle key for readings: a hash of line, order, product and UTC day."""
    return xxhash64(
        *LINE, "order_id", "product_id", period_index(timestamp_column, DAY)
    )


def is_breakdown(reason_column: str = "reason_norm") -> Column:
    """Check whether a normalised maintenance reason indicates a breakdown. False for null."""
    return null_as_false(col(reason_column).rlike(BREAKDOWN_PATTERN))


def has_category_value(category_column: str) -> Column:
    """Check that a normalised category is neither null nor an empty placeholder."""
    return null_as_false(~col(category_column).isin(*EMPTY_CATEGORY_VALUES))


def is_producing() -> Column:
    """Check whether a reading has a positive produced quantity."""
    return col("produced_qty") > 0


def good_units() -> Column:
    """Return produced quantity minus scrap, floored at 0."""
    return clamp_non_negative(col("produced_qty") - col("scrap_qty"))


def lost_units() -> Column:
    """Return planned minus produced quantity, floored at 0."""
    return clamp_non_negative(col("planned_qty") - col("produced_qty"))


def is_sound(sensor: str) -> Column:
    """Check that a sensor value is finite and, for temperature, not below absolute zero."""
    if sensor == "temperature_c":
        return is_finite(sensor) & (col(sensor) >= ABSOLUTE_ZERO_C)
    return is_finite(sensor)


def valid_sensor_value(sensor: str) -> Column:
    """Return the sensor value if it is valid, otherwise null."""
    return when(is_sound(sensor), col(sensor))


def has_valid_sensors() -> Column:
    """Check whether all three sensor values of a reading are valid."""
    return all_of(map(is_sound, SENSORS))
