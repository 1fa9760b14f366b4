"""The fact table: clean readings enriched with operator and maintenance window attributes."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count
from pyspark.sql.types import DataType

from millwright.functions.columns import flag, select_by_name
from millwright.functions.text import build_hash_key
from millwright.functions.times import utc_date, format_utc
from millwright.operators.grouping import FOLDER, TASK, TaskAssignedGroup, Group
from millwright.operators.interval_join import interval_join, join_latest_covering
from millwright.operators.intervals import Intervals
from millwright.operators.joins import join_dimension
from millwright.plans.cleaning import (
    EVENT_RULES,
    OPERATOR_RULES,
    READING_RULES,
    CleaningRules,
)
from millwright.plans.terms import (
    FACT_KEY,
    LINE,
    READING_KEY,
    daily_series_key,
    is_breakdown,
)
from millwright.sources.schemas import INT, schema_of

# Output columns in schema order, each mapped to its column in the clean source.
READING_COLUMNS = {
    "timestamp": "timestamp_ts",
    "factory_id": "factory_id",
    "line_id": "line_id",
    "shift": "shift_norm",
    "order_id": "order_id",
    "product_id": "product_id",
    "operator_id": "operator_id",
    "planned_qty": "planned_qty",
    "produced_qty": "produced_qty",
    "scrap_qty": "scrap_qty",
    "defects_count": "defects_count",
    "cycle_time_s": "cycle_time_s",
    "oee": "oee",
    "availability": "availability",
    "performance": "performance",
    "quality": "quality",
    "machine_state": "machine_state_norm",
    "downtime_reason": "downtime_reason_norm",
    "maintenance_type_signal": "maintenance_type_norm",
    "maintenance_due_date": "maintenance_due_date_dt",
    "vibration_mm_s": "vibration_mm_s",
    "temperature_c": "temperature_c",
    "pressure_bar": "pressure_bar",
    "energy_kwh": "energy_kwh",
    "workorder_status": "workorder_status_norm",
}
OPERATOR_COLUMNS = {
    "operator_name": "name_norm",
    "operator_team": "team_norm",
    "operator_skill_level": "skill_level_norm",
    "operator_reliability_score": "reliability_score",
    "operator_hourly_rate_eur": "hourly_rate_eur",
    "operator_factory_id": "factory_id",
    "operator_primary_line": "primary_line",
    "operator_primary_shift": "primary_shift",
}
WINDOW_COLUMNS = {
    "maintenance_event_id": "event_id",
    "maintenance_type_event": "maintenance_type_norm",
    "maintenance_reason": "reason_norm",
    "maintenance_outcome": "outcome_norm",
    "maintenance_downtime_min": "downtime_min",
    "maintenance_cost_eur": "cost_eur",
    "maintenance_start_time": "start_ts",
    "maintenance_end_time": "end_ts",
}
WINDOW_FLAGS = ("in_maintenance_window", "is_unplanned_breakdown")
# The columns that determine a reading's series, maintenance window and operator.
JOIN_KEYS = (*FACT_KEY, "operator_id")


def _column_types(
    columns: Mapping[str, str], rules: CleaningRules
) -> dict[str, DataType]:
    return {
        name: rules.clean_schema[source].dataType for name, source in columns.items()
    }


FACT_SCHEMA = schema_of(
    **_column_types(READING_COLUMNS, READING_RULES),
    **_column_types(OPERATOR_COLUMNS, OPERATOR_RULES),
    **_column_types(WINDOW_COLUMNS, EVENT_RULES),
    **dict.fromkeys(WINDOW_FLAGS, INT),
)


def build_fact_table(
    readings: DataFrame,
    events: DataFrame,
    operators: DataFrame,
    within: Group | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table from the three clean sources, with exactly one row per reading.

    An event's cost and downtime repeat on every reading joined to it, so they must not be
    summed over fact rows; ``maintenance.costs.compute_cost_per_line`` counts each event once.
    """
    partition_columns = (FOLDER, TASK) if isinstance(within, TaskAssignedGroup) else ()
    return enrich(
        select_fact_columns(readings, READING_COLUMNS, partition_columns),
        events,
        operators,
        within,
        keys_from,
    )


def enrich(
    facts: DataFrame,
    events: DataFrame,
    operators: DataFrame,
    within: Group | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join windows and operators to readings with fact column names, preserving extra columns.

    The joins reuse the partitioning from cleaning, so the readings are not shuffled again.
    ``within`` is the shuffle key used for cleaning, if it differs from the daily series key.
    ``keys_from`` is an optional cheaper source of each row's key and operator; see
    ``joins.join_within_groups``.
    """
    shuffle_key = daily_series_key() if within is None else within
    extra_columns = [name for name in facts.columns if name not in FACT_SCHEMA.names]
    joined_df = with_window(facts, events, shuffle_key, keys_from=keys_from)
    return select_by_name(
        with_operator(joined_df, operators, shuffle_key, keys_from),
        FACT_SCHEMA.names + extra_columns,
    )


def select_fact_columns(
    df: DataFrame, columns: Mapping[str, str], key_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the key columns, followed by source columns aliased to their fact table names."""
    return df.selectExpr(
        *key_columns, *[f"{source} AS {name}" for name, source in columns.items()]
    )


def with_operator(
    facts: DataFrame,
    operators: DataFrame,
    within: Group | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join operator attributes to each reading, regardless of the operator's factory."""
    join_key = ["operator_id"]
    attributes = select_fact_columns(operators, OPERATOR_COLUMNS, join_key)
    return join_dimension(facts, attributes, join_key, within, keys_from)


def window_columns(output_columns: Collection[str]) -> dict[str, str]:
    """Return the ``WINDOW_COLUMNS`` needed to join a window and produce ``output_columns``."""
    required_columns = {
        "maintenance_event_id",
        "maintenance_start_time",
        "maintenance_end_time",
        *output_columns,
    }
    if "is_unplanned_breakdown" in output_columns:
        required_columns.add("maintenance_reason")
    return {
        name: source
        for name, source in WINDOW_COLUMNS.items()
        if name in required_columns
    }


def with_window(
    facts: DataFrame,
    events: DataFrame,
    within: Group | None = None,
    columns: Mapping[str, str] = WINDOW_COLUMNS,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each reading to the most recently started maintenance window that covers it.

    All of ``columns`` are shuffled, even if a later step drops them; see ``window_columns``.
    Flags derived from these columns are also added.
    """
    windows = Intervals(
        select_fact_columns(events, columns, LINE),
        on=LINE,
        start="maintenance_start_time",
        end="maintenance_end_time",
    )
    joined_df = join_latest_covering(
        facts, "timestamp", windows, "maintenance_event_id", within, keys_from
    )
    # Derive this flag from the count, so selecting it alone avoids joining the window's columns.
    flags = {"in_maintenance_window": flag(col("covering_count") > 0)}
    if "maintenance_reason" in columns:
        flags["is_unplanned_breakdown"] = flag(is_breakdown("maintenance_reason"))
    return joined_df.withColumns(flags).drop("covering_count")


def get_workdays(facts: DataFrame) -> DataFrame:
    """Return the distinct (operator, UTC date) pairs that have a reading."""
    workdays = facts.select("operator_id", utc_date("timestamp").alias("work_date"))
    return workdays.filter(col("operator_id").isNotNull()).distinct()


def readings_in_windows(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Left join each reading's key to every maintenance window that covers it."""
    windows = events.select(*LINE, "event_id", "start_ts", "end_ts", "reason_norm")
    return interval_join(
        readings.select(*READING_KEY), "timestamp_ts", Intervals(windows, LINE)
    )


def latest_covering_window(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each reading's key, its window in the fact table and its covering window count."""
    windows = Intervals(events.select(*LINE, "event_id", "start_ts", "end_ts"), LINE)
    joined_df = join_latest_covering(
        readings.select(*READING_KEY), "timestamp_ts", windows, "event_id"
    )
    return joined_df.withColumnRenamed("covering_count", "covering_windows")


def reading_row_ids(readings: DataFrame) -> DataFrame:
    """Return each reading's key, its stable hash id and the number of readings with that id."""
    row_id = build_hash_key(*LINE, "order_id", "product_id", format_utc("timestamp_ts"))
    hashed_df = readings.select(*READING_KEY, row_id.alias("row_id"))
    # Keys are distinct, so each partition holds only the few that concatenate to the same string.
    readings_per_id = count("*").over(Window.partitionBy("row_id"))
    return hashed_df.withColumn("readings_with_id", readings_per_id)
