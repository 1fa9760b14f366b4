"""Tests for the reading, event and operator cleaning rules."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, create_map, lit, rand

from millwright import Plant, clean_readings
from millwright.plans.cleaning import (
    EVENT_RULES,
    OPERATOR_RULES,
    QUANTITIES,
    READING_RULES,
)
from millwright.plans.plant import INITIAL_LOAD_TABLES
from millwright.plans.terms import READING_KEY, SENSORS
from millwright.quality.rejects import rejected_events, rejected_readings
from millwright.sources.schemas import EVENTS_SCHEMA, READINGS_SCHEMA
from tests.comparing import assert_same_rows
from tests.samples import (
    event,
    make_events_df,
    make_df,
    operator,
    make_operators_df,
    reading,
    make_readings_df,
    values,
)

parametrize_sources = pytest.mark.parametrize(
    ("table", "rules"),
    list(zip(INITIAL_LOAD_TABLES, (READING_RULES, EVENT_RULES, OPERATOR_RULES))),
    ids=INITIAL_LOAD_TABLES,
)


def test_fills_null_quantities_with_zero_and_normalizes_categories(spark):
    record = reading(shift=" NIGHT ", maintenance_due_date="soon", energy_kwh=None)
    cleaned_df = make_readings_df(spark, {**record, **dict.fromkeys(QUANTITIES)})
    columns = (
        *QUANTITIES,
        "energy_kwh",
        "shift",
        "shift_norm",
        "maintenance_due_date_dt",
    )
    assert values(cleaned_df, *columns) == [(0, 0, 0, 0, 0.0, " NIGHT ", "night", None)]


def test_rejects_invalid_readings_and_lists_all_failed_checks(spark):
    valid_rows = [
        reading("09:00", energy_kwh=-1.0),
        reading("10:00", factory_id="", order_id=None),
    ]
    invalid_rows = [
        reading("never", line_id=None, scrap_qty=-1),
        reading(factory_id=None),
        *[reading(**{quantity: -1}) for quantity in QUANTITIES],
    ]
    raw_df = make_df(spark, READINGS_SCHEMA, valid_rows + invalid_rows)
    assert values(clean_readings(raw_df), "timestamp") == [
        (row["timestamp"],) for row in valid_rows
    ]
    failures = sorted(["timestamp,line_id,scrap_qty", "factory_id", *QUANTITIES])
    assert values(rejected_readings(raw_df), "failed_checks") == [
        (checks,) for checks in failures
    ]


def test_deduplication_keeps_first_valid_row_per_key_in_sort_order(spark):
    versions = [
        reading(produced_qty=-5),
        reading(produced_qty=20, oee=None),
        reading(produced_qty=20, oee=0.9),
        reading(produced_qty=30, oee=0.1),
        reading("2025-04-01T09:00:00+01:00", produced_qty=1),
    ]
    assert values(
        make_readings_df(spark, *versions, *versions), "produced_qty", "oee"
    ) == [(20, 0.9)]


def test_accepts_missing_unused_columns_extra_columns_and_bigint_quantities(spark):
    raw_df = (
        make_df(spark, READINGS_SCHEMA, [reading(), reading(), reading(scrap_qty=-1)])
        .drop(*SENSORS, "operator_id", "defect_type")
        .withColumns({name: col(name).cast("bigint") for name in QUANTITIES})
        .withColumns({"plant.note": lit("kept"), "tags": create_map(lit("a"), lit(1))})
    )
    cleaned_df = clean_readings(raw_df)
    assert cleaned_df.dtypes[: len(raw_df.columns)] == raw_df.dtypes
    assert values(cleaned_df, "produced_qty", "`plant.note`") == [(90, "kept")]


def test_events_require_ordered_bounds_but_allow_zero_duration_and_null_cost(spark):
    rows = [
        event("instant", "08:00", "08:00", cost_eur=None, downtime_min=None),
        event("instant", "08:00", "07:59"),
        event("refund", "08:00", "never", cost_eur=-1.0),
        event(None, "08:00", "09:00", downtime_min=-1),
    ]
    assert values(
        make_events_df(spark, *rows), "event_id", "downtime_min", "cost_eur"
    ) == [("instant", 0, 0.0)]
    rejected_df = rejected_events(make_df(spark, EVENTS_SCHEMA, rows))
    assert values(rejected_df, "failed_checks", "has_valid_version") == [
        ("end_before_start", True),
        ("end_time,cost_eur", False),
        ("event_id,downtime_min", False),
    ]


def test_operator_deduplication_keeps_latest_hire_date_and_preserves_name_case(spark):
    operators_df = make_operators_df(
        spark,
        operator(name="A Undated", hire_date=None),
        operator(name="B Earlier", hire_date="2019-05-01"),
        operator(name="Zoë Example ", hire_date="2023-05-01", hourly_rate_eur=None),
        operator(name="Zoë Example ", hire_date="2023-05-01", hourly_rate_eur=25.0),
        operator(None),
    )
    assert values(operators_df, "name_norm", "hire_date_dt", "hourly_rate_eur") == [
        ("Zoë Example", date(2023, 5, 1), 0.0)
    ]


@parametrize_sources
def test_cleaning_is_idempotent_and_ignores_order_and_duplicates(
    spark, awkward_plant, table, rules
):
    raw_df = Plant(spark, awkward_plant).table(table)
    cleaned_df = rules.clean(raw_df)
    assert cleaned_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in rules.clean_schema
    ]
    assert_same_rows(
        rules.clean(raw_df.union(raw_df).repartition(5, rand(1))), cleaned_df
    )
    assert_same_rows(rules.clean(cleaned_df), cleaned_df)


@pytest.mark.parametrize(
    "columns", [[], ["shift_norm"], ["oee", "planned_qty"], ["operator_id"]]
)
def test_column_pruning_matches_full_row_cleaning(spark, awkward_plant, columns):
    raw_df = Plant(spark, awkward_plant).table("production_readings")
    expected_df = clean_readings(raw_df).select(*READING_KEY, *columns)
    assert_same_rows(clean_readings(raw_df, columns), expected_df)
