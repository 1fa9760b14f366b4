"""Tests for joining readings to operators and maintenance windows in the fact table."""

from __future__ import annotations

import hashlib

from millwright import build_fact_table, clean_events, clean_operators
from millwright.plans.fact import FACT_SCHEMA, WINDOW_FLAGS, reading_row_ids
from millwright.sources.schemas import EVENTS_SCHEMA, ROSTER_SCHEMA
from tests.samples import (
    at,
    make_raw_batch,
    event,
    make_df,
    operator,
    reading,
    make_readings_df,
    values,
)


def make_fact_df(spark, **sources):
    return build_fact_table(*make_raw_batch(spark, **sources).cleaned())


def test_joins_reading_to_latest_active_maintenance_window(spark):
    events = [
        event("long", "08:00", "12:00", reason="Gearbox BREAKDOWN"),
        event("nested-b", "09:00", "10:00", reason="Unplanned Stop"),
        event("nested-a", "09:00", "09:30", reason=None),
        event("instant", "13:00", "13:00"),
        event("elsewhere", "07:00", "14:00", line_id="Press"),
    ]
    expected = {
        "07:59:59.999999": (None, 0, 0),
        "08:00": ("long", 1, 1),
        "09:30": ("nested-a", 1, 0),
        "09:31": ("nested-b", 1, 1),
        "10:01": ("long", 1, 1),
        "12:00": ("long", 1, 1),
        "12:00:00.000001": (None, 0, 0),
        "13:00": ("instant", 1, 0),
    }
    readings = [
        reading(time, downtime_reason="Unplanned Breakdown") for time in expected
    ]
    fact_df = make_fact_df(spark, readings=readings, events=events)
    assert values(fact_df, "timestamp", "maintenance_event_id", *WINDOW_FLAGS) == [
        (at(time), *event_fields) for time, event_fields in expected.items()
    ]


def test_joins_operators_on_exact_id_regardless_of_factory(spark):
    readings = [
        reading(order_id=str(op_id), operator_id=op_id)
        for op_id in (None, "OP-1", "op-1")
    ]
    fact_df = make_fact_df(
        spark, readings=readings, roster=[operator(factory_id="south")]
    )
    assert len(FACT_SCHEMA) == 43
    assert fact_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT_SCHEMA
    ]
    assert values(
        fact_df, "operator_id", "operator_team", "factory_id", "operator_factory_id"
    ) == [
        (None, None, "north", None),
        ("OP-1", None, "north", None),
        ("op-1", "heron", "north", "south"),
    ]


def test_accepts_sources_missing_unused_columns(spark):
    events_df = make_df(spark, EVENTS_SCHEMA, [event("e", "08:00", "09:00")])
    roster_df = make_df(spark, ROSTER_SCHEMA, [operator()])
    fact_df = build_fact_table(
        make_readings_df(spark, reading("08:30")).drop("defect_type"),
        clean_events(events_df.drop("technician_id", "parts_used")),
        clean_operators(roster_df.drop("certifications", "overtime_eligible")),
    )
    assert values(fact_df, "maintenance_event_id", "operator_name") == [
        ("e", "Noor Example")
    ]


def test_keeps_both_readings_on_row_id_collision(spark):
    colliding_rows = [
        reading(order_id="x", product_id=None),
        reading(order_id=None, product_id="x"),
    ]
    row_id = hashlib.sha256(b"north||press||x||2025-04-01 08:00:00").hexdigest()
    row_ids_df = reading_row_ids(make_readings_df(spark, *colliding_rows))
    assert values(row_ids_df, "row_id", "readings_with_id") == [(row_id, 2)] * 2
    assert make_fact_df(spark, readings=colliding_rows).count() == 2
