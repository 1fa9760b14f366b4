"""Test reports on small datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from millwright import build_fact_table
from millwright.maintenance.alarms import backtest_thresholds
from millwright.maintenance.costs import allocate_cost_by_order, compute_cost_per_line
from millwright.maintenance.outages import (
    compute_daily_availability,
    compute_outage_peaks,
)
from millwright.maintenance.spares import compute_spare_usage
from millwright.production.changeovers import changeover_matrix
from millwright.production.losses import oee_losses, scrap_control_chart
from millwright.quality.audits import audit_maintenance_signals
from millwright.quality.profiles import category_drift, find_misspelled_ids
from millwright.quality.queries import quarantine_events
from tests.samples import (
    make_raw_batch,
    event,
    make_events_df,
    operator,
    reading,
    make_readings_df,
    values,
    write_plant_export,
)


def test_event_cost_is_counted_once_per_line_and_allocated_across_orders(spark):
    readings_df, events_df, operators_df = make_raw_batch(
        spark,
        [
            reading("08:00"),
            reading("08:20"),
            reading("08:40"),
            reading("09:00", order_id="rush"),
        ],
        [
            event("busy", "08:00", "09:00"),
            event("idle", "22:00", "23:00", cost_eur=70.0),
        ],
    ).cleaned()
    line_costs_df = compute_cost_per_line(
        build_fact_table(readings_df, events_df, operators_df)
    )
    assert values(line_costs_df, "window_readings", "event_count", "cost_eur") == [
        (4, 1, 200.0)
    ]
    allocations = values(
        allocate_cost_by_order(events_df, readings_df), "order_id", "allocated_cost_eur"
    )
    assert allocations == [(None, 70.0), ("order-1", 150.0), ("rush", 50.0)]


def test_outage_peaks_count_line_with_overlapping_windows_once(spark):
    events_df = make_events_df(
        spark,
        event("a", "08:00", "10:00"),
        event("b", "08:30", "10:00"),
        event("c", "09:30", "11:00", line_id="lathe"),
        event("d", "11:00", "12:00", line_id="saw"),
    )
    assert values(compute_outage_peaks(events_df)) == [("north", 2, 4 * 3600.0, 1800.0)]


def test_spare_listed_twice_counts_as_two_units_and_one_event(spark):
    usage_df = compute_spare_usage(
        make_events_df(spark, event("a", "08:00", "09:00", parts_used="Pin,belt, pin,"))
    )
    assert values(usage_df, "spare_code", "quantity", "event_count") == [
        ("belt", 1, 1),
        ("pin", 2, 1),
    ]


def test_oee_factors_apply_sequentially_to_remaining_quantity(spark):
    factors = {"availability": 0.75, "performance": 0.5, "quality": 0.5}
    readings_df = make_readings_df(
        spark, reading(planned_qty=80, **factors), reading("09:00", quality=1.2)
    )
    assert values(oee_losses(readings_df)) == [
        ("north", "press", 1, 80, 20.0, 30.0, 15.0, 15.0)
    ]


def test_only_days_above_upper_control_limit_raise_alarms(spark):
    rows = [
        reading(f"2025-04-0{day} 08:00", produced_qty=100, scrap_qty=scrap)
        for day, scrap in enumerate([2, 3, 2, 3, 2, 3, 2, 3, 16], 1)
    ]
    alarms_df = scrap_control_chart(make_readings_df(spark, *rows)).filter("is_alarm")
    expected_limit = pytest.approx(0.04 + 2.66 * 0.025)
    assert values(alarms_df, "work_date", "upper_limit") == [
        (date(2025, 4, 9), expected_limit)
    ]


def test_reading_with_scrap_exceeding_output_raises_no_alarm(spark):
    rows = [
        reading(f"2025-04-0{day} 08:00", scrap_qty=2 + day % 2) for day in range(1, 10)
    ]
    rows.append(reading("2025-04-09 09:00", scrap_qty=900))
    chart_df = scrap_control_chart(make_readings_df(spark, *rows))
    assert values(chart_df, "impossible_readings", "is_alarm") == [(0, False)] * 8 + [
        (1, False)
    ]


def test_event_with_mistyped_year_is_quarantined(spark, tmp_path):
    rows = [
        event("typo", "08:00", "20255-04-01 09:00:00"),
        event("sound", "08:00", "09:00"),
    ]
    rejected_df = quarantine_events(
        spark, write_plant_export(tmp_path, maintenance_events=rows)
    )
    assert values(rejected_df, "event_id", "failed_checks") == [("typo", "end_time")]


def test_multi_decade_outage_produces_one_row_per_day(spark):
    daily_df = compute_daily_availability(
        make_events_df(spark, event("long", "12:00", "2065-04-01 06:00"))
    )
    totals_df = daily_df.selectExpr(
        "count(DISTINCT work_date)", "count(*)", "sum(availability)"
    )
    assert values(totals_df) == [(14_611, 14_611, 1.25)]


def test_changeover_ends_at_first_good_output_of_next_product(spark):
    def make_order_readings(order_id, product_id, *times, **overrides):
        return [
            reading(time, order_id=order_id, product_id=product_id, **overrides)
            for time in times
        ]

    readings_df = make_readings_df(
        spark,
        *make_order_readings("1", "hinge", "06:00", "07:00"),
        *make_order_readings("2", "latch", "07:10", machine_state="Setup"),
        *make_order_readings("2", "latch", "07:30"),
        *make_order_readings("3", "hinge", "08:00", scrap_qty=90),
        *make_order_readings("4", "latch", "08:10", "09:00"),
        *make_order_readings("5", "pin", "09:00"),
    )
    assert values(changeover_matrix(readings_df)) == [
        ("north", "hinge", "latch", 2, 2, 2400.0, 1200.0),
        ("north", "latch", "hinge", 1, 0, None, None),
    ]


def test_lower_vibration_threshold_increases_lead_time_and_false_alarms(spark):
    levels = {"01:00": 3.5, "08:00": 3.5, "09:30": 4.5, "11:01": 3.5}
    readings = [reading(time, vibration_mm_s=level) for time, level in levels.items()]
    breakdowns = [
        event(time, time, time, reason="Breakdown") for time in ("12:00", "20:00")
    ]
    report_df = backtest_thresholds(
        make_readings_df(spark, *readings), make_events_df(spark, *breakdowns), [3, 4]
    )
    assert values(report_df) == [
        ("north", 3.0, 3, 1, 2, 1, 4 * 3600.0),
        ("north", 4.0, 1, 0, 2, 1, 2.5 * 3600.0),
    ]


def test_maintenance_signal_outside_all_windows_is_reported_as_unlogged(spark):
    signals = {"08:10": "Repair", "08:20": "None", "12:00": "Repair", "13:00": None}
    readings = [
        reading(time, maintenance_type=signal) for time, signal in signals.items()
    ]
    fact_df = build_fact_table(
        *make_raw_batch(spark, readings, [event("a", "08:00", "09:00")]).cleaned()
    )
    assert values(audit_maintenance_signals(fact_df)) == [
        ("north", "press", 1, 1, 1, 10)
    ]


def test_canonical_id_is_most_frequent_spelling_across_sources(spark):
    raw_batch = make_raw_batch(
        spark, [reading(), reading(operator_id="OP-1 ")], roster=[operator()]
    )
    assert values(find_misspelled_ids(raw_batch)) == [
        ("production_readings", "operator_id", "OP-1 ", 1, "op-1", 2)
    ]


def test_category_drift_detects_new_categories_and_ignores_case_and_whitespace(spark):
    baseline_batch = make_raw_batch(
        spark, [reading(shift="Morning"), reading(shift="Night")]
    )
    new_batch = make_raw_batch(
        spark, [reading(shift=" MORNING")] * 3 + [reading(shift="Weekend")]
    )
    drift_df = category_drift(baseline_batch, new_batch).filter("shifted_share > 0")
    assert values(drift_df) == [("production_readings", "shift", 2, 4, 1, 0.5)]
