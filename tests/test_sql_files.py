"""Test maintenance KPIs on DataFrame, CSV and catalog inputs, and user-supplied SQL files."""

from __future__ import annotations

import pytest

from millwright import maintenance_kpis
from millwright.definitions import build_standalone_sql
from millwright.jobs.sql_files import (
    KPI_FILE,
    WEEKLY_SPEND_FILE,
    run_sql_file,
    compute_table_kpis,
)
from millwright.sources.schemas import EVENTS_SCHEMA
from millwright.sources.sinks import save_as_table
from tests.comparing import assert_same_rows, run_in_duckdb
from tests.samples import event, make_df, values, write_csv_file, write_plant_export

BREAKDOWN = event("a", "08:00", "09:00", reason="Unplanned Breakdown", downtime_min=60)
ROWS = [
    BREAKDOWN,
    BREAKDOWN,
    event(
        None, "never", None, reason="unplanned breakdown", downtime_min=0, cost_eur=0.5
    ),
    event("no-cost", "08:00", "09:00", cost_eur=None),
    event("negative", "08:00", "09:00", downtime_min=-1),
]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(ROWS, (400.5, 120, 3, 2, 40.0)), ([], (None, None, 0, None, None))],
    ids=["some events", "no events"],
)
def test_kpis_match_across_dataframe_csv_and_catalog_inputs(
    spark, tmp_path, rows, expected
):
    events = make_df(spark, EVENTS_SCHEMA, rows)
    csv_path = write_csv_file(tmp_path / "events.csv", EVENTS_SCHEMA, rows)
    table = save_as_table(events, "select", "events", str(tmp_path / "table"))
    assert values(maintenance_kpis(events)) == [expected]
    assert values(run_sql_file(spark, csv_path, KPI_FILE)) == [expected]
    assert values(compute_table_kpis(spark, table)) == [expected]


def test_fractional_downtime_is_filtered_and_averaged_without_truncation(
    spark, tmp_path
):
    downtime_cost_pairs = [(10.9, 1), (0.9, 1), (-0.5, 100)]
    rows = [
        BREAKDOWN | {"downtime_min": downtime, "cost_eur": cost}
        for downtime, cost in downtime_cost_pairs
    ]
    kpis = run_sql_file(
        spark, write_csv_file(tmp_path / "events.csv", EVENTS_SCHEMA, rows), KPI_FILE
    )
    assert values(kpis) == [(2.0, 11, 2, 2, pytest.approx(5.9))]


def test_notebook_cell_runs_with_inferred_schema(spark, tmp_path):
    csv_path = write_csv_file(tmp_path / "events.csv", EVENTS_SCHEMA, [BREAKDOWN])
    sql_path = tmp_path / "types.sql"
    sql_path.write_text(
        "%sql\n/** Größe **/\nSELECT 'ö', typeof(downtime_min), typeof(next_due_date)\n"
        "FROM maintenance_events; -- the end --",
        encoding="utf-8",
    )
    assert values(run_sql_file(spark, csv_path, str(sql_path))) == [
        ("ö", "int", "date")
    ]


def test_missing_sql_file_raises_before_reading_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.sql"):
        run_sql_file(spark, str(tmp_path / "absent.csv"), str(tmp_path / "absent.sql"))


def test_weekly_spend_sql_matches_duckdb_reference(spark, tmp_path):
    rows = [*ROWS, event("monday", "2025-04-07 00:00", "2025-04-07 01:00")]
    expected = run_in_duckdb(
        build_standalone_sql("weekly_spend"),
        write_plant_export(tmp_path, maintenance_events=rows),
    )
    csv_path = write_csv_file(tmp_path / "events.csv", EVENTS_SCHEMA, rows)
    assert_same_rows(run_sql_file(spark, csv_path, WEEKLY_SPEND_FILE), expected)
