"""End-to-end CLI tests, from CSV input to console output and written tables."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from millwright.cli import main
from millwright.jobs.publish import PARQUET_FOLDER
from millwright.reports import REPORTS
from millwright.sources.schemas import FEED_SCHEMAS
from tests.samples import event, operator, reading, values, write_csv_file

pytestmark = pytest.mark.usefixtures("spark")

FIRST_BATCH = {
    "readings": [reading("08:30"), reading("2025-04-02 12:00"), reading("never")],
    "events": [event("e", "08:00", "09:00", reason="Unplanned Breakdown")],
    "roster": [operator()],
}
SECOND_BATCH = {"readings": [reading("08:45")], "events": [], "roster": []}


def write_sources(base_dir, rows_by_feed):
    """Write one CSV directory per feed and return the CLI options that point to them."""
    for feed in rows_by_feed:
        write_csv_file(
            base_dir / feed / "export.csv", FEED_SCHEMAS[feed], rows_by_feed[feed]
        )
    return [f"--{feed}={base_dir / feed}" for feed in rows_by_feed]


@pytest.fixture
def run(capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def test_verify_passes_on_published_table_and_fails_on_duplicate_row(
    spark, run, tmp_path
):
    assert "fact: 2 rows" in run(
        "publish", *write_sources(tmp_path, FIRST_BATCH), "--out", tmp_path
    )
    table_path = str(tmp_path / PARQUET_FOLDER)
    assert "unique_key: 0 of 2 rows fail" in run("verify", table_path)
    spark.read.parquet(table_path).limit(1).write.mode("append").parquet(table_path)
    assert "unique_key: 1 of 3 rows fail" in run("verify", table_path, status=1)


def test_sql_command_defaults_to_kpi_query(spark, run, tmp_path):
    write_sources(tmp_path, FIRST_BATCH)
    stdout = run("sql", tmp_path / "events", "--save", tmp_path / "kpis")
    assert values(spark.read.parquet(str(tmp_path / "kpis"))) == [
        (200.0, 30, 1, 1, 30.0)
    ]
    assert run("kpis", "maintenance_events") == stdout


def test_passes_options_to_csv_reader(run, tmp_path):
    (tmp_path / "events.csv").write_text("reason;downtime_min;cost_eur\nJam;15;12.5\n")
    assert "|12.5" in run("sql", tmp_path / "events.csv", "--csv-option", "sep=;")


def test_loads_previews_and_refreshes_warehouse(spark, run, tmp_path):
    warehouse = tmp_path / "warehouse"
    late_batch_args = write_sources(tmp_path / "late", SECOND_BATCH)
    run("load", warehouse, *write_sources(tmp_path, FIRST_BATCH))
    assert "insert" in run("preview", warehouse, *late_batch_args)
    run("refresh", warehouse, *late_batch_args)
    fact_df = spark.read.parquet(str(warehouse / "fact"))
    assert values(fact_df, "maintenance_event_id") == [(None,), ("e",), ("e",)]


def test_backfill_respects_date_range(run, tmp_path):
    options = ["--out", tmp_path / "fact", "--first-day", "2025-04-02"]
    assert "days built: 1" in run(
        "backfill", *write_sources(tmp_path, FIRST_BATCH), *options
    )


def test_follow_processes_only_new_files(spark, run, tmp_path):
    command = [
        "follow",
        "fact",
        *write_sources(tmp_path, FIRST_BATCH),
        "--out",
        tmp_path / "out",
    ]
    run(*command)
    write_csv_file(
        tmp_path / "readings" / "late.csv",
        FEED_SCHEMAS["readings"],
        SECOND_BATCH["readings"],
    )
    run(*command)
    assert spark.read.parquet(str(tmp_path / "out" / "fact")).count() == 3


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and report.__doc__ in stdout for name, report in REPORTS.items()
    )
