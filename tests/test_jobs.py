"""Tests for the output of batch jobs, including after interruptions and reruns."""

from __future__ import annotations

from datetime import date

import pytest
from millwright.jobs.publish import CSV_FOLDER, run_fact_job
from millwright.jobs.roster_history import get_history_table, merge_history
from millwright.plans.fact import FACT_SCHEMA, build_fact_table
from millwright.sources.csv_files import read_exported_csv
from millwright.sources.schemas import EVENTS_SCHEMA, READINGS_SCHEMA, ROSTER_SCHEMA
from tests.comparing import assert_same_rows
from tests.samples import (
    at,
    list_data_files,
    event,
    make_df,
    operator,
    reading,
    values,
    write_csv_file,
)


def test_publish_overwrites_parquet_and_csv_and_reports_row_counts(spark, tmp_path):
    def publish(readings):
        return run_fact_job(
            spark,
            write_csv_file(tmp_path / "readings.csv", READINGS_SCHEMA, readings),
            write_csv_file(
                tmp_path / "events.csv",
                EVENTS_SCHEMA,
                [event("e", "08:00", "09:00")] * 2,
            ),
            write_csv_file(
                tmp_path / "roster.csv", ROSTER_SCHEMA, [operator(), operator(None)]
            ),
            f"{tmp_path}/out\\",
        )

    csv_dir = tmp_path / "out" / CSV_FOLDER
    first_run = publish(
        [reading("08:30"), reading("08:30"), reading("12:00"), reading("never")]
    )
    assert first_run.row_counts == {
        "readings": 2,
        "events": 1,
        "operators": 1,
        "fact": 2,
    }
    assert values(first_run.fact, "maintenance_event_id") == [(None,), ("e",)]
    assert len(list_data_files(csv_dir, "*.csv")) == 1
    assert_same_rows(
        read_exported_csv(spark, str(csv_dir), FACT_SCHEMA), first_run.fact
    )

    second_run = publish([])
    assert second_run.row_counts == {
        "readings": 0,
        "events": 1,
        "operators": 1,
        "fact": 0,
    }
    assert read_exported_csv(spark, str(csv_dir), FACT_SCHEMA).count() == 0


@pytest.mark.parametrize(
    ("readings", "events", "roster", "counts"),
    [
        ([], [], [], [0, 0, 0, 0]),
        (
            [reading(None)],
            [event(None, "08:00", "09:00")],
            [operator(None)],
            [0, 0, 0, 0],
        ),
        ([reading()], [], [], [1, 0, 0, 1]),
        (
            [reading(), reading(order_id=None), reading("09:00", operator_id=None), {}]
            * 2,
            [
                event("e", "08:00", "09:00"),
                event("e", "07:00", "09:00"),
                event("f", None, None),
            ],
            [operator(), operator(team=None), operator("op-2"), operator(None)],
            [3, 1, 2, 3],
        ),
    ],
    ids=["empty", "invalid", "only readings", "nulls and repeats"],
)
def test_publish_reports_row_counts_without_rescanning(
    spark, tmp_path, monkeypatch, readings, events, roster, counts
):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("scanned to count")
    )
    result = run_fact_job(
        spark,
        write_csv_file(tmp_path / "readings.csv", READINGS_SCHEMA, readings),
        write_csv_file(tmp_path / "events.csv", EVENTS_SCHEMA, events),
        write_csv_file(tmp_path / "roster.csv", ROSTER_SCHEMA, roster),
        str(tmp_path / "out"),
    )
    assert result.row_counts == dict(
        zip(["readings", "events", "operators", "fact"], counts)
    )
    assert len(result.fact.collect()) == counts[-1]


def test_merge_history_inserts_late_arriving_record_idempotently(spark, tmp_path):
    table = get_history_table(spark, str(tmp_path))
    for years in ([2018, 2024], [2021], [2021]):
        records = [operator(hire_date=f"{year}-01-01") for year in years]
        merge_history(table, make_df(spark, ROSTER_SCHEMA, records))
    assert values(table.read(), "valid_from", "valid_to", "is_current") == [
        (date(2018, 1, 1), date(2021, 1, 1), False),
        (date(2021, 1, 1), date(2024, 1, 1), False),
        (date(2024, 1, 1), None, True),
    ]
