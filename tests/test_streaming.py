"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millwright import Plant
from millwright.plans.cleaning import READING_RULES
from millwright.sources.schemas import EVENTS_SCHEMA, READINGS_SCHEMA
from millwright.streaming.alerts import WindowAlertStream
from millwright.streaming.incidents import IncidentStream
from tests.samples import at, event, make_df, reading, values
from tests.stopping import STOP_MESSAGE, partitions_read

READINGS_TABLE = "production_readings"
EVENTS_TABLE = "maintenance_events"


def run_stream_with_restart(job, source_dir, table_names, landing_dir):
    """Stream each table in two halves, failing and restarting once between processing and commit."""

    def write_half(half_index):
        for name in table_names:
            table = pq.read_table(Path(source_dir, f"{name}.parquet"))
            table_dir = landing_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table[half_index::2], table_dir / f"half-{half_index}.parquet"
            )

    def run_stream():
        return job.catch_up(
            *[Plant(job.spark, str(landing_dir)).stream(name) for name in table_names]
        )

    def process_batch_then_fail(batch):
        type(job).absorb(job, batch)
        raise RuntimeError(STOP_MESSAGE)

    write_half(0)
    run_stream()
    write_half(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(job, "absorb", process_batch_then_fail)
        run_stream()
    return run_stream()


def test_late_stop_merges_incidents_across_midnight(spark, tmp_path):
    job = IncidentStream(spark, str(tmp_path))

    def process_and_read_incidents(*times):
        stops = [reading(time, machine_state=" STOPPED") for time in times]
        job.absorb(job.prepare(make_df(spark, READINGS_SCHEMA, stops)))
        return values(job.table.read(), "first_stop", "last_stop", "stop_count")

    evening = at("22:00")
    night = at("2025-04-02T01:00")
    initial_incidents = process_and_read_incidents("22:00", "2025-04-02 01:00")
    assert initial_incidents == [(evening, evening, 1), (night, night, 1)]
    assert process_and_read_incidents("23:30") == [(evening, night, 3)]


def test_batch_with_old_and_new_stops_skips_intermediate_partitions(spark, tmp_path):
    job = IncidentStream(spark, str(tmp_path))

    def process_batch(time_of_day, days):
        stops = [
            reading(f"2025-04-0{day} {time_of_day}", machine_state="Stopped")
            for day in days
        ]
        job.absorb(job.prepare(make_df(spark, READINGS_SCHEMA, stops)))

    process_batch("08:00", range(1, 10))
    with partitions_read(job.table) as incident_partitions, partitions_read(
        job._stops
    ) as stop_partitions:
        process_batch("09:00", [1, 8])
    assert (incident_partitions, stop_partitions) == (
        {"2025-04-01_1", "2025-04-08_1"},
        {"2025-04-01", "2025-04-08"},
    )
    assert values(job.table.read(), "stop_count") == [(1,)] * 7 + [(2,)] * 2


def test_late_rows_scan_only_overlapping_reading_and_window_partitions(spark, tmp_path):
    job = WindowAlertStream(spark, str(tmp_path))

    def process_batch(time_of_day, days, *extra_events):
        times = [f"2025-04-0{day} {time_of_day}" for day in days]
        events_df = make_df(
            spark,
            EVENTS_SCHEMA,
            [*[event(time, time, time) for time in times], *extra_events],
        )
        job.absorb(
            job.prepare(make_df(spark, READINGS_SCHEMA, map(reading, times)), events_df)
        )

    process_batch(
        "08:00", range(1, 10), event("long", "2025-04-06 12:00", "2025-04-08 12:00")
    )
    with partitions_read(job._windows) as window_partitions, partitions_read(
        job._readings
    ) as reading_partitions:
        process_batch("09:00", [1, 8])
    assert window_partitions == {"2025-04-01_1", "2025-04-06_4", "2025-04-08_1"}
    assert reading_partitions == {"2025-04-01", "2025-04-08"}
    assert job.table.read().filter("event_id = 'long'").count() == 3
