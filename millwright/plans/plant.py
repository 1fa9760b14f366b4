"""Readers for a folder of Parquet exports, and the clean views used by reports."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millwright.plans.cleaning import clean_events, clean_operators, clean_readings
from millwright.plans.employment import records_from_rosters
from millwright.plans.fact import (
    OPERATOR_COLUMNS,
    READING_COLUMNS,
    WINDOW_COLUMNS,
    WINDOW_FLAGS,
    select_fact_columns,
    window_columns,
    with_operator,
    with_window,
)
from millwright.plans.terms import FACT_KEY, LINE, daily_series_key
from millwright.sources.schemas import (
    CSV_LINES_SCHEMA,
    EVENTS_SCHEMA,
    READINGS_SCHEMA,
    ROSTER_SCHEMA,
    ROSTER_CHANGES_SCHEMA,
)
from millwright.sources.storage import STREAM_BATCH_BYTES, join_path, is_file

TABLE_SCHEMAS = {
    "production_readings": READINGS_SCHEMA,
    "maintenance_events": EVENTS_SCHEMA,
    "operator_roster": ROSTER_SCHEMA,
    "reading_updates": READINGS_SCHEMA,
    "event_updates": EVENTS_SCHEMA,
    "roster_updates": ROSTER_SCHEMA,
    "roster_changes": ROSTER_CHANGES_SCHEMA,
    "trial_readings": READINGS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}
INITIAL_LOAD_TABLES = ("production_readings", "maintenance_events", "operator_roster")
INCREMENTAL_LOAD_TABLES = ("reading_updates", "event_updates", "roster_updates")


class Delivery(NamedTuple):
    """One batch of raw data from the three sources."""

    readings: DataFrame
    events: DataFrame
    roster: DataFrame

    def cleaned(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the clean readings, events and operators."""
        return (
            clean_readings(self.readings),
            clean_events(self.events),
            clean_operators(self.roster),
        )


@dataclass(frozen=True)
class Plant:
    """Reader for the tables in ``TABLE_SCHEMAS``, each a file or folder ``<folder>/<name>.parquet``.

    The clean views return their key and the requested columns. Requesting fewer columns makes
    cleaning cheaper, which a later ``select`` cannot do.

    Attributes:
        readings_from: The source table for readings in the clean views.
    """

    spark: SparkSession
    folder: str
    readings_from: str = "production_readings"

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read a raw table as a file stream."""
        path = self.path(name)
        if is_file(self.spark, path):
            # A file stream accepts a directory or a glob, but not a path to a single file.
            path = join_path(self.folder, f"{{{name}}}.parquet")
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return reader.schema(TABLE_SCHEMAS[name]).parquet(path)

    def first_delivery(self) -> Delivery:
        """Read the initial load of the three raw sources."""
        return Delivery(*map(self.table, INITIAL_LOAD_TABLES))

    def next_delivery(self) -> Delivery:
        """Read the incremental load of late-arriving rows and corrections."""
        return Delivery(*map(self.table, INCREMENTAL_LOAD_TABLES))

    def readings(self, *columns: str) -> DataFrame:
        """Return clean readings."""
        return clean_readings(self.table(self.readings_from), columns)

    def events(self, *columns: str) -> DataFrame:
        """Return clean maintenance events, always including the line, start time and end time."""
        output_columns = [*LINE, "start_ts", "end_ts", *columns]
        return clean_events(self.table("maintenance_events"), output_columns)

    def operators(self, *columns: str) -> DataFrame:
        """Return clean operators."""
        return clean_operators(self.table("operator_roster"), columns)

    def employment_records(self) -> DataFrame:
        """Return effective-dated records from both roster loads, before applying the change log."""
        return records_from_rosters(
            self.table("operator_roster"), self.table("roster_updates")
        )

    def fact(self, *columns: str) -> DataFrame:
        """Return the requested fact table columns, joining only the sources they require."""
        output_columns = list(dict.fromkeys([*FACT_KEY, *columns]))
        needs_window = any(
            name in WINDOW_COLUMNS or name in WINDOW_FLAGS for name in output_columns
        )
        needs_operator = any(name in OPERATOR_COLUMNS for name in output_columns)
        reading_columns = {
            name: source
            for name, source in READING_COLUMNS.items()
            if name in output_columns or (needs_operator and name == "operator_id")
        }
        facts = select_fact_columns(
            self.readings(*reading_columns.values()), reading_columns
        )
        if needs_window:
            event_columns = window_columns(output_columns)
            facts = with_window(
                facts,
                self.events(*event_columns.values()),
                daily_series_key(),
                event_columns,
            )
        if needs_operator:
            facts = with_operator(
                facts, self.operators(*OPERATOR_COLUMNS.values()), daily_series_key()
            )
        return facts.select(output_columns)
