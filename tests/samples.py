"""Sample records and helpers for tests. All names, IDs and values are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.plans.cleaning import clean_events, clean_operators, clean_readings
from millwright.plans.plant import TABLE_SCHEMAS, Delivery
from millwright.sources.schemas import EVENTS_SCHEMA, READINGS_SCHEMA, ROSTER_SCHEMA

Record = Mapping[str, object]


def at(text: str) -> datetime:
    """Parse ``HH:MM[:SS[.ffffff]]`` (on 2025-04-01) or a full ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(expand_time_string(text)).replace(tzinfo=UTC)


def expand_time_string(text: str | None) -> str | None:
    """Prefix a time-only string with 2025-04-01. Return any other value unchanged."""
    return f"2025-04-01 {text}" if text and text[2:3] == ":" else text


def reading(time: str | None = "08:00", **changes: object) -> Record:
    """Build a valid raw reading record."""
    return {
        "timestamp": expand_time_string(time),
        "factory_id": "north",
        "line_id": "press",
        "shift": "Morning",
        "product_id": "hinge",
        "order_id": "order-1",
        "planned_qty": 100,
        "produced_qty": 90,
        "scrap_qty": 3,
        "defects_count": 2,
        "defect_type": "Burr",
        "cycle_time_s": 12.5,
        "oee": 0.72,
        "availability": 0.9,
        "performance": 0.8,
        "quality": 1.0,
        "machine_state": "Running",
        "maintenance_due_date": "2025-04-20",
        "vibration_mm_s": 2.5,
        "temperature_c": 60.0,
        "pressure_bar": 6.0,
        "energy_kwh": 14.0,
        "operator_id": "op-1",
        "workorder_status": "In Progress",
        **changes,
    }


def event(
    event_id: str | None, start: str | None, end: str | None, **changes: object
) -> Record:
    """Build a raw maintenance event on the same production line as ``reading``."""
    return {
        "event_id": event_id,
        "factory_id": "north",
        "line_id": "press",
        "maintenance_type": "Service",
        "reason": "Routine Visit",
        "start_time": expand_time_string(start),
        "end_time": expand_time_string(end),
        "downtime_min": 30,
        "technician_id": "fitter-1",
        "cost_eur": 200.0,
        "outcome": "Back In Service",
        "next_due_date": "2025-04-20",
        **changes,
    }


def operator(operator_id: str | None = "op-1", **changes: object) -> Record:
    """Build a raw roster record."""
    return {
        "operator_id": operator_id,
        "name": "Noor Example",
        "factory_id": "north",
        "primary_line": "press",
        "primary_shift": "Morning",
        "skill_level": "Lead",
        "certifications": "Crane,Welding",
        "team": "Heron",
        "hire_date": "2020-01-15",
        "overtime_eligible": True,
        "hourly_rate_eur": 30.0,
        "reliability_score": 91.5,
        **changes,
    }


def make_arrow_table(schema: StructType, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Record | tuple]
) -> DataFrame:
    """Build a DataFrame from mappings or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_readings_df(spark: SparkSession, *rows: Record) -> DataFrame:
    """Build a cleaned readings DataFrame from raw records."""
    return clean_readings(make_df(spark, READINGS_SCHEMA, rows))


def make_events_df(spark: SparkSession, *rows: Record) -> DataFrame:
    """Build a cleaned events DataFrame from raw records."""
    return clean_events(make_df(spark, EVENTS_SCHEMA, rows))


def make_operators_df(spark: SparkSession, *rows: Record) -> DataFrame:
    """Build a cleaned operators DataFrame from raw records."""
    return clean_operators(make_df(spark, ROSTER_SCHEMA, rows))


def make_raw_batch(
    spark: SparkSession,
    readings: Iterable[Record] = (),
    events: Iterable[Record] = (),
    roster: Iterable[Record] = (),
) -> Delivery:
    """Build a batch of raw readings, events and roster DataFrames."""
    return Delivery(
        make_df(spark, READINGS_SCHEMA, readings),
        make_df(spark, EVENTS_SCHEMA, events),
        make_df(spark, ROSTER_SCHEMA, roster),
    )


def write_plant_export(output_dir: Path, **tables: Iterable[Record]) -> str:
    """Write each plant table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_csv_file(path: Path, schema: StructType, rows: Iterable[Record]) -> str:
    """Write a CSV file with a header to simulate an upstream export, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, schema.names)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def list_data_files(table_dir: Path | str, pattern: str = "*=*/*.parquet") -> set[str]:
    """Return the relative paths of a table's data files. Spark uses new names on every write."""
    return {str(path.relative_to(table_dir)) for path in Path(table_dir).glob(pattern)}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (all by default) as tuples ordered by ``sort_rows``, with UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))
