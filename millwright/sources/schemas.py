"""Schemas of the three source exports.

Timestamps and dates are read as strings and parsed during cleaning, so that malformed values can
be reported verbatim. All columns are nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Production export columns in file order. One row per production and telemetry reading of a line.
READINGS_SCHEMA = schema_of(
    timestamp=TEXT,
    factory_id=TEXT,
    line_id=TEXT,
    shift=TEXT,
    product_id=TEXT,
    order_id=TEXT,
    planned_qty=INT,
    produced_qty=INT,
    scrap_qty=INT,
    defects_count=INT,
    defect_type=TEXT,
    cycle_time_s=DOUBLE,
    oee=DOUBLE,
    availability=DOUBLE,
    performance=DOUBLE,
    quality=DOUBLE,
    machine_state=TEXT,
    downtime_reason=TEXT,
    maintenance_type=TEXT,
    maintenance_due_date=TEXT,
    vibration_mm_s=DOUBLE,
    temperature_c=DOUBLE,
    pressure_bar=DOUBLE,
    energy_kwh=DOUBLE,
    operator_id=TEXT,
    workorder_status=TEXT,
)

# Maintenance export columns in file order. One row per maintenance window of a line.
EVENTS_SCHEMA = schema_of(
    event_id=TEXT,
    factory_id=TEXT,
    line_id=TEXT,
    maintenance_type=TEXT,
    reason=TEXT,
    start_time=TEXT,
    end_time=TEXT,
    downtime_min=INT,
    technician_id=TEXT,
    parts_used=TEXT,
    cost_eur=DOUBLE,
    outcome=TEXT,
    next_due_date=TEXT,
)

# Roster export columns in file order. One row per employment record of an operator.
ROSTER_SCHEMA = schema_of(
    operator_id=TEXT,
    name=TEXT,
    factory_id=TEXT,
    primary_line=TEXT,
    primary_shift=TEXT,
    skill_level=TEXT,
    certifications=TEXT,
    team=TEXT,
    hire_date=TEXT,
    overtime_eligible=BOOLEAN,
    hourly_rate_eur=DOUBLE,
    reliability_score=DOUBLE,
)

# Change log of the roster's records. ``arrived_at`` is in UTC.
ROSTER_CHANGES_SCHEMA = StructType(
    [
        *schema_of(change_id=BIGINT, arrived_at=TimestampNTZType(), action=TEXT),
        *ROSTER_SCHEMA,
    ]
)

# Raw CSV files stored as a table, one row per text line. Line 1 is the header.
CSV_LINES_SCHEMA = schema_of(file_name=TEXT, line_no=BIGINT, feed=TEXT, line_text=TEXT)

# Expected schema of each feed's files.
FEED_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "events": EVENTS_SCHEMA,
    "roster": ROSTER_SCHEMA,
}
