"""Effective-dated operator employment records, change log handling and point-in-time lookups."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct
from pyspark.sql.types import StructType

from millwright.functions.columns import select_by_name
from millwright.functions.times import utc_date
from millwright.operators.dedup import deduplicate_by_key
from millwright.operators.joins import lookup, upserted
from millwright.operators.validation import not_null
from millwright.plans.cleaning import OPERATOR_RULES
from millwright.plans.fact import (
    FACT_SCHEMA,
    OPERATOR_COLUMNS,
    READING_COLUMNS,
    select_fact_columns,
    with_window,
)
from millwright.plans.terms import WORKDAY, daily_series_key
from millwright.sources.schemas import BIGINT, BOOLEAN, DATE, TEXT, schema_of

VALID_FROM = "operator_valid_from"
RECORD_KEY = ("operator_id", VALID_FROM)
# Maps each employment column in the fact table to its source column in the clean roster.
RECORD_COLUMNS = {**OPERATOR_COLUMNS, VALID_FROM: "hire_date_dt"}
DATED_FACT_SCHEMA = StructType([*FACT_SCHEMA, *schema_of(operator_valid_from=DATE)])
# Deletes are kept as tombstones with their change id, so an older, late change cannot undo them.
RECORDS_SCHEMA = schema_of(
    operator_id=TEXT,
    **{name: DATED_FACT_SCHEMA[name].dataType for name in RECORD_COLUMNS},
    change_id=BIGINT,
    is_deleted=BOOLEAN,
)
RECORD_RULES = replace(
    OPERATOR_RULES,
    key=("operator_id", "hire_date_dt"),
    checks=(*OPERATOR_RULES.checks, not_null("hire_date_dt")),
    newest=None,
)


def records_from_rosters(*rosters: DataFrame) -> DataFrame:
    """Clean and upsert raw rosters in order, returning one record per operator and hire date."""
    merged_df = reduce(
        lambda target_df, updates_df: upserted(target_df, updates_df, RECORD_RULES.key),
        map(RECORD_RULES.clean, rosters),
    )
    change_metadata = {"change_id": "bigint(NULL)", "is_deleted": "false"}
    return select_fact_columns(
        merged_df, RECORD_COLUMNS | change_metadata, ["operator_id"]
    )


def records_from_change_log(changes: DataFrame) -> DataFrame:
    """Convert each valid upsert or delete in a change log to a record, ignoring other actions."""
    valid_changes = RECORD_RULES.valid(
        changes.filter(col("action").isin("upsert", "delete"))
    )
    change_metadata = {"change_id": "change_id", "is_deleted": "action = 'delete'"}
    return select_fact_columns(
        valid_changes, RECORD_COLUMNS | change_metadata, ["operator_id"]
    )


def get_latest_records(records: DataFrame, change_records: DataFrame) -> DataFrame:
    """Return each record's version with the highest change id, regardless of arrival order."""
    return deduplicate_by_key(
        records.unionByName(change_records), RECORD_KEY, ["change_id DESC NULLS LAST"]
    )


def with_effective_record(workdays: DataFrame, records: DataFrame) -> DataFrame:
    """Add a ``record`` struct to distinct workdays with the operator's record as of that date."""
    record_starts = records.filter(~col("is_deleted")).select(
        "operator_id",
        col(VALID_FROM).alias("work_date"),
        struct(*RECORD_COLUMNS).alias("begins"),
    )
    # Each operator's partition has at most two rows per day, regardless of the number of readings.
    operator_window = Window.partitionBy("operator_id").orderBy(
        "work_date", col("begins").isNull()
    )
    return (
        workdays.select(*WORKDAY)
        .unionByName(record_starts, allowMissingColumns=True)
        .withColumn("record", last("begins", ignorenulls=True).over(operator_window))
        .filter(col("begins").isNull())
        .drop("begins")
    )


def build_dated_fact_table(
    readings: DataFrame, events: DataFrame, records: DataFrame, workdays: DataFrame
) -> DataFrame:
    """Build the fact table with the record effective on each reading's UTC day and its start date.

    Args:
        workdays: Distinct workdays. Must include every workday in ``readings``.
    """
    facts = with_window(
        select_fact_columns(readings, READING_COLUMNS), events, daily_series_key()
    )
    dated_facts = facts.withColumn("work_date", utc_date("timestamp"))
    effective_records = with_effective_record(workdays, records).select(
        *WORKDAY, "record.*"
    )
    return select_by_name(
        lookup(dated_facts, effective_records, WORKDAY, within=daily_series_key()),
        DATED_FACT_SCHEMA.names,
    )
