"""SCD Type 2 history of operator employment records, each with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead

from millwright.operators.joins import upserted, semi_join
from millwright.plans.employment import RECORD_RULES
from millwright.sources.partitioned import BucketedTable, PartitionedTable
from millwright.sources.schemas import BOOLEAN, DATE, DOUBLE, TEXT, schema_of

HISTORY_SCHEMA = schema_of(
    operator_id=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
    name_norm=TEXT,
    factory_id=TEXT,
    team_norm=TEXT,
    skill_level_norm=TEXT,
    hourly_rate_eur=DOUBLE,
)
_KEY_COLUMNS = ("operator_id", "valid_from")
_ATTRIBUTE_COLUMNS = (
    "name_norm",
    "factory_id",
    "team_norm",
    "skill_level_norm",
    "hourly_rate_eur",
)


def get_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the history table. ``valid_to`` is exclusive, and null for the current record."""
    return BucketedTable(
        spark, path, HISTORY_SCHEMA, _KEY_COLUMNS, hashed=["operator_id"]
    )


def merge_history(table: PartitionedTable, raw_roster_df: DataFrame) -> None:
    """Upsert a roster's dated records and recompute validity periods for the affected operators.

    A record overwrites an existing one with the same operator and hire date. Late-arriving records
    are placed in the history by date. The initial load uses the same merge logic.
    """
    cleaned_df = RECORD_RULES.clean(raw_roster_df, _ATTRIBUTE_COLUMNS)
    updates_df = cleaned_df.withColumnRenamed("hire_date_dt", "valid_from")
    existing_df = semi_join(table.read(), updates_df, ["operator_id"]).select(
        updates_df.columns
    )
    # An operator has at most one record per calendar day, which bounds the window partition size.
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("operator_id").orderBy("valid_from")
    )
    table.merge(
        upserted(existing_df, updates_df, _KEY_COLUMNS)
        .withColumn("valid_to", next_valid_from)
        .withColumn("is_current", col("valid_to").isNull())
    )
