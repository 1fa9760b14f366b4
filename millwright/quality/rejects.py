"""Reports on the rows that cleaning removes: invalid rows and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from millwright.functions.columns import null_as_false
from millwright.functions.numbers import null_as_zero, sum_where
from millwright.operators.grouping import repartition_by_group
from millwright.operators.joins import lookup
from millwright.operators.validation import passes_checks
from millwright.plans.cleaning import (
    EVENT_RULES,
    OPERATOR_RULES,
    READING_RULES,
    CleaningRules,
    clean_events,
)
from millwright.plans.plant import Delivery
from millwright.plans.terms import READING_KEY
from millwright.sources.schemas import READINGS_SCHEMA


def rejected_readings(raw_readings: DataFrame) -> DataFrame:
    """Return the invalid raw readings, each with all of its failed checks."""
    return READING_RULES.rejected(raw_readings)


def rejected_events(raw_events: DataFrame) -> DataFrame:
    """Return invalid raw events with their failed checks and whether the ID has a valid version."""
    valid_ids = clean_events(raw_events, columns=[]).withColumn(
        "has_valid_version", lit(True)
    )
    rejected = lookup(EVENT_RULES.rejected(raw_events), valid_ids, ["event_id"])
    return rejected.withColumn(
        "has_valid_version", null_as_false(col("has_valid_version"))
    )


def find_key_conflicts(raw_readings: DataFrame) -> DataFrame:
    """Find reading keys with multiple valid rows. ``version_count`` is 1 for exact duplicates."""
    value_cols = [
        name
        for name in READINGS_SCHEMA.names
        if name not in (*READING_KEY, "timestamp")
    ]
    return (
        READING_RULES.valid(raw_readings)
        .groupBy(*READING_KEY, *value_cols)
        .count()
        .groupBy(*READING_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            F.min("produced_qty").alias("min_produced_qty"),
            F.max("produced_qty").alias("max_produced_qty"),
        )
        .filter(col("row_count") > 1)
    )


def row_counts(delivery: Delivery, fact: DataFrame) -> DataFrame:
    """Count the input, invalid, duplicate and output rows of each source and the fact table."""
    fact_counts = struct(
        lit("fact").alias("dataset"),
        col("output_rows").alias("input_rows"),
        lit(0).cast("bigint").alias("invalid_rows"),
        lit(0).cast("bigint").alias("duplicate_rows"),
        fact.select(count("*")).scalar().alias("output_rows"),
    )
    reading_counts = _source_counts("readings", delivery.readings, READING_RULES)
    return (
        reading_counts.select(array(struct("*"), fact_counts).alias("both"))
        .select(inline("both"))
        .union(_source_counts("events", delivery.events, EVENT_RULES))
        .union(_source_counts("operators", delivery.roster, OPERATOR_RULES))
    )


def _source_counts(dataset: str, raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    is_valid = col("is_valid")
    row_count = col("count")
    keys = rules.prepared(raw_df).select(
        passes_checks(rules.checks).alias("is_valid"), *rules.key
    )
    if rules.group:
        # Keys are mostly unique, so map-side aggregation would buffer a whole input split.
        # Invalid rows need no co-location, and null times or lines could skew them into one group.
        group = when(is_valid, rules.group()).otherwise(spark_partition_id())
        keys = repartition_by_group(keys.withColumn("_group", group), col("_group"))
    return (
        keys.groupBy(keys.columns)
        .count()
        .select(
            lit(dataset).alias("dataset"),
            null_as_zero(F.sum(row_count)).alias("input_rows"),
            sum_where(~is_valid, row_count).alias("invalid_rows"),
            sum_where(is_valid, row_count - 1).alias("duplicate_rows"),
            count_if(is_valid).alias("output_rows"),
        )
    )
