"""Profiling of raw sources: column statistics, category spellings and date/time strings.

Each report scans a source once and aggregates it to value counts before any further processing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from millwright.functions.numbers import finite_or_null, null_as_zero, sum_where
from millwright.functions.text import normalize_text
from millwright.functions.times import parse_date, parse_timestamp
from millwright.operators.dedup import deduplicate_by_key
from millwright.operators.joins import lookup
from millwright.plans.cleaning import (
    EVENT_RULES,
    OPERATOR_RULES,
    READING_RULES,
    CleaningRules,
)
from millwright.plans.plant import INITIAL_LOAD_TABLES, Delivery
from millwright.plans.terms import LINE
from millwright.sources.schemas import DOUBLE, TEXT

# ID columns used as join keys between the sources.
JOIN_IDS = (*LINE, "operator_id")


def profile_time_strings(delivery: Delivery) -> DataFrame:
    """Return each distinct date/time string with its parsed timestamp, date and row count."""

    def count_time_strings(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
        return _count_raw_values(
            raw_df, [spec.source for spec in rules.derived if spec.data_type != TEXT]
        )

    return (
        _for_each_source(delivery, count_time_strings)
        .filter(col("raw_text").isNotNull())
        .select(
            "column_name",
            "raw_text",
            parse_timestamp("raw_text").alias("parsed_ts"),
            parse_date("raw_text").alias("parsed_date"),
            col("count").alias("row_count"),
        )
    )


def profile_categories(delivery: Delivery) -> DataFrame:
    """Count rows and distinct raw spellings for each normalised value of each category column."""

    def count_categories(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
        category_columns = [
            spec.source for spec in rules.derived if spec.function is normalize_text
        ]
        return _count_raw_values(raw_df, category_columns)

    return (
        _for_each_source(delivery, count_categories)
        .groupBy(
            "table_name",
            "column_name",
            normalize_text("raw_text").alias("normalized_value"),
        )
        .agg(
            F.sum("count").alias("row_count"), count("raw_text").alias("spelling_count")
        )
    )


def category_drift(baseline: Delivery, incoming: Delivery) -> DataFrame:
    """Measure drift in each category column's normalised values between two deliveries.

    ``unseen_rows`` counts incoming rows whose value is absent from the baseline. ``shifted_share``
    is the total variation distance: the share of incoming rows that would have to change for the
    distributions to match. It is null if either delivery has no rows.
    """
    column_key = ["table_name", "column_name"]
    combined_profiles = (
        profile_categories(baseline)
        .withColumnRenamed("row_count", "known")
        .unionByName(
            profile_categories(incoming).withColumnRenamed("row_count", "new"),
            allowMissingColumns=True,
        )
    )
    value_counts = combined_profiles.groupBy(*column_key, "normalized_value").agg(
        null_as_zero(F.sum("known")).alias("known"),
        null_as_zero(F.sum("new")).alias("new"),
    )
    totals = value_counts.groupBy(*column_key).agg(
        F.sum("known").alias("known_rows"), F.sum("new").alias("new_rows")
    )
    share_diff = F.abs(
        try_divide("new", "new_rows") - try_divide("known", "known_rows")
    )
    return (
        lookup(value_counts, totals, column_key)
        .groupBy(*totals.columns)
        .agg(
            sum_where(col("known") == 0, "new").alias("unseen_rows"),
            (F.sum(share_diff) / 2).alias("shifted_share"),
        )
    )


def find_misspelled_ids(delivery: Delivery) -> DataFrame:
    """Find ``JOIN_IDS`` values that differ only in case or padding from the most frequent spelling.

    IDs are compared exactly, so these rows fail to join to an operator or maintenance window and
    are grouped as separate production lines.
    """

    def count_ids(raw_df: DataFrame, _: CleaningRules) -> DataFrame:
        return _count_raw_values(
            raw_df, [name for name in JOIN_IDS if name in raw_df.columns]
        )

    id_key = ["column_name", "normalized_id"]
    id_counts = (
        _for_each_source(delivery, count_ids)
        .filter(col("raw_text").isNotNull())
        .withColumn("normalized_id", normalize_text("raw_text"))
    )
    spellings = id_counts.groupBy(*id_key, col("raw_text").alias("usual_id")).agg(
        F.sum("count").alias("usual_rows")
    )
    return (
        lookup(
            id_counts,
            deduplicate_by_key(spellings, id_key, ["usual_rows DESC", "usual_id"]),
            id_key,
        )
        .filter(col("raw_text") != col("usual_id"))
        .drop("normalized_id")
        .withColumnsRenamed({"raw_text": "raw_id", "count": "row_count"})
    )


def profile_sources(delivery: Delivery) -> DataFrame:
    """Run ``profile_columns`` on all three sources."""
    return _for_each_source(delivery, lambda raw_df, _: profile_columns(raw_df))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, numeric range and max text length per column."""
    position = col("position")
    text = col("text")
    number = col("number")
    numeric_indices = [
        i
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, NumericType)
    ]
    text_indices = [i for i, field in enumerate(df.schema) if field.dataType == TEXT]
    cells = [
        struct(
            lit(index).alias("position"),
            (lit(None) if index in numeric_indices else df[name])
            .cast(TEXT)
            .alias("text"),
            (df[name] if index in numeric_indices else lit(None))
            .cast(DOUBLE)
            .alias("number"),
        )
        for index, name in enumerate(df.columns)
    ]
    value_counts = (
        df.select(inline(array(*cells))).groupBy(position, text, number).count()
    )
    # Add an uncounted placeholder row per column so an empty table's columns are still reported.
    placeholders = df.sparkSession.range(len(cells), numPartitions=1).toDF("position")
    is_null = text.isNull() & number.isNull()
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(position)
        .agg(
            lit(df.columns)[position].alias("column_name"),
            null_as_zero(F.sum("count")).alias("row_count"),
            sum_where(is_null, "count").alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(finite_or_null(number)).alias("min_value"),
            F.max(finite_or_null(number)).alias("max_value"),
            when(position.isin(numeric_indices), sum_where(number < 0, "count")).alias(
                "negative_count"
            ),
            when(position.isin(text_indices), F.max(length(text))).alias("max_length"),
        )
        .drop("position")
    )


def _count_raw_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = raw_df.unpivot([], list(columns), "column_name", "raw_text")
    return unpivoted.groupBy("column_name", "raw_text").count()


def _for_each_source(
    delivery: Delivery, build_report: Callable[[DataFrame, CleaningRules], DataFrame]
) -> DataFrame:
    all_rules = (READING_RULES, EVENT_RULES, OPERATOR_RULES)
    reports = [
        build_report(raw_df, rules).select(lit(name).alias("table_name"), "*")
        for name, raw_df, rules in zip(INITIAL_LOAD_TABLES, delivery, all_rules)
    ]
    return reduce(DataFrame.union, reports)
