"""Work order fulfilment and labour cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, unix_micros, when

from millwright.functions.numbers import sum_where
from millwright.functions.times import HOUR, period_index
from millwright.operators.joins import join_dimension, lookup
from millwright.plans.terms import good_units

ORDER_KEY = ("factory_id", "order_id")


def order_fulfilment(readings: DataFrame) -> DataFrame:
    """Summarise each work order's time range, good output against plan and latest status."""
    status = col("workorder_status_norm")
    status_sort_key = struct(
        (-unix_micros("timestamp_ts")).alias("age"), status.alias("status")
    )
    return (
        readings.filter(col("order_id").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("timestamp_ts").alias("first_ts"),
            F.max("timestamp_ts").alias("last_ts"),
            count("*").alias("reading_count"),
            F.sum("planned_qty").alias("planned_qty"),
            F.sum("produced_qty").alias("produced_qty"),
            F.sum(good_units()).alias("good_qty"),
            try_divide(F.sum(good_units()), F.sum("planned_qty")).alias("attainment"),
            F.min(when(status != "", status_sort_key))["status"].alias("last_status"),
        )
    )


def order_labour_cost(readings: DataFrame, operators: DataFrame) -> DataFrame:
    """Allocate operators' paid hours and labour cost to work orders.

    An operator on the roster is paid once for each UTC hour in which they have a reading, and that
    hour is split evenly across those readings.
    """
    operator_hour_key = ["operator_id", "hour"]
    reading_counts = readings.groupBy(
        "operator_id", period_index("timestamp_ts", HOUR).alias("hour"), *ORDER_KEY
    ).count()
    operator_hours = join_dimension(
        reading_counts.groupBy(*operator_hour_key).agg(
            F.sum("count").alias("readings_in_hour")
        ),
        operators.select("operator_id", "hourly_rate_eur"),
        ["operator_id"],
    )
    is_staffed = col("hourly_rate_eur").isNotNull()
    allocated_hours = col("count") / col("readings_in_hour")
    return (
        lookup(reading_counts, operator_hours, operator_hour_key)
        .groupBy(*ORDER_KEY)
        .agg(
            sum_where(is_staffed, allocated_hours).alias("labour_hours"),
            sum_where(is_staffed, allocated_hours * col("hourly_rate_eur")).alias(
                "labour_cost_eur"
            ),
            sum_where(~is_staffed, "count").alias("unstaffed_readings"),
        )
    )
