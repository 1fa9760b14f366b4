"""Product changeover times on production lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from millwright.functions.times import time_between
from millwright.operators.joins import lookup
from millwright.operators.scans import Running, compute_medians, with_running_aggregates
from millwright.plans.terms import LINE, good_units
from millwright.sources.scratch import checkpoint


def changeover_matrix(readings: DataFrame) -> DataFrame:
    """Compute changeover counts and durations per factory and product pair.

    A *run* is the readings of one line, order and product. A changeover lasts from the end of a
    run to the first good output of the next, provided the next run has a different product and
    starts after the first ends. A changeover with no good output is counted with a null duration.
    """
    timestamp = col("timestamp_ts")
    has_good_output = (col("machine_state_norm") == "running") & (good_units() > 0)
    runs = (
        readings.dropna(subset=["order_id", "product_id"])
        .groupBy(*LINE, "order_id", "product_id")
        .agg(
            F.min(timestamp).alias("began"),
            F.max(timestamp).alias("ended"),
            F.min(when(has_good_output, timestamp)).alias("first_good"),
        )
    )
    sort_order = ["began", "order_id", "product_id"]
    runs_with_previous = with_running_aggregates(
        runs,
        LINE,
        sort_order,
        previous=Running(F.max, struct(*sort_order, "ended"), exclusive=True),
    )
    changeovers = checkpoint(
        runs_with_previous.filter(
            "previous.product_id != product_id AND previous.ended < began"
        ).select(
            "factory_id",
            col("previous.product_id").alias("from_product"),
            col("product_id").alias("to_product"),
            time_between("previous.ended", "first_good").alias("duration_s"),
        )
    )
    group_key = ["factory_id", "from_product", "to_product"]
    totals = changeovers.groupBy(group_key).agg(
        count("*").alias("changeover_count"),
        count("duration_s").alias("completed_count"),
        F.sum("duration_s").alias("total_s"),
    )
    return lookup(
        totals,
        compute_medians(changeovers, group_key, "duration_s", "median_s"),
        group_key,
    )
