"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from millwright.functions.numbers import finite_or_null
from millwright.functions.text import normalize_text
from millwright.functions.times import utc_date
from millwright.plans.terms import SENSORS

MEASURES = (*SENSORS, "cycle_time_s")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
COUNTED_IDS = {"order": "order_id", "product": "product_id", "operator": "operator_id"}

# 2**14 registers: at most 16 KB per HyperLogLog sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# Merge table-wide sketches in two stages, so no single task receives every partition's sketch.
_MERGE_TASKS = 128


def sensor_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate ``QUANTILES`` of the finite values for each factory and measure.

    The relative rank error is 1/``accuracy``.
    """
    probabilities = list(QUANTILES.values())
    summaries = [
        struct(
            count(finite_or_null(measure)).alias("value_count"),
            percentile_approx(finite_or_null(measure), probabilities, accuracy).alias(
                "quantiles"
            ),
        ).alias(measure)
        for measure in MEASURES
    ]
    return (
        readings.groupBy("factory_id")
        .agg(*summaries)
        .unpivot("factory_id", list(MEASURES), "measure", "summary")
        .select(
            "factory_id",
            "measure",
            "summary.value_count",
            *[
                get("summary.quantiles", i).alias(name)
                for i, name in enumerate(QUANTILES)
            ],
        )
        .filter(col("value_count") > 0)
    )


def daily_activity_sketches(readings: DataFrame) -> DataFrame:
    """Count readings and build a HyperLogLog sketch of each ID column, by factory and UTC day."""
    # Sketches skip empty strings, so add a prefix to ensure empty IDs are counted.
    return readings.groupBy(
        "factory_id", utc_date("timestamp_ts").alias("work_date")
    ).agg(
        count("*").alias("reading_count"),
        *[
            hll_sketch_agg(concat(lit("#"), column), _HLL_BITS).alias(
                f"{entity}_sketch"
            )
            for entity, column in COUNTED_IDS.items()
        ],
    )


def distinct_activity(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct IDs per factory and day, per factory and overall."""
    return sketches.rollup("factory_id", "work_date").agg(
        F.sum("reading_count").alias("reading_count"),
        *[
            hll_sketch_estimate(hll_union_agg(f"{entity}_sketch")).alias(
                f"{entity}_count"
            )
            for entity in COUNTED_IDS
        ],
    )


def frequent_defects(
    readings: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find (product, defect type) pairs that occur in at least ``min_share`` of defective readings.

    Uses a single-pass frequent-items sketch whose count error is less than ``tolerance / 2`` of
    the total. Filtering at ``min_share - tolerance / 2`` therefore gives no false negatives, and
    no false positives with a true share of ``min_share - tolerance`` or less.
    """
    defective_readings = readings.filter(col("defects_count") > 0).select(
        "product_id", normalize_text("defect_type").alias("defect_type_norm")
    )
    # The sketch's error is at most 3.5 / num_counters of the total.
    num_counters = math.ceil(8 / tolerance)
    max_candidates = math.ceil(1 / (min_share - tolerance))
    partial_sketches = (
        defective_readings.dropna()
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(to_json(struct(*)), {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("readings"),
        )
    )
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_items = expr(f"approx_top_k_estimate({merge_sql}, {max_candidates})")
    # Group by a constant: Spark fails when combining zero sketches, which an empty task would do
    # in a global aggregate.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_items.alias("leaders"), F.sum("readings").alias("total_readings"))
        .select(inline("leaders"), "total_readings")
        .filter(col("count") >= (min_share - tolerance / 2) * col("total_readings"))
        .withColumn("item", from_json("item", defective_readings.schema))
        .select("item.*", col("count").alias("estimated_readings"), "total_readings")
    )
