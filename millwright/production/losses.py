"""Production loss reports: defects, downtime, OEE losses and daily scrap rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    last,
    lit,
    row_number,
    try_divide,
)

from millwright.functions.columns import all_of, null_as_false
from millwright.functions.numbers import null_as_zero, sum_where
from millwright.functions.text import normalize_text
from millwright.functions.times import utc_date
from millwright.operators.joins import lookup
from millwright.operators.scans import Running, with_running_aggregates
from millwright.plans.terms import LINE, is_producing, has_category_value, lost_units

# Converts the mean moving range to the standard three-sigma limit of an individuals (I-MR) chart.
_CONTROL_LIMIT_FACTOR = 2.66


def defect_pareto(readings: DataFrame) -> DataFrame:
    """Rank each product's defect types by descending frequency, with their cumulative share."""
    defect_counts = (
        readings.filter(col("defects_count") > 0)
        .groupBy("product_id", normalize_text("defect_type").alias("defect_type_norm"))
        .agg(F.sum("defects_count").alias("defects"))
    )
    ranked_df = with_running_aggregates(
        defect_counts.withColumn("most_first", -col("defects")),
        ["product_id"],
        ["most_first", "defect_type_norm"],
        position=Running(F.sum, lit(1)),
        so_far=Running(F.sum, "defects"),
        remaining=Running(F.sum, "defects", exclusive=True, reverse=True),
    )
    total = col("so_far") + null_as_zero("remaining")
    return ranked_df.select(
        *defect_counts.columns,
        col("position").cast("int"),
        (col("defects") / total).alias("share"),
        (col("so_far") / total).alias("cumulative_share"),
    )


def top_downtime_reasons(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each factory's ``top_n`` downtime reasons by lost output, with their loss share."""
    reason_column = "downtime_reason_norm"
    reason_losses = (
        readings.filter(has_category_value(reason_column))
        .groupBy("factory_id", reason_column)
        .agg(count("*").alias("reading_count"), F.sum(lost_units()).alias("lost_qty"))
    )
    # Spark also applies the limit before the shuffle, so this scales to any number of reasons.
    rank_window = Window.partitionBy("factory_id").orderBy(
        desc("lost_qty"), reason_column
    )
    top_reasons = reason_losses.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)
    totals = reason_losses.groupBy("factory_id").agg(
        F.sum("lost_qty").alias("factory_loss")
    )
    return lookup(top_reasons, totals, ["factory_id"]).select(
        "factory_id",
        reason_column,
        "position",
        "reading_count",
        "lost_qty",
        try_divide("lost_qty", "factory_loss").alias("loss_share"),
    )


def oee_losses(readings: DataFrame) -> DataFrame:
    """Split each line's planned quantity into losses per OEE factor and effective output.

    Each factor applies to the quantity remaining after the previous ones, so the four parts sum to
    the planned quantity. Only readings with all three factors between 0 and 1 are included.
    """
    factors = ("availability", "performance", "quality")
    remaining, losses = col("planned_qty"), []
    for factor in factors:
        losses.append(F.sum(remaining * (1 - col(factor))).alias(f"{factor}_loss_qty"))
        remaining = remaining * col(factor)
    return (
        readings.filter(all_of(col(factor).between(0, 1) for factor in factors))
        .groupBy(*LINE)
        .agg(
            count("*").alias("reading_count"),
            F.sum("planned_qty").alias("planned_qty"),
            *losses,
            F.sum(remaining).alias("effective_qty"),
        )
    )


def scrap_control_chart(readings: DataFrame) -> DataFrame:
    """Compare each line's daily scrap rate while producing with its upper control limit.

    The limit uses the moving range between successive days, so a sustained shift does not inflate
    it as it would a standard deviation. It is null for a line with a single day. Readings with more
    scrap than output are excluded from the rate and counted as ``impossible_readings``; a day with
    only such readings has a null rate.
    """
    has_valid_scrap = col("scrap_qty") <= col("produced_qty")
    scrap = sum_where(has_valid_scrap, "scrap_qty")
    produced = sum_where(has_valid_scrap, "produced_qty")
    daily_rates = (
        readings.filter(is_producing())
        .groupBy(*LINE, utc_date("timestamp_ts").alias("work_date"))
        .agg(
            try_divide(scrap, produced).alias("scrap_rate"),
            count_if(~has_valid_scrap).alias("impossible_readings"),
        )
    )
    # Each window partition has one row per day, regardless of how often a line reports.
    rate = col("scrap_rate")
    line_window = Window.partitionBy(*LINE)
    preceding_window = line_window.orderBy("work_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    moving_range = F.abs(rate - last(rate, ignorenulls=True).over(preceding_window))
    centre_line = avg(rate).over(line_window)
    margin = _CONTROL_LIMIT_FACTOR * avg("change").over(line_window)
    return daily_rates.withColumn("change", moving_range).select(
        *daily_rates.columns,
        centre_line.alias("centre_rate"),
        (centre_line + margin).alias("upper_limit"),
        null_as_false((margin > 0) & (rate > centre_line + margin)).alias("is_alarm"),
    )
