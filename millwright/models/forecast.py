"""Forecast next week's daily output per line as its level times a weekly seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
)

from millwright.functions.numbers import null_as_zero, sum_where
from millwright.functions.times import utc_date
from millwright.operators.joins import lookup
from millwright.plans.terms import LINE
from millwright.sources.scratch import checkpoint

# Exponential decay of the weights per week of age, with a half-life of 13 weeks (one quarter).
WEEKLY_DECAY = 0.5 ** (1 / 13)
# Weight of the seasonality pooled across all lines, in weeks of a line's own history.
_PRIOR_WEEKS = 12


def forecast_output(readings: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Forecast ``days`` UTC days from all earlier readings, alongside the actual output.

    Every line with any history gets a forecast. After a line's first reading, days without
    readings count as zero output.
    """
    work_date = col("work_date")
    start = lit(start_date)
    daily_output = checkpoint(
        readings.groupBy(*LINE, utc_date("timestamp_ts").alias("work_date")).agg(
            F.sum("produced_qty").alias("qty")
        )
    )
    weekday_forecasts = _with_forecast(
        _aggregate_by_weekday(daily_output.filter(work_date < start), start)
    )
    horizon = weekday_forecasts.filter(col("weekday") < days).withColumn(
        "ahead", explode(sequence("weekday", lit(days - 1), lit(7)))
    )
    daily_forecasts = horizon.withColumn("work_date", date_add(start, "ahead"))
    return lookup(daily_forecasts, daily_output, [*LINE, "work_date"]).select(
        *LINE,
        "work_date",
        "history_days",
        null_as_zero("qty").alias("actual_qty"),
        "forecast_qty",
    )


def _aggregate_by_weekday(history: DataFrame, start: Column) -> DataFrame:
    """Return seven rows per line with each weekday's weighted ``output`` and total weight, ``weeks``.

    The weekday of ``start`` is numbered 0.
    """
    age_days = datediff(start, "work_date")
    weight = F.pow(WEEKLY_DECAY, floor((age_days - 1) / 7))
    outputs = [
        sum_where(pmod(-age_days, 7) == weekday, weight * col("qty"))
        for weekday in range(7)
    ]
    line_totals = history.groupBy(*LINE).agg(
        count("*").alias("history_days"),
        F.max(age_days).alias("age"),
        array(outputs).alias("outputs"),
    )
    occurrences = floor((col("age") + col("weekday")) / 7)
    return (
        line_totals.select("*", posexplode("outputs").alias("weekday", "output"))
        .withColumn(
            "weeks", (1 - F.pow(WEEKLY_DECAY, occurrences)) / (1 - WEEKLY_DECAY)
        )
        .drop("age", "outputs")
    )


def _with_forecast(weekday_totals: DataFrame) -> DataFrame:
    """Add ``forecast_qty``: the line's weekday mean, shrunk towards the pooled seasonality."""
    output = col("output")
    weeks = col("weeks")
    line_window = Window.partitionBy(*LINE)
    line_mean = F.sum(output).over(line_window) / F.sum(weeks).over(line_window)
    seasonality = (
        weekday_totals.withColumn("expected", weeks * line_mean)
        .groupBy("weekday")
        .agg(try_divide(F.sum(output), F.sum("expected")).alias("factor"))
    )
    factor = coalesce("factor", lit(1.0))
    level = coalesce(
        try_divide(
            F.sum(output).over(line_window), F.sum(weeks * factor).over(line_window)
        ),
        line_mean,
    )
    blended = (output + _PRIOR_WEEKS * level * factor) / (weeks + _PRIOR_WEEKS)
    # Safe to broadcast: the seasonality table has at most seven rows.
    joined = weekday_totals.join(broadcast(seasonality), "weekday", "left")
    return joined.withColumn("forecast_qty", blended)
