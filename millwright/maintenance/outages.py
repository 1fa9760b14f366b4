"""Maintenance downtime metrics that avoid double-counting overlapping windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from millwright.functions.numbers import null_as_zero, sum_where
from millwright.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    period_index,
    to_micros,
    micros_between,
    time_between,
)
from millwright.operators.interval_join import interval_join
from millwright.operators.interval_merge import (
    count_concurrent_intervals,
    merge_intervals,
)
from millwright.operators.intervals import Intervals
from millwright.plans.terms import LINE, is_breakdown
from millwright.session import get_shuffle_partitions

_WINDOW_COLUMNS = ("event_id", "start_ts", "end_ts")
# Long outages are repartitioned in chunks of this many days before being exploded into daily rows.
_CHUNK_DAYS = 366


def merge_outages(events: DataFrame) -> DataFrame:
    """Merge each line's maintenance windows into one row per continuous outage."""
    windows = events.select(
        *LINE,
        *_WINDOW_COLUMNS,
        "downtime_min",
        "cost_eur",
        is_breakdown().alias("is_breakdown"),
    )
    aggregations = {
        "event_count": count("*"),
        "breakdown_count": count_if("is_breakdown"),
        "reported_downtime_min": F.sum("downtime_min"),
        "cost_eur": F.sum("cost_eur"),
    }
    outages = merge_intervals(
        Intervals(windows, LINE),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return outages.select(
        *LINE,
        col("span_start").alias("outage_start"),
        col("span_end").alias("outage_end"),
        time_between("span_start", "span_end").alias("outage_s"),
        *aggregations,
    )


def compute_daily_availability(events: DataFrame) -> DataFrame:
    """Compute availability, total downtime and breakdown downtime per line and UTC day.

    Downtime is in seconds. Days without maintenance are omitted.
    """
    scopes = when(is_breakdown(), lit(["any", "breakdown"])).otherwise(lit(["any"]))
    windows = events.select(*LINE, *_WINDOW_COLUMNS, explode(scopes).alias("scope"))
    last_day = period_index("span_end", DAY)
    chunk_starts = sequence(period_index("span_start", DAY), last_day, lit(_CHUNK_DAYS))
    days = sequence("stretch", least(col("stretch") + _CHUNK_DAYS - 1, last_day))
    day_start = col("day") * to_micros(DAY)
    overlap_micros = least(
        unix_micros("span_end"), day_start + to_micros(DAY)
    ) - greatest(unix_micros("span_start"), day_start)

    def sum_seconds(scope: str) -> Column:
        return sum_where(col("scope") == scope, overlap_micros) / to_micros(SECOND)

    seconds_per_day = DAY.total_seconds()
    return (
        merge_intervals(Intervals(windows, [*LINE, "scope"]))
        .withColumn("stretch", explode(chunk_starts))
        .repartition(
            get_shuffle_partitions(events.sparkSession), *LINE, "span_start", "stretch"
        )
        .withColumn("day", explode(days))
        .filter(overlap_micros > 0)
        .groupBy(*LINE, date_from_unix_date(col("day").cast("int")).alias("work_date"))
        .agg(
            sum_seconds("any").alias("maintenance_s"),
            sum_seconds("breakdown").alias("breakdown_s"),
        )
        .withColumn(
            "availability", (seconds_per_day - col("maintenance_s")) / seconds_per_day
        )
    )


def compute_line_reliability(events: DataFrame) -> DataFrame:
    """Compute each line's failure count, mean time to repair and mean time between failures.

    MTTR and MTBF are in minutes. Overlapping or adjacent breakdowns count as a single failure.
    """
    breakdowns = events.filter(is_breakdown()).select(*LINE, *_WINDOW_COLUMNS)
    failure_stats = (
        merge_intervals(Intervals(breakdowns, LINE))
        .groupBy(*LINE)
        .agg(
            count("*").alias("failure_count"),
            avg(time_between("span_start", "span_end", MINUTE)).alias("mttr_min"),
            avg(time_between("previous_end", "span_start", MINUTE)).alias("mtbf_min"),
        )
    )
    return (
        events.select(*LINE)
        .distinct()
        .join(failure_stats, list(LINE), "left")
        .withColumn("failure_count", null_as_zero("failure_count"))
    )


def compute_outage_peaks(events: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent line outages for each factory with downtime.

    Also reports the total time with at least one line down and with multiple lines down.
    """
    outages = merge_intervals(Intervals(events.select(*LINE, *_WINDOW_COLUMNS), LINE))
    concurrency = count_concurrent_intervals(
        Intervals(outages, ["factory_id"], "span_start", "span_end")
    )
    lines_down = col("open_count")
    duration = micros_between("step_start", "step_end")
    return (
        concurrency.filter(lines_down > 0)
        .groupBy("factory_id")
        .agg(
            F.max(lines_down).alias("peak_lines_down"),
            (F.sum(duration) / to_micros(SECOND)).alias("any_down_s"),
            (sum_where(lines_down > 1, duration) / to_micros(SECOND)).alias(
                "several_down_s"
            ),
        )
    )


def find_overlapping_windows(events: DataFrame) -> DataFrame:
    """Return pairs of overlapping windows on the same line, with the earlier window first.

    Two windows overlap if and only if the later one starts within the earlier one, endpoints
    included. An interval join of start times to windows therefore finds every pair without
    comparing disjoint windows.
    """

    def select_with_prefix(prefix: str) -> DataFrame:
        prefixed_cols = [
            col(column).alias(f"{prefix}_{column}") for column in _WINDOW_COLUMNS
        ]
        return events.select(*LINE, *prefixed_cols)

    first_windows = Intervals(
        select_with_prefix("first"), LINE, "first_start_ts", "first_end_ts"
    )
    same_start = col("first_start_ts") == col("second_start_ts")
    overlap_end = least("first_end_ts", "second_end_ts")
    return (
        interval_join(
            select_with_prefix("second"), "second_start_ts", first_windows, "inner"
        )
        .filter(~same_start | (col("first_event_id") < col("second_event_id")))
        .select(
            "first_event_id",
            "second_event_id",
            *LINE,
            time_between("second_start_ts", overlap_end).alias("overlap_s"),
            (same_start | (col("second_end_ts") <= col("first_end_ts"))).alias(
                "is_nested"
            ),
        )
    )


def compute_technician_workload(events: DataFrame) -> DataFrame:
    """Compute each technician's booked time, actual busy time and peak concurrent jobs."""
    jobs = events.filter(col("technician_id").isNotNull())
    booked_stats = jobs.groupBy("technician_id").agg(
        count("*").alias("event_count"),
        count_distinct(*LINE).alias("line_count"),
        F.sum(time_between("start_ts", "end_ts")).alias("booked_s"),
    )
    busy_micros = sum_where(
        col("open_count") > 0, micros_between("step_start", "step_end")
    )
    busy_stats = (
        count_concurrent_intervals(Intervals(jobs, ["technician_id"]))
        .groupBy("technician_id")
        .agg(
            (busy_micros / to_micros(SECOND)).alias("busy_s"),
            F.max("open_count").alias("peak_jobs"),
        )
    )
    return booked_stats.join(busy_stats, "technician_id", "left").withColumns(
        {
            # Cap at booked_s, which rounding errors could leave below the exact busy time.
            "busy_s": least(null_as_zero("busy_s"), "booked_s"),
            "peak_jobs": null_as_zero("peak_jobs"),
        }
    )
