"""Post-maintenance analysis: due date compliance, repeat breakdowns and survival curves."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    product,
    struct,
    when,
)

from millwright.functions.numbers import clamp_non_negative
from millwright.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_div,
    add_duration,
    to_micros,
    micros_between,
    utc_date,
)
from millwright.operators.asof import asof_join, least_after
from millwright.operators.interval_join import flag_covered
from millwright.operators.intervals import Intervals
from millwright.plans.terms import LINE, is_breakdown


def compute_due_date_compliance(events: DataFrame) -> DataFrame:
    """Report whether the next planned maintenance was on time for each event with a due date.

    If there is no follow-up, lateness is measured as of the latest start date in the data rather
    than the current date, which keeps the report reproducible.
    """
    due_events = events.filter(col("next_due_date_dt").isNotNull()).select(
        "event_id", *LINE, col("next_due_date_dt").alias("due_date"), "end_ts"
    )
    next_planned = least_after(
        events.filter(~is_breakdown()), "start_ts", struct("start_ts", "event_id")
    )
    as_of_date = events.select(utc_date(F.max("start_ts"))).scalar()
    done_date = utc_date("follow_up.start_ts")
    is_done = col("done_date").isNotNull()
    is_late = col("days_late") > 0
    status = (
        when(is_done & is_late, "late")
        .when(is_done, "on_time")
        .when(is_late, "overdue")
        .otherwise("open")
    )
    return (
        asof_join(due_events, LINE, "end_ts", follow_up=next_planned)
        .select(
            "event_id",
            *LINE,
            "due_date",
            col("follow_up.event_id").alias("next_event_id"),
            done_date.alias("done_date"),
            clamp_non_negative(
                datediff(coalesce(done_date, as_of_date), "due_date")
            ).alias("days_late"),
        )
        .withColumn("status", status)
    )


def flag_upcoming_breakdown(
    df: DataFrame,
    timestamp_col: str,
    events: DataFrame,
    horizon: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag rows whose line has a breakdown starting in ``(timestamp, timestamp + horizon]``."""
    pre_breakdown_windows = events.filter(is_breakdown()).withColumns(
        {
            "start_ts": add_duration("start_ts", -horizon),
            "end_ts": add_duration("start_ts", -MICROSECOND),
        }
    )
    return flag_covered(
        df, timestamp_col, Intervals(pre_breakdown_windows, LINE), output_col
    )


def compute_repeat_breakdown_rates(
    events: DataFrame, horizon: timedelta = DAY
) -> DataFrame:
    """Compute the breakdown rate within ``horizon`` after maintenance ends, by type and outcome."""
    group_keys = ["maintenance_type_norm", "outcome_norm"]
    event_ends = events.select(*LINE, "end_ts", *group_keys)
    return (
        flag_upcoming_breakdown(event_ends, "end_ts", events, horizon, "is_followed")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("event_count"),
            count_if("is_followed").alias("followed_count"),
        )
        .withColumn("followed_share", col("followed_count") / col("event_count"))
    )


def estimate_breakdown_survival(events: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of hours to breakdown after maintenance, by outcome.

    Each observation period (spell) runs from the end of an event to the start of the next one on
    the same line. It counts as a failure if that event is a breakdown, and is right-censored by
    planned maintenance or the end of the data.
    """
    # When start times tie, breakdowns sort before planned maintenance.
    event_struct = struct("start_ts", (~is_breakdown()).alias("is_planned"))
    spells = asof_join(
        events.select("event_id", *LINE, "end_ts", "outcome_norm"),
        LINE,
        "end_ts",
        interruption=least_after(events, "start_ts", event_struct),
    )
    spell_end = coalesce(
        "interruption.start_ts", events.select(F.max("end_ts")).scalar()
    )
    duration_hours = floor_div(micros_between("end_ts", spell_end), to_micros(HOUR))
    duration_counts = spells.groupBy(
        "outcome_norm", duration_hours.alias("spell_hours")
    ).agg(
        count("*").alias("spells"),
        count_if(~col("interruption.is_planned")).alias("failures"),
    )
    # Each window partition has one row per whole-hour duration, regardless of the spell count.
    outcome_window = Window.partitionBy("outcome_norm")
    conditional_survival = 1 - col("failures") / col("at_risk")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(outcome_window.orderBy(desc("spell_hours")))
        )
        .filter(col("failures") > 0)
        .select(
            "outcome_norm",
            "spell_hours",
            "at_risk",
            "failures",
            product(conditional_survival)
            .over(outcome_window.orderBy("spell_hours"))
            .alias("survival"),
        )
    )
