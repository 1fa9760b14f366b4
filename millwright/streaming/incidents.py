"""Sessionize each line's stopped readings into incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millwright.functions.times import add_duration
from millwright.operators.interval_join import interval_join
from millwright.operators.interval_merge import merge_intervals
from millwright.operators.intervals import Intervals
from millwright.operators.joins import anti_join
from millwright.plans.cleaning import READING_RULES
from millwright.plans.terms import LINE
from millwright.sources.partitioned import PartitionedTable, by_day, by_span
from millwright.sources.schemas import BIGINT, TEXT, TIMESTAMP, schema_of
from millwright.sources.scratch import temporary_copy
from millwright.sources.storage import join_path
from millwright.streaming.job import StreamJob

STOPS_SCHEMA = schema_of(factory_id=TEXT, line_id=TEXT, timestamp_ts=TIMESTAMP)
INCIDENTS_SCHEMA = schema_of(
    factory_id=TEXT,
    line_id=TEXT,
    first_stop=TIMESTAMP,
    last_stop=TIMESTAMP,
    stop_count=BIGINT,
)
SESSION_GAP = timedelta(minutes=90)
_KEY = (*LINE, "first_stop", "last_stop")


def sessionize_stops(stops_df: DataFrame) -> DataFrame:
    """Group distinct stop timestamps at most ``SESSION_GAP`` apart into incidents."""
    intervals_df = stops_df.withColumn(
        "reach", add_duration("timestamp_ts", SESSION_GAP)
    )
    incidents_df = merge_intervals(
        Intervals(intervals_df, LINE, "timestamp_ts", "reach"),
        F.max("timestamp_ts").alias("last_stop"),
        count("*").alias("stop_count"),
    )
    return incidents_df.withColumnRenamed("span_start", "first_stop").select(
        INCIDENTS_SCHEMA.names
    )


class IncidentStream(StreamJob):
    """Incrementally update incidents. A late-arriving stop may extend an incident or merge two.

    Only incidents within ``SESSION_GAP`` of a batch's stops are recomputed from the stop history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = PartitionedTable(
            spark,
            join_path(folder, "incidents"),
            INCIDENTS_SCHEMA,
            _KEY,
            by_span("first_stop", "last_stop"),
        )
        self._stops = PartitionedTable(
            spark,
            join_path(folder, "stops"),
            STOPS_SCHEMA,
            STOPS_SCHEMA.names,
            by_day("timestamp_ts"),
        )

    def prepare(self, raw_readings_df: DataFrame) -> DataFrame:
        valid_df = READING_RULES.valid(raw_readings_df)
        return valid_df.filter(col("machine_state_norm") == "stopped").select(
            STOPS_SCHEMA.names
        )

    def absorb(self, batch: DataFrame) -> None:
        with (
            temporary_copy(batch.distinct()) as stops_df,
            temporary_copy(self._incidents_near(stops_df)) as affected_df,
            temporary_copy(
                sessionize_stops(self._stops_of(affected_df).union(stops_df).distinct())
            ) as updated_df,
        ):
            self._stops.append(stops_df)
            self._stops.tidy(self._stops.partitions_of(stops_df))
            self.table.rewrite(
                self.table.partitions_of(affected_df.union(updated_df)),
                lambda existing_df: anti_join(existing_df, affected_df, _KEY).union(
                    updated_df
                ),
            )

    def _incidents_near(self, stops_df: DataFrame) -> DataFrame:
        bounds = [
            add_duration("timestamp_ts", offset)
            for offset in (-SESSION_GAP, SESSION_GAP)
        ]
        padded_df = self.table.read(self.table.days_touched(stops_df, *bounds)).select(
            "*",
            add_duration("first_stop", -SESSION_GAP).alias("start_ts"),
            add_duration("last_stop", SESSION_GAP).alias("end_ts"),
        )
        matched_df = interval_join(
            stops_df, "timestamp_ts", Intervals(padded_df, LINE), "inner"
        )
        return matched_df.select(INCIDENTS_SCHEMA.names).distinct()

    def _stops_of(self, incidents_df: DataFrame) -> DataFrame:
        history_df = self._stops.read(
            self._stops.days_touched(incidents_df, "first_stop", "last_stop")
        )
        intervals = Intervals(incidents_df, LINE, "first_stop", "last_stop")
        return interval_join(history_df, "timestamp_ts", intervals, "left_semi")
