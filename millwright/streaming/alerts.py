"""Alert on production recorded during maintenance by joining the reading and event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millwright.operators.interval_join import interval_join
from millwright.operators.intervals import Intervals
from millwright.plans.cleaning import EVENT_RULES, READING_RULES
from millwright.plans.terms import LINE, READING_KEY, is_producing
from millwright.sources.partitioned import (
    PartitionLayout,
    PartitionedTable,
    by_day,
    by_span,
)
from millwright.sources.schemas import TEXT, TIMESTAMP, schema_of
from millwright.sources.scratch import temporary_copy
from millwright.sources.storage import join_path
from millwright.streaming.job import StreamJob

ALERTS_SCHEMA = schema_of(
    timestamp_ts=TIMESTAMP,
    factory_id=TEXT,
    line_id=TEXT,
    order_id=TEXT,
    product_id=TEXT,
    event_id=TEXT,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
)
_WINDOW_COLUMNS = (*LINE, "event_id", "start_ts", "end_ts")


class WindowAlertStream(StreamJob):
    """Appends one alert per producing reading and matching window, regardless of arrival order.

    Each micro-batch joins its readings to all maintenance windows, and its windows to the
    previously stored readings.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = self._log(
            "alerts", tuple(ALERTS_SCHEMA.names), by_day("timestamp_ts")
        )
        self._readings = self._log("readings", READING_KEY, by_day("timestamp_ts"))
        self._windows = self._log(
            "windows", _WINDOW_COLUMNS, by_span("start_ts", "end_ts")
        )

    def prepare(self, raw_readings: DataFrame, raw_events: DataFrame) -> DataFrame:
        readings = (
            READING_RULES.valid(raw_readings)
            .filter(is_producing())
            .select(*READING_KEY)
        )
        windows = EVENT_RULES.valid(raw_events).select(*_WINDOW_COLUMNS)
        return readings.unionByName(windows, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame) -> None:
        with temporary_copy(batch_df.distinct()) as incoming_df:
            readings = incoming_df.filter(col("event_id").isNull()).select(*READING_KEY)
            windows = incoming_df.filter(col("event_id").isNotNull()).select(
                *_WINDOW_COLUMNS
            )
            with temporary_copy(self._matches(readings, windows).distinct()) as matches:
                self.table.append_new(matches, self.table.partitions_of(matches))
            for state_table, df in (
                (self._readings, readings),
                (self._windows, windows),
            ):
                state_table.append(df)
                state_table.tidy(state_table.partitions_of(df))

    def _matches(self, readings: DataFrame, windows: DataFrame) -> DataFrame:
        window_partitions = self._windows.days_touched(
            readings, "timestamp_ts", "timestamp_ts"
        )
        reading_partitions = self._readings.days_touched(windows, "start_ts", "end_ts")

        def join_windows(points: DataFrame, intervals: DataFrame) -> DataFrame:
            return interval_join(
                points, "timestamp_ts", Intervals(intervals, LINE), "inner"
            )

        new_reading_matches = join_windows(
            readings, self._windows.read(window_partitions).union(windows)
        )
        return new_reading_matches.union(
            join_windows(self._readings.read(reading_partitions), windows)
        )

    def _log(
        self, name: str, columns: tuple[str, ...], layout: PartitionLayout
    ) -> PartitionedTable:
        schema = StructType([ALERTS_SCHEMA[column] for column in columns])
        path = join_path(self.folder, name)
        return PartitionedTable(self.spark, path, schema, columns, layout)
