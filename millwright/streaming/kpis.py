"""Streaming aggregation of maintenance events into per-factory KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.plans.kpi import maintenance_kpis
from millwright.sources.partitioned import BucketedTable
from millwright.sources.schemas import BIGINT, DOUBLE, TEXT, schema_of
from millwright.sources.storage import join_path
from millwright.streaming.job import StreamJob

FACTORY_KPIS_SCHEMA = schema_of(
    factory_id=TEXT,
    total_maintenance_cost=DOUBLE,
    total_downtime_minutes=BIGINT,
    total_maintenance_events=BIGINT,
    unplanned_breakdowns=BIGINT,
    avg_downtime_per_event=DOUBLE,
)
_KEY = ("factory_id",)


class KpiStream(StreamJob):
    """Upsert the KPIs of the factories updated in each micro-batch.

    The state is only a few sums per factory, so this job uses Spark's native streaming aggregation.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = BucketedTable(
            spark, join_path(folder, "kpis"), FACTORY_KPIS_SCHEMA, _KEY
        )

    def prepare(self, raw_events_df: DataFrame) -> DataFrame:
        return maintenance_kpis(raw_events_df, by=_KEY)

    def absorb(self, batch: DataFrame) -> None:
        self.table.upsert(batch)
