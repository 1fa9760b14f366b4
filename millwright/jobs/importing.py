"""Ingest CSV exports into the Parquet tables used by reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from millwright.plans.plant import (
    INITIAL_LOAD_TABLES,
    INCREMENTAL_LOAD_TABLES,
    Delivery,
    Plant,
)
from millwright.sources.csv_files import read_lines
from millwright.sources.schemas import FEED_SCHEMAS
from millwright.sources.sinks import save_as_parquet


def import_batch(plant: Plant, batch: Delivery, is_incremental: bool = False) -> None:
    """Write a raw batch to the initial load tables or the incremental load tables.

    An initial load also truncates the incremental load tables.
    """
    if not is_incremental:
        for name, df in zip(INITIAL_LOAD_TABLES, batch):
            save_as_parquet(df, plant.path(name))
    for name, df in zip(INCREMENTAL_LOAD_TABLES, batch):
        save_as_parquet(df if is_incremental else df.limit(0), plant.path(name))


def import_raw_lines(
    plant: Plant, readings_path: str, events_path: str, roster_path: str
) -> None:
    """Store the unparsed lines of all three sources for line-level data quality checks."""
    paths = dict(zip(FEED_SCHEMAS, (readings_path, events_path, roster_path)))
    feed_dfs = [read_lines(plant.spark, path, feed) for feed, path in paths.items()]
    save_as_parquet(reduce(DataFrame.union, feed_dfs), plant.path("csv_lines"))
