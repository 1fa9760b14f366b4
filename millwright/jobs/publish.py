"""Main job: build the fact table from three CSV sources and publish it as Parquet and CSV."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from millwright.plans.fact import build_fact_table
from millwright.plans.plant import Delivery
from millwright.sources.csv_files import read_csv, read_exported_csv, write_csv
from millwright.sources.schemas import EVENTS_SCHEMA, READINGS_SCHEMA, ROSTER_SCHEMA
from millwright.sources.scratch import temporary_copy
from millwright.sources.storage import join_path

# Output subfolders for the Parquet and CSV copies.
PARQUET_FOLDER = "fact_table_parquet"
CSV_FOLDER = "fact_table_csv"

_LARGE_FILE_ROW_THRESHOLD = 20_000_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The published Parquet fact table, with row counts for it and the cleaned sources."""

    fact: DataFrame
    row_counts: dict[str, int]


def read_source_batch(
    spark: SparkSession,
    readings: str,
    events: str,
    roster: str,
    **csv_options: str | bool,
) -> Delivery:
    """Read the three sources from CSV. Each path may be a file, a folder or a glob pattern."""
    return Delivery(
        read_csv(spark, readings, READINGS_SCHEMA, **csv_options),
        read_csv(spark, events, EVENTS_SCHEMA, **csv_options),
        read_csv(spark, roster, ROSTER_SCHEMA, **csv_options),
    )


def run_fact_job(
    spark: SparkSession,
    readings: str,
    events: str,
    roster: str,
    out_folder: str,
    csv_files: int = 1,
    csv_compression: str | None = None,
    **csv_options: str | bool,
) -> PublishResult:
    """Build the fact table from CSV paths and publish it; see ``publish_fact``.

    ``csv_options`` are passed to ``read_csv`` for all three sources.
    """
    batch = read_source_batch(spark, readings, events, roster, **csv_options)
    return publish_fact(batch, out_folder, csv_files, csv_compression)


def publish_fact(
    batch: Delivery,
    out_folder: str,
    csv_files: int = 1,
    csv_compression: str | None = None,
) -> PublishResult:
    """Clean a source batch and overwrite the Parquet and CSV fact tables in ``out_folder``.

    Each source is read once, and the CSV is exported from the Parquet output to keep the two
    consistent. Row counts are collected as observed metrics during the writes.

    Args:
        csv_files: Maximum number of CSV files. A single file is written by a single task, so
            pass 0 (no limit) for large tables.
        csv_compression: Compression codec for the CSV files; see ``export_csv``.
    """
    readings_df, events_df, operators_df = batch.cleaned()
    parquet_folder = join_path(out_folder, PARQUET_FOLDER)
    observations = {
        name: Observation() for name in ("readings", "events", "operators", "fact")
    }

    def observe_row_count(df: DataFrame, name: str) -> DataFrame:
        return df.observe(observations[name], count("*").alias("rows"))

    with (
        temporary_copy(observe_row_count(events_df, "events")) as events_df,
        temporary_copy(observe_row_count(operators_df, "operators")) as operators_df,
    ):
        fact_df = build_fact_table(
            observe_row_count(readings_df, "readings"), events_df, operators_df
        )
        observe_row_count(fact_df, "fact").write.mode("overwrite").parquet(
            parquet_folder
        )

        published_df = fact_df.sparkSession.read.schema(fact_df.schema).parquet(
            parquet_folder
        )
        # Spark counts a write task's metrics only once, even if the task is retried.
        written_counts = {
            name: observations[name].get["rows"]
            for name in ("events", "operators", "fact")
        }
        fact_count = written_counts["fact"]
        if 0 < csv_files * _LARGE_FILE_ROW_THRESHOLD < fact_count:
            log.warning(
                "Only %d tasks write %d rows as CSV; allow more files",
                csv_files,
                fact_count,
            )
        export_csv(published_df, out_folder, csv_files, csv_compression)

    # Every reading produces a fact row, so an empty fact table implies zero readings.
    readings_count = observations["readings"].get.get("rows") if fact_count else 0
    if readings_count != fact_count:
        # Tasks recomputed after an executor loss are double-counted by the observation.
        readings_count = readings_df.count()
    row_counts = {"readings": readings_count, **written_counts}
    log.info("Published the fact table to %s; rows: %s", out_folder, row_counts)
    return PublishResult(published_df, row_counts)


def export_csv(
    fact_df: DataFrame,
    out_folder: str,
    csv_files: int = 1,
    csv_compression: str | None = None,
) -> str:
    """Overwrite the CSV export of the fact table in ``out_folder`` and return its path.

    Args:
        csv_compression: ``none``, ``gzip`` or another Spark codec. Defaults to ``none`` when the
            file count is limited, and to ``gzip`` when it is unlimited, as for large tables.
    """
    csv_folder = join_path(out_folder, CSV_FOLDER)
    compression = csv_compression or ("none" if csv_files > 0 else "gzip")
    write_csv(fact_df, csv_folder, csv_files, compression=compression)
    return csv_folder


def round_trip_csv(
    fact_df: DataFrame,
    out_folder: str,
    csv_files: int = 1,
    csv_compression: str | None = None,
) -> DataFrame:
    """Export an unmaterialized fact table to CSV and read it back."""
    # Materialize first, or the file limit would also cap the parallelism of the table build.
    with temporary_copy(fact_df) if csv_files else nullcontext(fact_df) as export_df:
        csv_folder = export_csv(export_df, out_folder, csv_files, csv_compression)
    return read_exported_csv(fact_df.sparkSession, csv_folder, fact_df.schema)
