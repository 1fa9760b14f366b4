"""Large jobs minimize shuffle and output size without changing their results."""

from __future__ import annotations

import gzip

import pytest
from millwright.jobs import queries as jobs
from millwright.jobs.publish import CSV_FOLDER, run_fact_job
from millwright.models.scrap_causes import FACT_COLUMNS
from millwright.operators.dedup import PRECEDENCE, with_precedence
from millwright.plans.fact import FACT_SCHEMA
from millwright.plans.plant import Plant
from millwright.sources.csv_files import read_exported_csv, write_csv
from tests.comparing import assert_same_rows
from tests.samples import make_df


@pytest.fixture
def large_sources(monkeypatch, configure):
    """Simulate large sources by disabling auto broadcast joins and mocking the size estimate."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        "millwright.operators.grouping._source_bytes", lambda df: 48 * 2**20
    )


@pytest.mark.parametrize(("compression", "suffix"), [(None, ".gz"), ("none", ".csv")])
def test_large_job_compresses_csv_export_unless_disabled(
    spark, small_plant, tmp_path, compression, suffix
):
    paths = [str(tmp_path / feed) for feed in ("readings", "events", "roster")]
    for df, path in zip(Plant(spark, small_plant).first_delivery(), paths):
        write_csv(df, path, compression="gzip")
    fact_df = run_fact_job(
        spark, *paths, str(tmp_path), 0, compression, multi_line=True
    ).fact
    assert {file.suffix for file in (tmp_path / CSV_FOLDER).glob("part-*")} == {suffix}
    assert not fact_df.isEmpty()
    assert_same_rows(
        read_exported_csv(spark, str(tmp_path / CSV_FOLDER), FACT_SCHEMA), fact_df
    )


def test_assigns_precedence_only_to_duplicate_keys(spark):
    df = make_df(
        spark, "id string, level int", [("a", 1), (None, None), (None, 2), ("b", 3)]
    )
    ranked_df = with_precedence(df, ["id"], ["level"]).dropna(subset=[PRECEDENCE])
    assert [row.level for row in ranked_df.orderBy(PRECEDENCE).collect()] == [2, None]


def test_large_source_is_not_coalesced_into_too_few_partitions(
    spark, awkward_plant, large_sources
):
    assert (
        Plant(spark, awkward_plant).readings("operator_id").rdd.getNumPartitions() == 8
    )
