"""Test that table writes modify only affected partitions and recover from failure at any step."""

from __future__ import annotations

import shutil

import pytest

from millwright.functions.times import DAY, add_duration
from millwright.sources.partitioned import (
    BucketedTable,
    PartitionManifest,
    PartitionedTable,
    by_day,
)
from millwright.sources.schemas import INT, TEXT, TIMESTAMP, schema_of
from tests.samples import at, list_data_files, make_df, sort_rows, values
from tests.stopping import stopped_at

SCHEMA = schema_of(taken=TIMESTAMP, meter=TEXT, level=INT)
FIRST, SECOND, THIRD = (at(f"2025-04-0{day}T08:00") for day in (1, 2, 3))
EXISTING_ROWS = [(FIRST, "a", 1), (SECOND, None, 2), (SECOND, "a", 3)]
INCOMING_ROWS = [(SECOND, None, 20), (THIRD, "a", 40)]
MERGED_ROWS = [(FIRST, "a", 1), (SECOND, None, 20), (SECOND, "a", 3), (THIRD, "a", 40)]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, ["taken", "meter"], by_day("taken")
    )
    table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS))
    return table


@pytest.fixture
def delivered(spark):
    return make_df(spark, SCHEMA, INCOMING_ROWS)


def test_upsert_is_idempotent_and_preserves_unaffected_partitions(
    spark, table, delivered
):
    first_day_files = list_data_files(table.path, "day=2025-04-01/*.parquet")
    table.upsert(delivered)
    table.upsert(delivered)
    assert values(spark.read.parquet(table.path), *SCHEMA.names) == MERGED_ROWS
    assert first_day_files and first_day_files < list_data_files(table.path)


@pytest.mark.parametrize(("call", "meanwhile"), [(1, EXISTING_ROWS), (2, MERGED_ROWS)])
def test_interrupted_upsert_is_atomic_and_retryable(table, delivered, call, meanwhile):
    with stopped_at(PartitionManifest, "save", call):
        table.upsert(delivered)
    assert values(table.read()) == meanwhile
    table.upsert(delivered)
    assert values(table.read()) == MERGED_ROWS


def test_interrupted_partition_overwrite_loses_no_rows(
    spark, tmp_path, table, delivered
):
    with stopped_at(PartitionManifest, "save", 2):
        table.upsert(delivered)
    shutil.rmtree(tmp_path / "day=2025-04-02")
    assert values(table.read()) == MERGED_ROWS
    table.upsert(delivered.limit(0))
    assert values(spark.read.parquet(table.path), *SCHEMA.names) == MERGED_ROWS


def test_rewrite_can_empty_a_partition(table):
    table.rewrite({"2025-04-01", "2025-04-02"}, lambda df: df.filter("level = 3"))
    assert values(table.read()) == [(SECOND, "a", 3)]


def test_compaction_merges_appended_files(spark, table):
    for meter in ("a", "b", "b"):
        table.append_new(make_df(spark, SCHEMA, [(FIRST, meter, 9)]), {"2025-04-01"})
    table.compact({"2025-04-01"})
    assert len(list_data_files(table.path, "day=2025-04-01/*.parquet")) == 1
    assert values(table.read({"2025-04-01"})) == [(FIRST, "a", 1), (FIRST, "b", 9)]


def test_days_touched_includes_interval_endpoints_and_excludes_gaps(table, delivered):
    table.upsert(delivered)
    boundary_df = table.read({"2025-04-01", "2025-04-03"})
    assert table.days_touched(boundary_df, "taken", "taken") == {
        "2025-04-01",
        "2025-04-03",
    }
    assert (
        table.days_touched(boundary_df, "taken", add_duration("taken", DAY))
        == table.partitions()
    )
    assert table.days_touched(delivered.limit(0), "taken", "taken") == set()


def test_merge_appends_new_keys_and_replay_is_noop(spark, table):
    first_day_files = list_data_files(table.path, "day=2025-04-01/*.parquet")
    source_df = make_df(
        spark, SCHEMA, [*INCOMING_ROWS, (FIRST, "a", 1), (FIRST, "b", 5)]
    )
    with stopped_at(table, "append"):
        table.merge(source_df)
    table.merge(source_df)
    assert values(table.read()) == sort_rows([*MERGED_ROWS, (FIRST, "b", 5)])
    files = list_data_files(table.path)
    assert first_day_files < files
    table.merge(source_df)
    assert list_data_files(table.path) == files


def test_bucket_count_is_persisted_and_scales_with_table_size(spark, tmp_path):
    def open_table():
        return BucketedTable(
            spark, str(tmp_path), SCHEMA, ["meter"], rows_per_bucket=10
        )

    def make_meter_rows(count, level=0):
        return [(FIRST, f"{i:02}", level) for i in range(count)]

    open_table().overwrite(make_df(spark, SCHEMA, make_meter_rows(20)))
    assert open_table().partitions() == {"0-of-2", "1-of-2"}
    with stopped_at(PartitionManifest, "save", 2):
        open_table().merge(make_df(spark, SCHEMA, make_meter_rows(60)))
    open_table().merge(make_df(spark, SCHEMA, make_meter_rows(60)))
    assert open_table().buckets == 6

    files = list_data_files(tmp_path)
    open_table().merge(make_df(spark, SCHEMA, make_meter_rows(1, level=7)))
    assert len({file.split("/")[0] for file in files ^ list_data_files(tmp_path)}) == 1
    assert values(open_table().read()) == [
        *make_meter_rows(1, level=7),
        *make_meter_rows(60)[1:],
    ]
