"""Test that jobs shuffle full reading rows only by daily series or by output date partition."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from millwright.jobs import queries as jobs
from millwright.jobs.publish import publish_fact
from millwright.models import queries as models
from millwright.operators.joins import lookup
from millwright.plans import queries as plans
from millwright.plans.plant import Plant
from millwright.production import queries as production
from millwright.quality import queries as quality
from tests.planning import get_physical_plan
from tests.samples import (
    list_data_files,
    event,
    make_df,
    operator,
    reading,
    values,
    write_plant_export,
)


def get_shuffle_partitionings(df: DataFrame, column: str = "scrap_qty") -> list[str]:
    """Return the partitioning of each shuffle whose input includes the given column."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    shuffles = re.findall(r"\) Exchange\nInput(.*)\nArguments: (.*)", plan)
    return [keys for columns, keys in shuffles if re.search(rf"\b{column}#", columns)]


def assert_partitioned_by_series(shuffles: list[str]) -> None:
    allowed_pattern = r"hashpartitioning\((xxhash64\(|fact_date#|day#)"
    assert (
        shuffles
        and [keys for keys in shuffles if not re.match(allowed_pattern, keys)] == []
    )


@pytest.fixture
def folder(tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return write_plant_export(
        tmp_path,
        production_readings=[reading(), reading(), reading("09:00", operator_id=None)],
        maintenance_events=[event("service", "07:30", "08:30")],
        operator_roster=[operator()],
        reading_updates=[reading(scrap_qty=4)],
    )


@pytest.fixture
def stored(spark, monkeypatch):
    """Capture every DataFrame written or checkpointed during the test."""
    dfs = []

    def spy_on(cls, method_name):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            dfs.append(self if isinstance(self, DataFrame) else self._df)
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet")
    spy_on(DataFrameWriter, "csv")
    spy_on(type(spark.range(0)), "checkpoint")
    return dfs


def get_all_shuffle_partitionings(
    dfs: list[DataFrame], column: str = "scrap_qty"
) -> list[str]:
    return [keys for df in dfs for keys in get_shuffle_partitionings(df, column)]


def test_wide_readings_are_not_sorted_before_shuffle(spark, folder):
    cleaned = plans.clean_readings(spark, folder)
    _, map_side_plan = get_physical_plan(cleaned).split("Exchange")
    assert "Sort" not in map_side_plan
    assert_partitioned_by_series(get_shuffle_partitionings(cleaned))
    assert cleaned.count() == 2


def test_cleaning_partition_count_scales_with_source_size(
    spark, folder, tmp_path, monkeypatch
):
    size = (tmp_path / "production_readings.parquet").stat().st_size
    monkeypatch.setattr(
        "millwright.operators.grouping.SOURCE_BYTES_PER_TASK", size // 20
    )
    assert plans.clean_readings(spark, folder).rdd.getNumPartitions() == 20


def test_activity_sketches_clean_readings_by_series(spark, folder, stored):
    production.approx_distinct_activity(spark, folder)
    assert_partitioned_by_series(get_all_shuffle_partitionings(stored))


def test_fact_table_shuffles_readings_once(spark, folder):
    fact = plans.build_fact_table(spark, folder)
    assert_partitioned_by_series(get_shuffle_partitionings(fact))
    assert len(fact.collect()) == 2
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(xxhash64", get_physical_plan(fact)
            )
        )
        == 1
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_grouped_lookup_matches_ungrouped_lookup(spark, how):
    df = make_df(
        spark, "id long, key string", enumerate(["a", "a", "b", None, "", "c", "a"])
    )
    lookup_df = make_df(
        spark, "key string, value int", [("a", 1), ("a", 2), (None, 3), ("b", 4)]
    )
    joined = lookup(df, lookup_df, ["key"], how, within=col("id") % 2)
    assert values(joined) == values(lookup(df, lookup_df, ["key"], how))


def test_point_in_time_operator_join_preserves_series_partitioning(spark, folder):
    assert_partitioned_by_series(
        get_shuffle_partitionings(plans.fact_operator_at_time(spark, folder))
    )


def test_cube_preserves_series_partitioning(spark, folder, stored):
    production.production_cube(spark, folder)
    assert_partitioned_by_series(get_all_shuffle_partitionings(stored, "timestamp"))


def test_scorecard_preserves_series_partitioning(spark, folder, stored):
    stored.append(production.operator_scorecard(spark, folder))
    assert_partitioned_by_series(get_all_shuffle_partitionings(stored, "oee"))


def test_fact_operator_and_window_joins_preserve_series_partitioning(spark, folder):
    fact = Plant(spark, folder).fact("operator_name", "in_maintenance_window")
    assert_partitioned_by_series(get_shuffle_partitionings(fact, "order_id"))


def test_csv_export_preserves_series_partitioning(spark, folder, stored):
    jobs.fact_csv_export(spark, folder)
    assert_partitioned_by_series(get_all_shuffle_partitionings(stored))


def test_publishing_preserves_series_partitioning(spark, folder, stored):
    publish_fact(Plant(spark, folder).first_delivery(), f"{folder}/out")
    assert_partitioned_by_series(get_all_shuffle_partitionings(stored))


def test_factor_combinations_with_operator_are_not_shuffled(spark, tmp_path, stored):
    models.trial_scrap_causes(
        spark, write_plant_export(tmp_path, trial_readings=[reading()])
    )
    combinations = next(df for df in stored if "cause" in df.columns)
    (keys,) = get_shuffle_partitionings(combinations, "operator_id")
    assert re.match(r"hashpartitioning\(operator_id#\d+, \d+\)", keys)


def test_sensor_level_and_maintenance_joins_preserve_series_partitioning(
    spark, folder, stored
):
    models.scrap_root_causes(spark, folder)
    assert_partitioned_by_series(get_all_shuffle_partitionings(stored, "timestamp"))


@pytest.fixture
def busy_day(tmp_path, as_if_large, monkeypatch):
    """A skewed export where one day exceeds ROWS_PER_BUNDLE and the next has few readings."""
    monkeypatch.setattr("millwright.operators.grouping.ROWS_PER_BUNDLE", 10)
    large_day_rows = [reading(order_id=f"order-{i}") for i in range(60)]
    small_day_rows = [
        reading("2025-04-02 08:00", order_id=order)
        for order in (None, "", "a", "b", "c")
    ]
    return write_plant_export(
        tmp_path,
        production_readings=[*large_day_rows, *small_day_rows, *large_day_rows],
        maintenance_events=[event("service", "07:30", "08:30")],
        operator_roster=[operator()],
        reading_updates=[reading(scrap_qty=4)],
    )


@pytest.fixture
def moves(monkeypatch):
    """Capture the shuffle count of the output rows for each Parquet write that shuffles readings."""
    shuffle_counts = []
    original = DataFrameWriter.parquet

    def wrapper(self, *args, **kwargs):
        if get_shuffle_partitionings(self._df):
            # The plan lists the operators between the output rows and their source scan first.
            shuffle_counts.append(
                get_physical_plan(self._df).partition("Scan")[0].count("Exchange")
            )
        return original(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", wrapper)
    return shuffle_counts


def assert_only_skewed_partition_is_split(path: str) -> None:
    assert 1 < len(list_data_files(path, "*=2025-04-01/*.parquet")) <= 12
    assert len(list_data_files(path, "*=2025-04-02/*.parquet")) == 1


def test_cube_shuffles_maintenance_reason_but_prunes_cost(spark, folder, stored):
    production.production_cube(spark, folder)
    assert get_all_shuffle_partitionings(
        stored, "reason"
    ) and not get_all_shuffle_partitionings(stored, "cost_eur")


def test_scorecard_shuffles_window_coverage_without_event_details(
    spark, folder, stored
):
    scorecard = production.operator_scorecard(spark, folder)
    assert get_all_shuffle_partitionings(stored, "_opens")
    assert not get_all_shuffle_partitionings(
        stored, "(_winner|_extract_maintenance_event_id)"
    )
    assert values(scorecard, "reading_count") == [(0,)]


def test_row_counts_skip_map_side_aggregation_by_reading_key(spark, folder):
    counts = quality.job_row_counts(spark, folder)
    assert not [
        keys
        for keys in get_shuffle_partitionings(counts, "is_valid")
        if "timestamp_ts" in keys
    ]
    assert ("readings", 3, 0, 1, 2) in values(counts)
