"""Test the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when

from millwright import Plant, build_fact_table, maintenance_kpis
from millwright.functions.times import HOUR
from millwright.maintenance.costs import allocate_cost_by_order
from millwright.operators.interval_join import join_latest_covering
from millwright.operators.intervals import Intervals
from millwright.operators.joins import lookup
from millwright.plans.fact import with_operator
from tests.planning import get_physical_plan
from tests.samples import at, event, make_events_df, operator, make_operators_df


@pytest.fixture
def plant(spark, configure, small_plant):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return Plant(spark, small_plant)


@pytest.fixture
def hot_rows(spark, configure, as_if_large):
    """A DataFrame with half its rows on one key and timestamp, with AQE tuned to detect the skew."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16kb")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(40_000, numPartitions=8).select(
        "id",
        key.alias("key"),
        timestamp_seconds(key + at("08:00").timestamp()).alias("at"),
    )


def test_fact_table_scans_each_source_at_most_once(plant):
    fact = build_fact_table(*plant.first_delivery().cleaned())
    fact.collect()
    scanned_tables = re.findall(r"FileScan.*/(\w+)\.parquet", get_physical_plan(fact))
    assert "production_readings" in scanned_tables and len(scanned_tables) == len(
        set(scanned_tables)
    )


def test_cleaning_deduplicates_map_side_before_single_shuffle(plant):
    plan = get_physical_plan(plant.readings("oee"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_cleaning_prunes_columns_after_last_requested(plant):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", get_physical_plan(plant.readings("oee"))
    )[1]
    assert read_schema.endswith(",oee:double")


def test_kpis_use_predicate_pushdown_and_column_pruning(plant):
    plan = get_physical_plan(maintenance_kpis(plant.table("maintenance_events")))
    assert "GreaterThanOrEqual(downtime_min,0)" in plan
    assert "ReadSchema: struct<reason:string,downtime_min:int,cost_eur:double>" in plan


def test_fact_joins_only_sources_with_requested_columns(plant):
    assert "operator_roster" not in get_physical_plan(
        plant.fact("in_maintenance_window")
    )
    assert "maintenance_events" not in get_physical_plan(plant.fact("operator_team"))


def test_lookup_uses_skew_join_against_aggregated_table(hot_rows):
    joined = lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == hot_rows.count()
    assert "skew=true" in get_physical_plan(joined)


def test_interval_join_handles_skewed_key_and_timestamp(hot_rows):
    starts = hot_rows.groupBy("key").agg(F.min("at").alias("start_ts"))
    windows = Intervals(starts.withColumn("end_ts", col("start_ts") + HOUR), ["key"])
    joined = join_latest_covering(hot_rows, "at", windows, tie_break="end_ts")
    assert [row.covering_count for row in joined.collect()] == [1] * hot_rows.count()
    assert "skew=true" in get_physical_plan(joined)


def test_operator_join_handles_skewed_operator_id(spark, hot_rows):
    facts = hot_rows.selectExpr("id", "concat('op-', key) AS operator_id")
    joined = with_operator(facts, make_operators_df(spark, operator("op-0")))
    assert sum(row.operator_name is not None for row in joined.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined)


def test_cost_allocation_uses_skew_join_for_window_spanning_many_orders(
    spark, hot_rows
):
    # Checkpoint so Spark does not optimize the constant line columns out of the join keys.
    readings = hot_rows.selectExpr(
        "'north' AS factory_id",
        "'press' AS line_id",
        "timestamp_seconds(100 * id) AS timestamp_ts",
        "string(id) AS order_id",
    ).checkpoint()
    allocations = allocate_cost_by_order(
        make_events_df(spark, event("long", "1970-01-01", "1970-03-01")), readings
    )
    assert sum(
        row.allocated_cost_eur for row in allocations.collect()
    ) == pytest.approx(200.0)
    assert re.search(r"skew=true\).*coalesce\(start_ts", get_physical_plan(allocations))
