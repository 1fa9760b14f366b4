"""Test sketch estimates against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from millwright import Plant
from millwright.production import queries
from millwright.production.sketches import (
    COUNTED_IDS,
    MEASURES,
    QUANTILES,
    frequent_defects,
)
from tests.samples import values


@pytest.fixture(params=["medium_plant", "awkward_plant", "empty_plant"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_clean_readings(spark, folder, *columns):
    return Plant(spark, folder).readings(*columns).toArrow().to_pylist()


def assert_frequent_items_match(actual, exact_counts):
    total = exact_counts.total()
    estimates = {
        (product, defect_type): estimate for product, defect_type, estimate, _ in actual
    }
    assert len(estimates) == len(actual) and all(row[-1] == total for row in actual)
    assert {
        pair for pair in exact_counts if exact_counts[pair] >= 0.005 * total
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            exact_counts[pair] >= 0.004 * total
            and abs(estimate - exact_counts[pair]) <= 0.001 * total
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in collect_clean_readings(spark, folder, *MEASURES):
        for measure in MEASURES:
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["factory_id"], measure].append(row[measure])
    actual = values(queries.approx_sensor_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(groups)
    for factory, measure, count, *estimates in actual:
        sorted_values = sorted(groups[factory, measure])
        assert count == len(sorted_values)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_distinct_ids_count_once_across_days_and_factories(spark, folder):
    groups = defaultdict(list)
    for row in collect_clean_readings(spark, folder, "operator_id"):
        factory, day = row["factory_id"], row["timestamp_ts"].date()
        for group_key in ((factory, day), (factory, None), (None, None)):
            groups[group_key].append(row)
    actual = values(queries.approx_distinct_activity(spark, folder))
    assert len(actual) == len(groups)
    for factory, day, count, *estimates in actual:
        assert count == len(groups[factory, day])
        for column, estimate in zip(COUNTED_IDS.values(), estimates):
            exact_count = len({row[column] for row in groups[factory, day]} - {None})
            assert abs(estimate - exact_count) <= (
                max(3, 0.05 * exact_count) if exact_count else 0
            )


@pytest.mark.usefixtures("as_if_large")
def test_includes_all_frequent_defects_and_excludes_rare_ones(spark, folder):
    exact_counts = Counter(
        (row["product_id"], row["defect_type"].strip(" ").lower())
        for row in collect_clean_readings(spark, folder, "defects_count", "defect_type")
        if row["defects_count"] > 0
        and None not in (row["product_id"], row["defect_type"])
    )
    assert_frequent_items_match(
        values(queries.approx_frequent_defects(spark, folder)), exact_counts
    )


def test_detects_frequent_defects_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    product = (
        when(bucket < 5, "frequent").when(bucket < 8, "rare").when(bucket < 340, "hot")
    )
    readings = spark.range(200_000, numPartitions=8).select(
        coalesce(product, col("id").cast("string")).alias("product_id"),
        lit("burr").alias("defect_type"),
        lit(1).alias("defects_count"),
    )
    exact_counts = Counter(values(readings, "product_id", "defect_type"))
    assert_frequent_items_match(values(frequent_defects(readings)), exact_counts)
