"""Tests for point-in-interval joins against a brute-force reference implementation."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from millwright.functions.times import MINUTE, SECOND, MICROSECOND
from millwright.operators import time_grid
from millwright.operators.interval_join import (
    flag_covered,
    interval_join,
    sum_over_intervals,
    join_latest_covering,
)
from millwright.operators.intervals import Intervals
from millwright.operators.time_grid import (
    CLOSES,
    OPENS,
    PLACE,
    SLOT,
    WHEEL_SLOTS,
    TimeGrid,
)
from tests.planning import get_physical_plan
from tests.samples import at, make_df, sort_rows, values

POINT_SCHEMA = "point int, key string, at timestamp"
INTERVAL_SCHEMA = "name int, key string, start_ts timestamp, end_ts timestamp"
CELL = time_grid.CELL_WIDTH * MICROSECOND
TURN = time_grid.WHEEL_PERIOD * MICROSECOND
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def scattered(rng):
    """Generate sparse intervals with bounds on or near cell boundaries, before and after 1970."""

    def random_timestamp():
        origin = EPOCH + rng.choice([100_000, -6]) * CELL
        return (
            origin
            + rng.randrange(24) * CELL / 2
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND
        )

    durations = [timedelta(0), MICROSECOND, CELL / 2, CELL, 5 * CELL, -CELL]
    starts = [random_timestamp() for _ in range(60)]
    return [random_timestamp() for _ in range(300)], [
        (s, s + rng.choice(durations)) for s in starts
    ]


def crowded(rng):
    """Generate hundreds of short and long intervals per cell to force cell splitting."""

    def random_timestamp():
        return at("02:00") + rng.randrange(8 * 3600) * SECOND

    durations = [timedelta(0), SECOND, MINUTE, MINUTE, 5 * MINUTE, 7 * MINUTE, CELL]
    bounds = [
        (start := random_timestamp(), start + rng.choice(durations)) for _ in range(900)
    ]
    boundary_points = [
        rng.choice(rng.choice(bounds)) + rng.choice([-1, 0, 1]) * MICROSECOND
        for _ in range(200)
    ]
    return [random_timestamp() for _ in range(100)] + boundary_points, bounds


def wrapping(rng):
    """Generate dense cells whole wheel periods apart, plus intervals longer than a period."""

    def random_timestamp():
        return at("04:00") + rng.randrange(3) * TURN + rng.randrange(8 * 60) * MINUTE

    bounds = [
        (start := random_timestamp(), start + rng.randrange(20) * MINUTE)
        for _ in range(600)
    ]
    bounds += [(random_timestamp(), random_timestamp()) for _ in range(8)]
    bounds.append((at("06:00"), at("9999-12-31T00:00")))
    return [random_timestamp() for _ in range(300)] + [at("5000-01-01T00:00")], bounds


def bursting(rng):
    """Generate bounds microseconds apart in two wheel periods to force recursive splitting."""

    def random_timestamp():
        hour = rng.choice([at("08:00"), at("08:00"), at("09:00"), at("08:00") + TURN])
        return hour + rng.randrange(5000) * MICROSECOND

    return [random_timestamp() for _ in range(300)], [
        sorted([random_timestamp(), random_timestamp()]) for _ in range(1500)
    ]


@pytest.fixture(params=[scattered, crowded, wrapping, bursting])
def case(request):
    rng = random.Random(7)
    timestamps, interval_bounds = request.param(rng)
    keys = ["a", "a", "a", "b", None]
    points = [
        (i, rng.choice(keys), timestamp) for i, timestamp in enumerate(timestamps)
    ]
    intervals = [
        (i, rng.choice(keys), *bounds) for i, bounds in enumerate(interval_bounds)
    ]
    return points, intervals


def find_covering_intervals(point, intervals):
    _, key, timestamp = point
    return [
        (name, start)
        for name, interval_key, start, end in intervals
        if key is not None and key == interval_key and start <= timestamp <= end
    ]


def make_intervals(spark, intervals):
    return Intervals(make_df(spark, INTERVAL_SCHEMA, intervals), ["key"])


def brute_force_latest_matches(points, intervals):
    rows = []
    for point in points:
        matches = find_covering_intervals(point, intervals)
        latest_name = max(
            matches, key=lambda match: (match[1], -match[0]), default=[None]
        )[0]
        rows.append((point[0], latest_name, len(matches)))
    return rows


@pytest.mark.usefixtures("as_if_large")
def test_returns_each_match_once_and_keeps_unmatched_points(spark, case):
    points, intervals = case
    joined_df = interval_join(
        make_df(spark, POINT_SCHEMA, points), "at", make_intervals(spark, intervals)
    )
    expected = [
        (point[0], name)
        for point in points
        for name, _ in find_covering_intervals(point, intervals) or [(None, None)]
    ]
    assert joined_df.columns == ["point", "key", "at", "name", "start_ts", "end_ts"]
    assert values(joined_df, "point", "name") == sort_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_selects_latest_start_and_counts_all_covering_intervals(spark, case):
    points, intervals = case
    joined_df = join_latest_covering(
        make_df(spark, POINT_SCHEMA, points),
        "at",
        make_intervals(spark, intervals),
        "name",
    )
    actual = values(joined_df, "point", "name", "covering_count")
    assert actual == brute_force_latest_matches(points, intervals)


@pytest.mark.usefixtures("as_if_large")
def test_sums_covered_points_per_interval(spark, case):
    points, intervals = case
    intervals = [interval for interval in intervals if interval[2] <= interval[3]]
    expected = {name: 0 for name, *_ in intervals}
    for point in points:
        for name, _ in find_covering_intervals(point, intervals):
            expected[name] += point[0]
    totals_df = sum_over_intervals(
        make_intervals(spark, intervals),
        make_df(spark, POINT_SCHEMA, points),
        "at",
        total=col("point"),
    )
    assert values(totals_df, "name", "total") == sorted(expected.items())


def test_outlier_does_not_affect_precision_of_other_interval_totals(spark):
    rows = [("a", at("08:10"), 1e300), ("a", at("08:40"), 0.25)]
    points_df = make_df(spark, "key string, at timestamp, value double", rows)
    intervals = [(1, "a", at("08:00"), at("09:00")), (2, "a", at("08:30"), at("09:00"))]
    totals_df = sum_over_intervals(
        make_intervals(spark, intervals), points_df, "at", total=col("value")
    )
    assert values(totals_df, "name", "total") == [(1, 1e300), (2, 0.25)]


@pytest.mark.parametrize("case", [crowded], indirect=True)
@pytest.mark.parametrize(("threshold", "broadcasts"), [("10mb", True), (-1, False)])
def test_broadcasts_dense_slots_only_within_broadcast_threshold(
    spark, configure, case, threshold, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    points, intervals = case
    joined_df = join_latest_covering(
        make_df(spark, POINT_SCHEMA, points),
        "at",
        make_intervals(spark, intervals),
        "name",
    )
    actual = values(joined_df, "point", "name", "covering_count")
    assert actual == brute_force_latest_matches(points, intervals)
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == broadcasts


def test_semi_and_anti_joins_separate_matched_and_unmatched_points(spark):
    points_df = make_df(
        spark, POINT_SCHEMA, [(1, "a", at("08:30")), (2, "a", at("10:00"))]
    )
    intervals = make_intervals(
        spark, [(name, "a", at("08:00"), at("09:00")) for name in (1, 2)]
    )
    assert values(interval_join(points_df, "at", intervals, "left_semi")) == [
        (1, "a", at("08:30"))
    ]
    assert values(interval_join(points_df, "at", intervals, "left_anti")) == [
        (2, "a", at("10:00"))
    ]
    flagged_df = flag_covered(points_df, "at", intervals, "covered")
    assert values(flagged_df) == [
        (1, "a", at("08:30"), True),
        (2, "a", at("10:00"), False),
    ]


def test_null_timestamps_never_match(spark):
    points_df = make_df(spark, POINT_SCHEMA, [(1, "a", None), (2, "a", at("08:30"))])
    intervals = make_intervals(
        spark, [(1, "a", None, at("09:00")), (2, "a", at("08:00"), None)]
    )
    assert values(interval_join(points_df, "at", intervals), "point", "name") == [
        (1, None),
        (2, None),
    ]


def make_spaced_intervals(spark, count, duration, spacing=None):
    start = timestamp_micros(col("id") * (spacing or time_grid.CELL_WIDTH // count))
    intervals_df = spark.range(count).select(
        lit("a").alias("key"),
        start.alias("start_ts"),
        (start + duration).alias("end_ts"),
    )
    return Intervals(intervals_df, ["key"])


def max_bucket_size(grid, segments_df):
    return (
        grid.spread(segments_df).groupBy(PLACE).count().agg(F.max("count")).first()[0]
    )


@pytest.mark.parametrize(
    ("length", "spacing"), [(SECOND, None), (MICROSECOND, 1)], ids=["even", "burst"]
)
def test_bucket_size_is_bounded_for_dense_short_intervals(spark, length, spacing):
    grid = TimeGrid(make_spaced_intervals(spark, 20_000, length, spacing))
    assert max_bucket_size(grid, grid.pieces()) <= time_grid.SPLIT_THRESHOLD


@pytest.mark.parametrize(
    "spacing", [None, 1000, 1], ids=["even", "milliseconds", "microseconds"]
)
def test_block_count_and_bucket_size_are_bounded_for_heavily_overlapping_intervals(
    spark, spacing
):
    count = 20_000
    grid = TimeGrid(
        make_spaced_intervals(spark, count, 60 * MINUTE, spacing), merges_pieces=True
    )
    blocks_df = grid.blocks().select("key", SLOT, OPENS, CLOSES)
    # Evenly distributed intervals need one split level. In a burst, each end of an interval
    # produces up to one block per block width.
    max_blocks_per_interval = (
        count.bit_length() if spacing is None else 2 * time_grid.CELL_WIDTH.bit_length()
    )
    assert blocks_df.count() <= count * max_blocks_per_interval
    assert max_bucket_size(grid, blocks_df.distinct()) <= time_grid.SPLIT_THRESHOLD


def test_scales_to_100k_intervals_one_millisecond_apart(spark):
    intervals = make_spaced_intervals(spark, 100_000, 60 * MINUTE, spacing=1000)
    points_df = spark.range(100_000).selectExpr(
        "id", "'a' AS key", "timestamp_millis(id) AS at"
    )
    joined_df = join_latest_covering(points_df, "at", intervals, tie_break="end_ts")
    assert (
        joined_df.filter("start_ts = at AND covering_count = id + 1").count() == 100_000
    )


def test_open_ended_interval_is_replicated_once_per_slot(spark):
    open_ended_interval = make_intervals(
        spark, [(1, "a", at("08:00"), at("9999-12-31T00:00"))]
    )
    assert TimeGrid(open_ended_interval).pieces().count() == WHEEL_SLOTS
