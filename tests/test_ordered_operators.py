"""Test ordered-group operators against pure Python reference implementations on skewed data."""

from __future__ import annotations

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millwright.functions.times import HOUR, MINUTE
from millwright.operators.asof import asof_join, greatest_before, least_after
from millwright.operators.interval_merge import (
    count_concurrent_intervals,
    merge_intervals,
)
from millwright.operators.intervals import Intervals
from millwright.operators.runs import collapse_runs
from millwright.operators.scans import (
    SLICE,
    Running,
    assign_slices,
    with_running_aggregates,
    with_rank,
)
from millwright.operators.trailing import trailing_moments
from tests.samples import at, make_df, sort_rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = "id int, key string, at timestamp, value double"
KEYS = ("busy", "quiet")


def random_rows(seed, count=400, levels=(1.0, 1.0, 1.0, 2.0, 5.0)):
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choices(KEYS, weights=[9, 1])[0],
            at("00:00") + rng.randrange(200) * 5 * MINUTE,
            rng.choice(levels),
        )
        for row_id in range(count)
    ]


def sorted_rows_for_key(rows, key):
    return sorted(
        (row for row in rows if row[1] == key), key=lambda row: (row[2], row[0])
    )


def test_hot_key_is_distributed_across_slices(spark):
    rows = random_rows(seed=1)
    sizes = values(
        assign_slices(make_df(spark, ROWS, rows), ["key"], ["at"])
        .groupBy(SLICE)
        .count()
    )
    assert max(size for _, size in sizes) < len(rows) / 5


def test_running_aggregates_cross_slice_boundaries_in_both_directions(spark):
    rows = random_rows(seed=2)
    expected = []
    for group in (sorted_rows_for_key(rows, key) for key in KEYS):
        for index, row in enumerate(group):
            following_ids = [other[0] for other in group[index + 1 :]]
            running_sum = sum(other[3] for other in group[: index + 1])
            expected.append((row[0], running_sum, min(following_ids, default=None)))
    result = with_running_aggregates(
        make_df(spark, ROWS, rows),
        ["key"],
        ["at", "id"],
        so_far=Running(F.sum, "value"),
        least_later=Running(F.min, "id", exclusive=True, reverse=True),
    )
    assert values(result, "id", "so_far", "least_later") == sort_rows(expected)


def test_ties_share_rank_and_nulls_are_unranked(spark):
    rows = random_rows(seed=3, levels=[None, *map(float, range(40))])

    def expected_rank(key, value):
        non_null_values = [
            row[3] for row in sorted_rows_for_key(rows, key) if row[3] is not None
        ]
        return (
            None
            if value is None
            else 1 + sum(other < value for other in non_null_values)
        )

    ranked = with_rank(make_df(spark, ROWS, rows), ["key"], "value", "rank")
    assert values(ranked, "id", "rank") == [
        (row_id, expected_rank(key, value)) for row_id, key, _, value in rows
    ]


def test_asof_join_matches_only_strictly_earlier_or_later_rows(spark):
    left_rows = random_rows(seed=4)
    right_rows = random_rows(seed=5, count=30)
    expected = []
    for row_id, key, ts, _ in left_rows:
        times = [row[2] for row in sorted_rows_for_key(right_rows, key)]
        before = max((time for time in times if time < ts), default=None)
        after = min((time for time in times if time > ts), default=None)
        expected.append((row_id, before, after))
    right_df = make_df(spark, ROWS, right_rows)
    joined = asof_join(
        make_df(spark, ROWS, left_rows),
        ["key"],
        "at",
        before=greatest_before(right_df, "at", "at"),
        after=least_after(right_df, "at", "at"),
    )
    assert values(joined, "id", "before", "after") == expected


def test_runs_spanning_slices_are_merged(spark):
    rows = random_rows(seed=6, levels=[None] * 60 + [1.0])
    expected = []
    for key in KEYS:
        runs = [
            list(run)
            for _, run in groupby(
                sorted_rows_for_key(rows, key), key=lambda row: row[3]
            )
        ]
        next_starts = [run[0][2] for run in runs[1:]] + [None]
        for run_number, (run, next_start) in enumerate(zip(runs, next_starts), 1):
            expected.append(
                (
                    key,
                    run_number,
                    run[0][3],
                    run[0][2],
                    run[-1][2],
                    len(run),
                    next_start,
                )
            )
    collapsed = collapse_runs(
        make_df(spark, ROWS, rows), ["key"], ["at", "id"], "value"
    )
    assert values(collapsed) == expected


def test_adjacent_intervals_merge_but_only_overlaps_count_as_concurrent(spark):
    bounds = [
        ("08:00", "12:00"),
        ("09:00", "09:30"),
        ("12:00", "13:00"),
        ("14:00", "14:00"),
    ]
    rows = [("a", at(start), at(end)) for start, end in bounds]
    schema = "key string, start_ts timestamp, end_ts timestamp"
    intervals = Intervals(make_df(spark, schema, rows), ["key"])
    assert values(merge_intervals(intervals, F.count("*"))) == [
        ("a", at("08:00"), at("13:00"), None, 3),
        ("a", at("14:00"), at("14:00"), at("13:00"), 1),
    ]
    expected_counts = {"08:00": 1, "09:00": 2, "09:30": 1, "12:00": 1, "13:00": 0}
    assert values(
        count_concurrent_intervals(intervals), "step_start", "open_count"
    ) == [(at(start), count) for start, count in expected_counts.items()]


@pytest.mark.parametrize(
    "levels", [(1e9, 1e9 + 0.5, 1e9 + 2), (0.1,)], ids=["large", "constant"]
)
def test_trailing_moments_are_numerically_stable(spark, levels):
    rows = random_rows(seed=7, levels=levels)
    moments = trailing_moments(
        make_df(spark, ROWS, rows), ["key"], "at", 2 * HOUR, "value"
    )
    actual = values(moments, "id", "trailing_count", "trailing_mean", "trailing_stddev")
    assert len(actual) == len(rows)
    for (_, key, ts, _), (_, count, mean, stddev) in zip(rows, actual):
        window = [
            row[3]
            for row in sorted_rows_for_key(rows, key)
            if ts - 2 * HOUR <= row[2] < ts
        ]
        assert count == len(window)
        assert mean == (
            pytest.approx(statistics.mean(window), rel=1e-14) if window else None
        )
        expected_stddev = (
            pytest.approx(statistics.stdev(window), rel=1e-6, abs=0)
            if count > 1
            else None
        )
        assert stddev == expected_stddev
