"""Point-in-interval joins between timestamps and the closed intervals that contain them.

A naive range join compares every point with every interval for the same key, all in one task.
These operators split the intervals into pieces along a ``TimeGrid``, so each point is compared
only with the pieces in its own grid bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from millwright.functions.columns import all_of, quoted
from millwright.functions.numbers import null_as_zero
from millwright.operators.grouping import Group
from millwright.operators.intervals import Intervals
from millwright.operators.joins import join_within_groups, lookup
from millwright.operators.time_grid import CLOSES, OPENS, PLACE, SLOT, TimeGrid


def interval_join(
    points: DataFrame, at: str, intervals: Intervals, how: str = "left"
) -> DataFrame:
    """Join each point to every interval that covers it.

    ``how`` is the join type: ``left``, ``inner``, ``left_semi`` or ``left_anti``. The two sides
    must not share column names other than the join key.
    """
    grid = TimeGrid(intervals)
    return _join_pieces(points, at, grid, grid.spread(grid.pieces()), how)


def join_latest_covering(
    points: DataFrame,
    at: str,
    intervals: Intervals,
    tie_break: str,
    within: Group | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each point to the covering interval with the latest start and add ``covering_count``.

    Ties on start time are broken by the lowest ``tie_break``. Unlike in an as-of join, an
    interval that has already ended never masks an earlier one that is still open.

    Overlaps are resolved before the join by splitting the intervals into disjoint segments, each
    with one selected interval. A point then matches at most one row, which avoids both join
    fan-out and a second shuffle to pick a match. If ``within`` is set, the points keep their
    partitioning; see ``joins.join_within_groups``, which also documents ``keys_from``.
    """
    attribute_cols = [
        quoted(name) for name in intervals.rows.columns if name not in intervals.on
    ]
    priority = (
        f"struct(-unix_micros({quoted(intervals.start)}) AS recency,"
        f" {quoted(tie_break)} AS tie_break, struct({', '.join(attribute_cols)}) AS attributes)"
    )
    grid = TimeGrid(intervals, merges_pieces=True)
    blocks = (
        grid.blocks()
        .groupBy(*intervals.on, SLOT, OPENS, CLOSES)
        .agg(expr(f"min({priority}) AS _best"), expr("count(*) AS _count"))
    )
    segments = _resolve_overlaps(grid.spread(blocks), intervals.on)
    return _join_pieces(
        points, at, grid, segments, "left", within, keys_from
    ).selectExpr(
        "* EXCEPT (_winner, _count)",
        "_winner.*",
        "coalesce(_count, 0) AS covering_count",
    )


def flag_covered(
    points: DataFrame,
    at: str,
    intervals: Intervals,
    output_col: str,
    within: Group | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether any interval covers the point."""
    bounds_df = intervals.rows.select(*intervals.on, intervals.start, intervals.end)
    bounds = Intervals(
        bounds_df.toDF(*intervals.on, "_start", "_end"), intervals.on, "_start", "_end"
    )
    return join_latest_covering(
        points, at, bounds, tie_break="_end", within=within
    ).selectExpr(
        "* EXCEPT (_start, _end, covering_count)",
        f"covering_count > 0 AS {quoted(output_col)}",
    )


def sum_over_intervals(
    intervals: Intervals, points: DataFrame, at: str, **measures: Column
) -> DataFrame:
    """Add to each interval the sums of ``measures`` over the points it covers, or 0 if none.

    Points are pre-aggregated per distinct grid block, and each interval then sums its few blocks.
    This avoids pairing a point with every covering interval. Nothing is subtracted, so an outlier
    affects only the intervals that cover it. The interval rows must be distinct, and no interval
    may end before it starts.
    """
    grid = TimeGrid(intervals, merges_pieces=True)
    block_key = [*intervals.on, "_block"]
    blocks = grid.blocks().withColumn("_block", struct(SLOT, OPENS, CLOSES))
    block_pieces = grid.spread(
        blocks.select(*block_key).distinct().select("*", "_block.*")
    )
    terms = {f"_total_{name}": measure for name, measure in measures.items()}
    terms_df = points.select(
        *intervals.on, at, *[term.alias(name) for name, term in terms.items()]
    )
    block_totals = (
        _join_pieces(terms_df, at, grid, block_pieces, "inner")
        .groupBy(block_key)
        .agg(*[F.sum(name).alias(name) for name in terms])
    )
    return (
        lookup(blocks, block_totals, block_key)
        .groupBy(intervals.rows.columns)
        .agg(
            *[
                null_as_zero(F.sum(term)).alias(name)
                for name, term in zip(measures, terms)
            ]
        )
    )


def _join_pieces(
    points: DataFrame,
    at: str,
    grid: TimeGrid,
    pieces: DataFrame,
    how: str,
    within: Group | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    in_range = (
        f"unix_micros({quoted(at)}) >= {OPENS} AND unix_micros({quoted(at)}) < {CLOSES}"
    )
    if within is not None:
        valid_pieces = pieces.filter(
            all_of(col(quoted(name)).isNotNull() for name in grid.on)
        )
        binned_points = grid.placed(points, at)
        binned_keys = None if keys_from is None else grid.placed(keys_from, at)
        joined_df = join_within_groups(
            binned_points,
            valid_pieces,
            [*grid.on, PLACE],
            within,
            how,
            in_range,
            binned_keys,
        )
        return joined_df.drop(PLACE, OPENS, CLOSES)
    aliases = {name: f"_piece_{name}" for name in (*grid.on, PLACE)}
    conditions = [
        *[f"{quoted(name)} = {quoted(aliases[name])}" for name in grid.on],
        # Null-safe only to force a separate shuffle of the pieces; see ``operators.joins``.
        f"{PLACE} <=> {aliases[PLACE]}",
        in_range,
    ]
    return (
        grid.placed(points, at)
        .join(pieces.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how)
        .drop(PLACE, OPENS, CLOSES, *aliases.values())
    )


def _resolve_overlaps(pieces: DataFrame, on: Sequence[str]) -> DataFrame:
    """Split each bin at every piece boundary and select the top-priority piece per segment.

    The array collected per bin stays small even for a hot key: the grid limits each bin to a few
    dozen distinct bounds, and pieces with identical bounds have already been merged.
    """
    pieces_by_bin = pieces.groupBy(*on, PLACE).agg(
        expr(f"collect_list(struct({OPENS}, {CLOSES}, _best, _count)) AS _pieces")
    )
    bounds = f"sort_array(array_distinct(concat(_pieces.{OPENS}, _pieces.{CLOSES})))"
    covering_pieces_fn = (
        f"at -> filter(_pieces, piece -> piece.{OPENS} <= at AND at < piece.{CLOSES})"
    )
    segment_fn = (
        f"(open, n) -> struct(_bounds[n] AS {OPENS}, get(_bounds, n + 1) AS {CLOSES},"
        " array_min(open._best).attributes AS _winner,"
        " aggregate(open._count, 0L, (total, count) -> total + count) AS _count)"
    )
    segments = f"transform(transform(_bounds, {covering_pieces_fn}), {segment_fn})"
    return (
        pieces_by_bin.selectExpr("*", f"{bounds} AS _bounds")
        .selectExpr(*map(quoted, on), PLACE, f"inline({segments})")
        .filter("_count > 0")
    )
