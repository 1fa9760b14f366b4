"""Adaptive time binning that turns a range join into an equi-join with few rows per key.

Time is divided into *cells* of just under five hours. Cells map cyclically onto a timing wheel of
``WHEEL_SLOTS`` *slots*, so even an interval ending in the year 9999 is replicated a bounded number
of times. Each slot starts as a single *bin*. A bin that holds many intervals for a key is split
recursively into equal sub-bins, down to one microsecond. ``PLACE`` identifies the final bin.

Timestamps one ``WHEEL_PERIOD`` apart share a bin. The grid only co-locates candidate rows, so a
join on it must still compare the exact bounds. All times and widths are in microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from millwright.functions.columns import quoted, select_by_name
from millwright.operators.intervals import Intervals
from millwright.operators.joins import lookup
from millwright.sources.scratch import materialize

CELL_WIDTH = 2**34
WHEEL_SLOTS = 2048
WHEEL_PERIOD = CELL_WIDTH * WHEEL_SLOTS

# A bin with more intervals or distinct bounds than this is dense and a candidate for splitting.
SPLIT_THRESHOLD = 64
_TARGET_BOUNDS_PER_PART = 8
_MIN_PARTS = 4

# Columns added by the grid. An interval piece covers the half-open range [OPENS, CLOSES).
# Slots and bins are identified by their start offset within the wheel period.
SLOT = "_slot"
PLACE = "_place"
OPENS = "_opens"
CLOSES = "_closes"
# Temporary columns used while splitting: the width of the current bin and of its sub-bins.
_WIDTH, _PART = "_width", "_part"


class TimeGrid:
    """A time grid fitted to a table of intervals. Construction eagerly reads their keys and bounds.

    Each split level is a materialized table of dense bins, which Spark broadcasts if it is small.
    With no dense bins there are no levels, and a point's bin is computed without any join.

    Args:
        merges_pieces: Whether the caller uses ``blocks`` and merges identical ones. If true, a bin
            has at most ``SPLIT_THRESHOLD`` distinct bounds. Otherwise, bins stay as wide as their
            intervals are long, since narrower bins would only replicate the intervals.
    """

    def __init__(self, intervals: Intervals, merges_pieces: bool = False) -> None:
        self.on = list(intervals.on)
        self._per_slot = _per_slot(intervals)
        self._levels: list[DataFrame] = []
        pieces = _distinct_bounds(intervals) if merges_pieces else self._per_slot
        pieces = _assign_slots(select_by_name(pieces, [*self.on, SLOT, OPENS, CLOSES]))
        while not (dense_bins := materialize(self._crowded(pieces))).isEmpty():
            self._levels.append(dense_bins)
            pieces = materialize(
                _split_pieces(lookup(pieces, dense_bins, [*self.on, PLACE], "inner"))
            )

    def pieces(self) -> DataFrame:
        """Return one row per interval and overlapping ``SLOT``, clipped to that slot."""
        return self._per_slot

    def blocks(self) -> DataFrame:
        """Split each piece into two unaligned ends and blocks aligned to a multiple of their width.

        For example, with bins of width 10, the piece [5, 97) is split at 10, 20, 40, 80 and 90.

        Each piece yields a logarithmic number of blocks, and only one distinct block of each width
        can cover a bin. Once identical blocks are merged, the number of blocks per bin no longer
        depends on how many intervals overlap.
        """
        blocks = _assign_slots(self._per_slot)
        for level in self._levels:
            blocks = _align_pieces(self._with_part(blocks, level))
            blocks = _descend_level(blocks, _position(OPENS, _PART))
        return blocks.drop(PLACE, _WIDTH)

    def spread(self, pieces: DataFrame) -> DataFrame:
        """Explode each piece or block into one clipped row per bin it overlaps in its slot."""
        pieces = _assign_slots(pieces)
        for level in self._levels:
            pieces = _split_pieces(self._with_part(pieces, level))
        return pieces.drop(SLOT, _WIDTH)

    def placed(self, points: DataFrame, at: str) -> DataFrame:
        """Add each point's bin as the ``PLACE`` column."""
        micros = f"unix_micros({quoted(at)})"
        points = points.selectExpr("*", f"{_position(micros, CELL_WIDTH)} AS {PLACE}")
        for level in self._levels:
            points = lookup(points, level, [*self.on, PLACE]).selectExpr(
                f"* EXCEPT ({PLACE}, {_PART})",
                f"coalesce({_position(micros, _PART)}, {PLACE}) AS {PLACE}",
            )
        return points

    def _with_part(self, pieces: DataFrame, level: DataFrame) -> DataFrame:
        joined_df = lookup(pieces, level, [*self.on, PLACE])
        return joined_df.withColumn(_PART, coalesce(_PART, _WIDTH))

    def _crowded(self, pieces: DataFrame) -> DataFrame:
        """Return the dense bins that are worth splitting, each with its sub-bin width."""
        avg_length = f"avg(least({CLOSES} - {OPENS}, {_WIDTH}))"
        target_width = f"{_TARGET_BOUNDS_PER_PART} * {_WIDTH} / count(*) + {avg_length}"
        return (
            pieces.groupBy(*map(quoted, self.on), PLACE, _WIDTH)
            .agg(
                expr("count(*) AS _count"),
                expr(f"shiftleft(1L, int(ceil(log2({target_width})))) AS {_PART}"),
            )
            .filter(
                f"_count > {SPLIT_THRESHOLD} AND {_MIN_PARTS} * {_PART} <= {_WIDTH}"
            )
            .drop("_count", _WIDTH)
        )


def _assign_slots(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr("*", f"{SLOT} AS {PLACE}", f"{CELL_WIDTH} AS {_WIDTH}")


def _descend_level(pieces: DataFrame, sub_bin_expr: str) -> DataFrame:
    """Move each piece down one level, to the sub-bin given by a SQL expression."""
    return pieces.selectExpr("*", f"{sub_bin_expr} AS _below").selectExpr(
        f"* EXCEPT ({PLACE}, {_WIDTH}, {_PART}, _below)",
        f"_below AS {PLACE}",
        f"{_PART} AS {_WIDTH}",
    )


def _split_pieces(pieces: DataFrame) -> DataFrame:
    """Explode each piece into one clipped row per sub-bin it overlaps in its current bin."""
    # A piece longer than its bin spans multiple wheel periods and may overlap every sub-bin.
    in_one_period = f"{CLOSES} - {OPENS} <= {_WIDTH}"
    first = f"if({in_one_period}, {_position(OPENS, _PART)}, {PLACE})"
    last = f"if({in_one_period}, {_position(f'{CLOSES} - 1', _PART)}, {PLACE} + {_WIDTH} - 1)"
    exploded_df = _descend_level(pieces, f"explode(sequence({first}, {last}, {_PART}))")
    return _clip_pieces(exploded_df, PLACE, _WIDTH).filter(f"{OPENS} < {CLOSES}")


def _align_pieces(pieces: DataFrame) -> DataFrame:
    block_sizes = f"transform(sequence(0, bit_count({_WIDTH} - {_PART})), n -> shiftleft({_PART}, n))"
    align_fn = (
        f"size -> array({OPENS} + pmod(-{OPENS}, size), {_floor(CLOSES, 'size')})"
    )
    inner_bounds = f"filter(flatten(transform({block_sizes}, {align_fn})), at -> at > {OPENS} AND at < {CLOSES})"
    bounds = (
        f"sort_array(array_distinct(concat(array({OPENS}, {CLOSES}), {inner_bounds})))"
    )
    bound_pairs = (
        "arrays_zip(slice(_cuts, 1, size(_cuts) - 1), slice(_cuts, 2, size(_cuts)))"
    )
    return (
        pieces.selectExpr("*", f"{bounds} AS _cuts")
        .drop(OPENS, CLOSES)
        .selectExpr(
            "* EXCEPT (_cuts)", f"inline_outer({bound_pairs}) AS ({OPENS}, {CLOSES})"
        )
    )


def _floor(micros: str, width: str | int) -> str:
    return f"({micros} - pmod({micros}, {width}))"


def _position(micros: str, width: str | int) -> str:
    """Return SQL for the wheel offset of the bin of size ``width`` that contains ``micros``."""
    return f"pmod({_floor(micros, width)}, {WHEEL_PERIOD})"


def _clip_pieces(pieces: DataFrame, offset: str, width: str | int) -> DataFrame:
    """Clip each piece to the range from its first to its last overlap with the given bin."""
    first = _floor(OPENS, width)
    last = _floor(f"{CLOSES} - 1", width)
    start = f"greatest({OPENS}, {first} + pmod({offset} - {first}, {WHEEL_PERIOD}))"
    end = f"least({CLOSES}, {last} - pmod({last} - {offset}, {WHEEL_PERIOD}) + {width})"
    return pieces.withColumns({OPENS: expr(start), CLOSES: expr(end)})


def _to_half_open(intervals: Intervals) -> DataFrame:
    start, end = (
        f"unix_micros({quoted(name)})" for name in (intervals.start, intervals.end)
    )
    return intervals.rows.filter(f"{start} <= {end}").selectExpr(
        "*", f"{start} AS {OPENS}", f"{end} + 1 AS {CLOSES}"
    )


def _per_slot(intervals: Intervals) -> DataFrame:
    first = _floor(OPENS, CELL_WIDTH)
    cells = f"sequence({first}, least({CLOSES}, {first} + {WHEEL_PERIOD}) - 1, {CELL_WIDTH})"
    exploded_df = (
        _to_half_open(intervals)
        .selectExpr("*", f"explode({cells}) AS {SLOT}")
        .withColumn(SLOT, expr(f"pmod({SLOT}, {WHEEL_PERIOD})"))
    )
    return _clip_pieces(exploded_df, SLOT, CELL_WIDTH)


def _distinct_bounds(intervals: Intervals) -> DataFrame:
    """Return the distinct interval bounds per key, each as a piece of length 1."""
    return (
        _to_half_open(intervals)
        .selectExpr(
            *map(quoted, intervals.on), f"explode(array({OPENS}, {CLOSES})) AS _bound"
        )
        .distinct()
        .selectExpr(
            "*",
            f"_bound AS {OPENS}",
            f"_bound + 1 AS {CLOSES}",
            f"{_position('_bound', CELL_WIDTH)} AS {SLOT}",
        )
    )
