"""Recompression: a locally consistent parsing that gives identical passages the same inner symbols.

Rounds alternate between compressing runs of one symbol and compressing pairs of a *left* and a *right*
symbol (Jez, "Recompression: A Simple and Powerful Technique for Word Equations", 2016). A symbol's
name is a hash of its content, and its side is a hash of its name. Both are therefore consistent
across tasks without a shared dictionary.

Near the boundaries of a passage the parsing depends on the surrounding words, so each symbol also
records its *context*: the range of words that determined it. Wherever those words recur, so does the
symbol, with the same context.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

# Odd multipliers with well-mixed bits: the golden ratio and the SplitMix64 mixing constants.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_INDEX_BITS = 40


class Symbols(NamedTuple):
    """Parallel arrays holding each symbol's name, word range and context range."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    context_start: np.ndarray
    context_stop: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*[field[indices] for field in self])


def select_anchors(words: np.ndarray, window_size: int) -> tuple[Symbols, np.ndarray]:
    """Select an anchor for each window: a long symbol whose context lies inside that window.

    Symbols are ranked by length, capped at a quarter of the window. Ties go to the narrowest
    context, since it fits in the most windows. The choice depends only on the window's words, so
    identical windows have identical anchors.

    Args:
        words: The hashes of at least ``window_size`` words.

    Returns:
        The symbols and, for each window start position, the index of its anchor among them.
    """
    symbols = Symbols(*map(np.concatenate, zip(*_iter_new_symbols(words, window_size))))
    lengths = np.minimum(symbols.stop - symbols.start, window_size // 4).astype(
        np.int64
    )
    slack = window_size - (symbols.context_stop - symbols.context_start)
    priorities = (lengths * window_size + slack) << _INDEX_BITS | np.arange(
        len(lengths)
    )
    first_windows = np.maximum(symbols.context_stop - window_size, 0)
    max_priorities = _max_over_ranges(
        first_windows, symbols.context_start + 1, priorities, len(words)
    )
    return symbols, max_priorities[: len(words) - window_size + 1] & (
        (1 << _INDEX_BITS) - 1
    )


def _iter_new_symbols(words: np.ndarray, window_size: int) -> Iterator[Symbols]:
    """Yield one symbol per word, then each round's new symbols, until no context fits in a window."""

    def fits_window(symbols: Symbols) -> np.ndarray:
        start = symbols.context_start
        stop = symbols.context_stop
        return (stop - start <= window_size) & (start >= 0) & (stop <= len(words))

    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield level
    for round_number in count(1):
        level, is_new = _compress_runs(level, words)
        yield level.take(np.flatnonzero(is_new & fits_window(level)))
        level, is_new = _compress_pairs(level, round_number)
        fits = fits_window(level)
        yield level.take(np.flatnonzero(is_new & fits))
        if not fits.any():
            return


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    # One word of context usually proves that a neighbour differs. Otherwise, add its whole context.
    first_words = words[level.start]
    last_words = words[level.stop - 1]
    extended = _extend_context(
        level, last_words[1:] == last_words[:-1], first_words[1:] == first_words[:-1]
    )
    np.minimum(extended.context_start, level.start - 1, out=extended.context_start)
    np.maximum(extended.context_stop, level.stop + 1, out=extended.context_stop)
    runs, first_idx, last_idx = _merge_symbols(
        extended, level.name[1:] == level.name[:-1]
    )
    is_new = last_idx > first_idx
    runs.name[is_new] = _hash_pair(
        ~runs.name[is_new], (last_idx - first_idx)[is_new].astype(np.uint64)
    )
    return runs, is_new


def _compress_pairs(level: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    is_left = _hash_pair(level.name, np.uint64(round_number)).view(np.int64) < 0
    extended = _extend_context(level, ~is_left[1:], is_left[:-1])
    pairs, first_idx, last_idx = _merge_symbols(extended, is_left[:-1] & ~is_left[1:])
    is_new = last_idx > first_idx
    new_idx = np.flatnonzero(is_new)
    pairs.name[new_idx] = _hash_pair(pairs.name[new_idx], level.name[last_idx[new_idx]])
    return pairs, is_new


def _extend_context(
    level: Symbols, extend_left: np.ndarray, extend_right: np.ndarray
) -> Symbols:
    """Extend each symbol's context to cover its neighbours'. Each mask has one flag per boundary."""
    bounds = []
    for original, min_or_max in (
        (level.context_start, np.minimum),
        (level.context_stop, np.maximum),
    ):
        delta = original[1:] - original[:-1]
        bound = original.copy()
        min_or_max(bound[1:], original[1:] - delta * extend_left, out=bound[1:])
        min_or_max(bound[:-1], original[:-1] + delta * extend_right, out=bound[:-1])
        bounds.append(bound)
    return Symbols(level.name, level.start, level.stop, *bounds)


def _merge_symbols(
    level: Symbols, merge_mask: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge symbols across the flagged boundaries; also return each group's first and last index."""
    first_idx = np.flatnonzero(np.concatenate([[True], ~merge_mask]))
    last_idx = np.append(first_idx[1:] - 1, len(merge_mask))
    merged = level.take(first_idx)._replace(stop=level.stop[last_idx])
    continuation_idx = np.flatnonzero(merge_mask) + 1
    group_idx = continuation_idx - np.arange(1, len(continuation_idx) + 1)
    np.minimum.at(
        merged.context_start, group_idx, level.context_start[continuation_idx]
    )
    np.maximum.at(merged.context_stop, group_idx, level.context_stop[continuation_idx])
    return merged, first_idx, last_idx


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _GOLDEN + second
    mixed = (mixed ^ mixed >> np.uint64(30)) * _MIX_A
    return (mixed ^ mixed >> np.uint64(27)) * _MIX_B


def _max_over_ranges(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges that contain it.

    Uses a reverse sparse table: each range is covered by two overlapping blocks whose width is a
    power of two, and blocks propagate their values to their halves, down to single positions.
    """
    powers = np.frexp(stops - starts)[1] - 1
    max_values = np.zeros(size, np.int64)
    for power in range(powers.max(), -1, -1):
        width = 1 << power
        indices = np.flatnonzero(powers == power)
        max_values[width:] = np.maximum(max_values[width:], max_values[:-width])
        np.maximum.at(max_values, starts[indices], values[indices])
        np.maximum.at(max_values, stops[indices] - width, values[indices])
    return max_values
