"""Batch Viterbi segmentation that reuses work across common word prefixes.

Processing words in sorted order is a depth-first traversal of their trie. A stack holds the forward
scores along the path to the current word, and the next word reuses those for the common prefix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache

# In a unigram model, an unknown character scores this much lower than the rarest piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**18
_NEG_INF = -math.inf


class Lattice:
    """A scoring model for segmenting words into subword pieces.

    Attributes:
        gain: The transition score from the previous piece (empty at the start of a word) to the
            next. A single out-of-vocabulary character also counts as a piece.
    """

    def __init__(
        self, pieces: Iterable[str], gain: Callable[[str, str], float]
    ) -> None:
        self.gain = gain
        # Map each piece prefix to itself if it is a complete piece, otherwise to the empty string.
        vocab = {piece: piece for piece in pieces}
        self._pieces = {
            piece[:end]: "" for piece in vocab for end in range(1, len(piece))
        } | vocab

    @classmethod
    def of_unigrams(cls, scores: Mapping[str, float]) -> Lattice:
        """Build a lattice that scores a segmentation as the sum of its pieces' log probabilities."""
        unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        return cls(scores, lambda _, piece: scores.get(piece, unknown_score))

    @classmethod
    def of_merges(cls, scores: Mapping[str, float]) -> Lattice:
        """Build a lattice where only the byte-pair encoding (BPE) segmentation has a finite score.

        BPE scores only rank merges, so their sum is meaningless. However, BPE produces a sequence
        of pieces if and only if each adjacent pair, encoded on its own, yields the same two
        pieces. Such transitions score 0, and all others score negative infinity.
        """
        get_merge_trace = cache(lambda piece: _trace_merges(piece, scores))

        @lru_cache(_PAIR_CACHE_SIZE)
        def score_transition(prev_piece: str, piece: str) -> float:
            trace = get_merge_trace(piece)
            if trace[-1][0] != piece:
                return _NEG_INF
            return (
                0.0
                if not prev_piece
                or _is_boundary_preserved(get_merge_trace(prev_piece), trace, scores)
                else _NEG_INF
            )

        return cls(scores, score_transition)

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the highest-scoring segmentation of each word."""
        prefixes, gain = self._pieces, self.gain
        # Per prefix: (best score, last piece on that path, earliest start of a longer piece).
        path = [(0.0, "", 0)]
        prev_word = ""
        for word in sorted_words:
            common_prefix_len = min(len(word), len(prev_word))
            for i, (char, prev_char) in enumerate(zip(word, prev_word)):
                if char != prev_char:
                    common_prefix_len = i
                    break
            del path[common_prefix_len + 1 :]
            min_start = path[-1][2]
            for last in range(common_prefix_len, len(word)):
                end = last + 1
                while min_start < last and word[min_start:end] not in prefixes:
                    min_start += 1
                best_score, best_piece = _NEG_INF, word[last]
                for start in range(min_start, end):
                    piece = (
                        prefixes.get(word[start:end]) if start < last else word[last]
                    )
                    prev_score, prev_piece, _ = path[start]
                    # Transition scores are never positive, so skip paths not already above the best.
                    if (
                        piece
                        and prev_score > best_score
                        and (score := prev_score + gain(prev_piece, piece)) > best_score
                    ):
                        best_score, best_piece = score, piece
                path.append((best_score, best_piece, min_start))
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := path[end][1])
                end -= len(piece)
            yield pieces[::-1]
            prev_word = word


def _trace_merges(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge score) for each BPE step on a piece."""
    symbols, trace = list(piece), []
    while True:
        merge_scores = [
            scores.get(left + right, _NEG_INF)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores, default=_NEG_INF)
        trace.append((symbols[0], symbols[-1], best_score))
        if best_score == _NEG_INF:
            return trace
        i = merge_scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def _is_boundary_preserved(
    left: list[tuple], right: list[tuple], scores: Mapping[str, float]
) -> bool:
    """Return whether no merge crosses the boundary of two merge traces; ties go to the leftmost."""
    left_step = right_step = 0
    while True:
        _, left_symbol, left_score = left[left_step]
        right_symbol, _, right_score = right[right_step]
        boundary_score = scores.get(left_symbol + right_symbol, _NEG_INF)
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if left_score < right_score:
            right_step += 1
        elif left_score > _NEG_INF:
            left_step += 1
        else:
            return True
