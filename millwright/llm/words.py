"""Tokenize a batch of texts into flat arrays, with words indexed consecutively across texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from millwright.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    encode_utf8,
)

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
WHITE_SPACE = r"\x20\x09-\x0D"
_SPACE = ord(" ")


def build_normalization_table(separators: str, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps a character class of ASCII separators to spaces.

    ``lower_case`` only affects A-Z, so the table is safe to apply to UTF-8 bytes.
    """
    table = re.sub(f"[{separators}]".encode(), b" ", bytes(range(256)))
    return table.lower() if lower_case else table


class TokenizedTexts:
    """A batch of texts split into words using a table from ``build_normalization_table``.

    Attributes:
        firsts: Index of the first word of each text, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        encoded = encode_utf8(texts)
        self._bytes = np.frombuffer(
            b" ".join([*encoded, b""]).translate(table), np.uint8
        )
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        in_word = self._bytes != _SPACE
        prev_in_word = np.roll(in_word, 1)
        boundaries = np.flatnonzero(in_word != prev_in_word)
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        # Store each word with one trailing space, so any phrase is a contiguous slice.
        self._joined = self._bytes[in_word | prev_in_word].tobytes()
        self._offsets = lengths_to_offsets(self._ends - self._starts + 1)
        self.firsts = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return hashes[words.indices.to_numpy()]

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each non-empty range ``[start, stop)``, joined by single spaces."""
        joined = self._joined
        bounds = zip(
            self._offsets[starts].tolist(), (self._offsets[stops] - 1).tolist()
        )
        return (joined[start:end] for start, end in bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of words that fits within one text."""
        return concat_ranges(
            self.firsts[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any range ``[start, stop)``."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            stops, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of maximal runs of selected words within each text."""
        joins_prev = np.concatenate([[False], mask]) & np.concatenate([mask, [False]])
        joins_prev[self.firsts] = False
        return (
            np.flatnonzero(mask & ~joins_prev[:-1]),
            np.flatnonzero(mask & ~joins_prev[1:]) + 1,
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.firsts])

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of selected words as a ``SPANS_TYPE`` array.

        Offsets are in code points, and end offsets are exclusive.
        """
        starts, stops = self.runs(mask)
        continuation_offsets = np.flatnonzero(self._bytes >> 6 == 0b10)

        def to_char_offsets(offsets: np.ndarray) -> np.ndarray:
            return (offsets - np.searchsorted(continuation_offsets, offsets)).astype(
                np.int32
            )

        text_offsets = to_char_offsets(self._text_starts[self.text_of(starts)])
        bounds = [
            to_char_offsets(pos) - text_offsets
            for pos in (self._starts[starts], self._ends[stops - 1])
        ]
        spans = pa.StructArray.from_arrays(bounds, fields=list(SPANS_TYPE.value_type))
        return build_list_array(np.searchsorted(starts, self.firsts), spans)
