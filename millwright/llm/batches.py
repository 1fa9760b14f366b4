"""Helpers for running vectorized functions over Arrow batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Small enough for a chunk's arrays to fit in the CPU cache. A larger text gets its own chunk.
CHUNK_BYTES = 2**19
_CHUNK_ROWS = 2048
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    A batch and its results are held off-heap, in both the JVM and the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_chunks(
    columns: Sequence[pa.Array], chunk_size: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned chunks, sized by the first column's byte or list element count."""
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(columns[0]).fill_null(0).to_numpy())
    start = 0
    while start < len(columns[0]):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + chunk_size, side="right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), _CHUNK_ROWS)
        yield [column.slice(start, num_rows) for column in columns]
        start += num_rows


def chunked_udf(
    func: Callable[..., Sequence],
    return_type: pa.StructType,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF from ``func``, which maps a chunk to one sequence per output field."""

    def per_chunk(*columns: pa.Array) -> pa.Array:
        chunk_results = [pa.array([], return_type)]
        for chunk in iter_chunks(columns, chunk_size):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(func(*chunk), return_type)
            ]
            chunk_results.append(
                pa.StructArray.from_arrays(arrays, fields=list(return_type))
            )
        return pa.concat_arrays(chunk_results)

    return arrow_udf(per_chunk, from_arrow_type(return_type))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a ListArray with one list per pair of consecutive offsets into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
