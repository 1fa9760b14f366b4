"""A blocked Bloom filter, built and probed with built-in Spark functions.

A key sets one bit in each of the eight 64-bit words of one block, so a probe reads a single cache
line (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from millwright.llm.frames import unique_column_name
from millwright.sources.scratch import materialize

_WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
MAX_FILTER_BYTES = 128 * 2**20


class BloomFilter:
    """A Bloom filter over a table's ``key`` column, small enough to broadcast.

    Args:
        bits_per_key: Bits allocated per key. The default gives a false positive rate of about 0.1%.
        max_bytes: Maximum filter size. Once it is reached, additional keys raise the false
            positive rate but never cause false negatives.
    """

    def __init__(
        self,
        table: DataFrame,
        bits_per_key: int = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> None:
        required_blocks = math.ceil(table.count() * bits_per_key / 8 / BLOCK_BYTES)
        self.block_count = max(1, min(required_blocks, max_bytes // BLOCK_BYTES))
        key = col("key")
        words = [
            bit_or(_bit_mask(key, word)).alias(f"word{word}")
            for word in range(_WORDS_PER_BLOCK)
        ]
        self._blocks = materialize(
            table.groupBy(self._block(key).alias("block")).agg(*words)
        )

    def flag(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a Boolean column indicating whether the key may be in the table, without a shuffle."""
        block_col = unique_column_name(df, "block")
        block = col(block_col)
        blocks_df = broadcast(self._blocks.select(struct("*").alias(block_col)))
        bit_checks = [
            block[f"word{word}"].bitwiseAND(_bit_mask(key, word)) != 0
            for word in range(_WORDS_PER_BLOCK)
        ]
        return (
            df.join(blocks_df, self._block(key) == block["block"], "left")
            .withColumn(
                output_col, coalesce(reduce(operator.and_, bit_checks), lit(False))
            )
            .drop(block_col)
        )

    def _block(self, key: Column) -> Column:
        return pmod(F.hash(key), lit(self.block_count))


def _bit_mask(key: Column, word_index: int) -> Column:
    position = shiftright(xxhash64(key), 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
