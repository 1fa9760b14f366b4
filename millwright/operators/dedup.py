"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from millwright.functions.columns import quoted
from millwright.operators.grouping import (
    FOLDER,
    TaskAssignedGroup,
    Group,
    group_columns,
    repartition_by_group,
)
from millwright.sources.scratch import materialize

PRECEDENCE = "_precedence"
# Maximum number of 64-bit words in the duplicate-key bitmap, so that it can always be broadcast.
BITMAP_WORDS = 2**19


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    within: Group | None = None,
) -> DataFrame:
    """Keep the first row per key in sort order. Null keys are treated as equal.

    Spark also applies the ``row_number`` limit before the shuffle, so each input task emits only
    one row per key, however heavily the key is duplicated.

    Args:
        order_by: SQL sort expressions such as ``hired DESC NULLS LAST``. The result is
            deterministic if they break all ties between distinct rows of a key.
        within: A group determined by the key; see ``operators.grouping``. Rows are then sorted
            only after the shuffle, so no task has to hold a whole decompressed input split,
            but duplicates are shuffled too.
    """
    if within is not None:
        group_cols = group_columns(within)
        repartitioned = repartition_by_group(df, within).withColumns(group_cols)
        # Sorting by output partition first avoids another sort on write.
        partition_cols = [FOLDER] if isinstance(within, TaskAssignedGroup) else []
        return deduplicate_by_key(
            repartitioned, [*partition_cols, *group_cols, *key], order_by
        ).drop(*group_cols)
    window = (
        f"PARTITION BY {', '.join(map(quoted, key))} ORDER BY {', '.join(order_by)}"
    )
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS _number")
    return ranked.filter("_number = 1").drop("_number")


def with_precedence(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``PRECEDENCE``, a sort key that orders each key's rows by ``columns``, with nulls last.

    Unique keys need no ordering and get null, so tie-break columns can stay out of the shuffle.
    Duplicate keys are detected first, using only the key hashes, and recorded in a bitmap. Keys
    that collide on a bit also get a precedence: these false positives reduce the savings as the
    bitmap fills, but the order is always exact. ``df`` must return the same rows on every read.
    """
    key_hash = xxhash64(*map(quoted, key)).alias("_hash")
    word_index = pmod(shiftright("_hash", 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    counts = (
        repartition_by_group(df.select(key_hash), col("_hash")).groupBy("_hash").count()
    )
    bitmap = materialize(
        counts.filter("count > 1")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    fields = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    precedence = when(col("_bits").bitwiseAND(bit_mask) != 0, expr(f"struct({fields})"))
    return (
        df.select("*", key_hash)
        .join(broadcast(bitmap), word_index == col("_word"), "left")
        .withColumn(PRECEDENCE, precedence)
        .drop("_hash", "_word", "_bits")
    )
