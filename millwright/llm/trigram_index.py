"""An inverted index from trigrams to documents, implemented with built-in Spark functions.

A posting holds a trigram, a block of 64 consecutive document ids and a bitmap of those containing
the trigram. This spreads frequent trigrams across blocks to avoid skew, lets each task merge its
postings before the shuffle, and reduces posting list intersection to a bitwise AND per block.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    lit,
    lower,
    map_from_entries,
    shiftright,
    struct,
)

from millwright.llm.frames import document_text
from millwright.llm.trigram_queries import AllOf, Query, trigrams_in

# Split texts into chunks first so that exploded trigram rows never carry the full text.
_PIECE_BYTES = 1024


def document_block_id() -> Column:
    """Return the document's block id. Documents with equal or null ids share a bit and postings."""
    return shiftright(_numeric_doc_id(), 6)


def is_in_bitmap(bitmap: Column) -> Column:
    """Return whether the document's bit is set in a bitmap for its block."""
    return bitmap.bitwiseAND(_document_bit_mask()) != 0


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``trigram``, ``block`` and ``bitmap`` postings from the lowercased texts.

    Args:
        trigrams: The trigrams to index. Omit to build a full index that can serve any later query.
    """
    lowercase_bytes = lower(document_text()).cast("binary")
    chunks = (
        docs.select(
            document_block_id().alias("block"),
            _document_bit_mask().alias("bit"),
            lowercase_bytes.alias("bytes"),
        )
        .selectExpr(
            "block",
            "bit",
            f"explode(transform(sequence(0, length(bytes), {_PIECE_BYTES}),"
            f" at -> substring(bytes, at + 1, {_PIECE_BYTES + 2}))) AS piece",
        )
        .filter("length(piece) >= 3")
    )
    occurrences = chunks.selectExpr(
        "*", "explode(sequence(1, length(piece) - 2)) AS at"
    ).selectExpr("hash(substring(piece, at, 3)) AS trigram", "block", "bit")
    if trigrams is not None:
        occurrences = occurrences.filter(_is_trigram_in(trigrams))
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))


def find_candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each block's id (``key``) and ``bitmaps`` of the documents that satisfy each query.

    Every query must contain a trigram. Blocks with no candidate documents are omitted.
    """
    trigrams = sorted(set().union(*map(trigrams_in, queries)))

    def to_sql(query: Query) -> str:
        if isinstance(query, str):
            return f"coalesce(postings[{_encode_trigram(query)}], 0L)"
        operator = " & " if isinstance(query, AllOf) else " | "
        return f"({operator.join(map(to_sql, query.parts))})"

    entries = collect_list(struct("trigram", "bitmap"))
    return (
        postings.filter(_is_trigram_in(trigrams))
        .groupBy(col("block").alias("key"))
        .agg(map_from_entries(entries).alias("postings"))
        .selectExpr("key", f"array({', '.join(map(to_sql, queries))}) AS bitmaps")
        .filter(exists("bitmaps", lambda bitmap: bitmap != 0))
    )


def _numeric_doc_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(0))


def _document_bit_mask() -> Column:
    position = _numeric_doc_id().bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def _encode_trigram(trigram: str) -> str:
    """Return the SQL expression for a trigram's index key. Hash collisions only add candidates."""
    return f"hash(X'{trigram.encode().hex()}')"


def _is_trigram_in(trigrams: Collection[str]) -> Column:
    return expr(f"trigram IN ({', '.join(map(_encode_trigram, sorted(trigrams)))})")
