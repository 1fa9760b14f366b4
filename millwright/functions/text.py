"""Helpers to normalize categorical text, split comma-separated lists and build hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    lower,
    sha2,
    split,
    transform,
    trim,
)

from millwright.functions.columns import ColumnOrName

# Delimiter between the components of a hash key.
KEY_SEPARATOR = "||"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase. Tabs, accents, empty strings and nulls are preserved."""
    return lower(trim(text))


def list_entries(text: ColumnOrName) -> Column:
    """Split on commas into normalized, non-empty entries, preserving order and duplicates."""
    entries = transform(split(text, ","), normalize_text)
    return array_remove(entries, "")


def build_hash_key(*columns: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the string columns concatenated with ``KEY_SEPARATOR``.

    Nulls are skipped, so ``(null, "x")`` and ``("x", null)`` collide. Use the hash as an
    identifier for external systems, not as a join or grouping key.
    """
    return sha2(concat_ws(KEY_SEPARATOR, *columns), 256)
