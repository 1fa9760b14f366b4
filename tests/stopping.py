"""Helpers to simulate a node failure at a chosen job step and to track partition reads."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame

from millwright.sources.partitioned import PartitionedTable

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure just before the nth call to a method and assert that the block raises."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise RuntimeError(STOP_MESSAGE)
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


@contextmanager
def partitions_read(table: PartitionedTable) -> Iterator[set[str]]:
    """Record which partitions of a table are read inside the block."""
    original_read = table.read
    scanned_partitions = set()

    def spy_on_read(partitions: Collection[str] | None = None) -> DataFrame:
        existing = table.partitions()
        scanned_partitions.update(
            existing if partitions is None else existing.intersection(partitions)
        )
        return original_read(partitions)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "read", spy_on_read)
        yield scanned_partitions
