"""Tests that corpus reports expressible in SQL match their reference SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from millwright.definitions import build_standalone_sql
from millwright.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.repeated_passages,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, data_root, query):
    folder = str(data_root / "sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(build_standalone_sql(query.__name__)))
    assert_same_rows(query(spark, folder), expected)
