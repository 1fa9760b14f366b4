"""Reference SQL definitions of the query results.

Each package's ``sql`` folder contains one DuckDB statement per result, written for clarity rather
than scale. They document the business rules, and the tests compare Spark's results against
them. A statement may select from the raw tables and, by file name, from other statements.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_standalone_sql(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs, so it reads only raw tables."""
    statements: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        statements[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        dependencies[current] = sorted(
            _SQL_FILES.keys() & _TABLE_REFERENCE_PATTERN.findall(statements[current])
        )
        pending += [dep for dep in dependencies[current] if dep not in statements]
    ctes = [
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
