"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Disable size-based broadcast joins and AQE shuffle partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_operators(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDF evaluation."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )
