"""Registry of built-in reports: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.jobs import queries as jobs
from millwright.maintenance import queries as maintenance
from millwright.models import queries as models
from millwright.plans import queries as plans
from millwright.production import queries as production
from millwright.quality import queries as quality
from millwright.streaming import queries as streaming

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (plans, quality, maintenance, production, models, jobs, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and inspect.getmodule(function) is module
    if not name.startswith("_")
}


def requires_output_folder(report: Report) -> bool:
    """Return whether a report takes an ``out`` folder to write a table or model to."""
    return "out" in inspect.signature(report).parameters
