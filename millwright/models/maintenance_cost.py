"""Model maintenance cost as a call-out fee per type, plus rates for hours and spare parts.

This is weighted least squares with one fee per type, for any number of types. A per-type
aggregation eliminates the fees, which leaves three normal equations for the shared rates.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size

from millwright.functions.numbers import (
    clamp_non_negative,
    finite_or_null,
    is_finite,
    null_as_zero,
)
from millwright.functions.text import list_entries
from millwright.functions.times import HOUR, time_between
from millwright.operators.joins import lookup
from millwright.sources.scratch import temporary_copy
from millwright.sources.sinks import save_as_parquet
from millwright.sources.storage import join_path

_FEATURES = ("visits", "hours", "spares")
# Pseudo-count of events that shrinks each type's fee towards the base fee, which unseen types get.
_PRIOR_EVENTS = 1


def train(events: DataFrame, cutoff: datetime, path: str) -> None:
    """Fit the model on the priced events that started before ``cutoff`` and save it under ``path``.

    The model consists of two tables, ``rates`` and ``fees``. Both are empty without training data.
    """
    is_priced = (col("cost_eur") > 0) & is_finite("cost_eur")
    examples = _with_features(events.filter(is_priced & (col("start_ts") < cutoff)))
    # Cost errors scale with job size, so a few overhauls would dominate an unweighted fit.
    weight = (1 + col("hours") + col("spares")) ** -2
    pairs = [(a, b) for a in _FEATURES for b in (*_FEATURES, "cost_eur")]
    moments = examples.groupBy("type").agg(
        (F.sum(weight) * (1 + _PRIOR_EVENTS / count("*"))).alias("damped_weight"),
        *[F.sum(weight * col(a) * col(b)).alias(f"{a}_{b}") for a, b in pairs],
    )

    def weighted_sum(term: str) -> Column:
        return col(f"visits_{term}")

    with temporary_copy(moments) as type_moments:
        damped_weight = col("damped_weight")
        reduced = [
            F.sum(col(f"{a}_{b}") - weighted_sum(a) * weighted_sum(b) / damped_weight)
            for a, b in pairs
        ]
        type_count, *sums = type_moments.agg(count("*"), *reduced).first()
        equations = np.nan_to_num(np.array(sums, float)).reshape(len(_FEATURES), -1)
        solution = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0]
        rates = dict(zip(_FEATURES, solution.tolist()))
        residual = weighted_sum("cost_eur") - sum(
            weighted_sum(term) * rate for term, rate in rates.items()
        )
        fees = type_moments.select("type", (residual / damped_weight).alias("fee"))
        save_as_parquet(fees, join_path(path, "fees"))
    columns = [lit(rate).alias(term) for term, rate in rates.items()]
    save_as_parquet(
        events.sparkSession.range(min(type_count, 1)).select(columns),
        join_path(path, "rates"),
    )


def score(events: DataFrame, path: str) -> DataFrame:
    """Return each event's recorded cost and ``expected_cost_eur`` (null if the model is empty)."""
    reader = events.sparkSession.read
    expected_cost = lit(None)
    if (rates := reader.parquet(join_path(path, "rates")).first()) is not None:
        prediction = null_as_zero("fee") + sum(
            col(term) * rates[term] for term in _FEATURES
        )
        expected_cost = clamp_non_negative(finite_or_null(prediction))
    return lookup(
        _with_features(events), reader.parquet(join_path(path, "fees")), ["type"]
    ).select(
        "event_id", "cost_eur", expected_cost.cast("double").alias("expected_cost_eur")
    )


def _with_features(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "type": coalesce("maintenance_type_norm", lit("")),
            "visits": lit(1.0),
            "hours": time_between("start_ts", "end_ts", HOUR),
            "spares": clamp_non_negative(size(list_entries("parts_used"))),
        }
    )
