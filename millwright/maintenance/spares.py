"""Spare part usage statistics and frequent itemset mining."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    get,
    posexplode,
    size,
    sort_array,
)

from millwright.functions.text import list_entries
from millwright.plans.terms import is_breakdown
from millwright.sources.scratch import checkpoint


def compute_spare_usage(events: DataFrame) -> DataFrame:
    """Compute quantity used, event and breakdown counts and last use per factory and spare part."""
    entries = col("entries")
    is_first_occurrence = ~get(entries, col("index") - 1).eqNullSafe(col("spare_code"))
    return (
        events.select(
            "factory_id",
            "start_ts",
            is_breakdown().alias("is_breakdown"),
            sort_array(list_entries("parts_used")).alias("entries"),
        )
        .select("*", posexplode(entries).alias("index", "spare_code"))
        .groupBy("factory_id", "spare_code")
        .agg(
            count("*").alias("quantity"),
            count_if(is_first_occurrence).alias("event_count"),
            count_if(is_first_occurrence & col("is_breakdown")).alias(
                "breakdown_count"
            ),
            F.max("start_ts").alias("last_used"),
        )
    )


def find_frequent_spare_sets(
    events: DataFrame, min_events: int = 5, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find frequent itemsets of two or more spare parts, as candidates for kits.

    An itemset must occur in at least ``min_events`` events and in at least a ``min_support``
    fraction of the events that use spare parts. Parallel FP-growth avoids enumerating every subset
    of long part lists.
    """
    baskets = checkpoint(
        events.select(array_distinct(list_entries("parts_used")).alias("items")).filter(
            size("items") > 0
        )
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(min_events, math.ceil(min_support * num_baskets))
    # FP-growth uses ceil(minSupport * num_baskets), so subtract 0.5 to get exactly ``min_count``.
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / num_baskets)
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter((size("items") > 1) & (col("freq") >= min_count))
        .select(
            array_join(sort_array("items"), ",").alias("spare_set"),
            size("items").alias("set_size"),
            col("freq").alias("basket_count"),
            (col("freq") / num_baskets).alias("support"),
        )
    )
