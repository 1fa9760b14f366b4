"""Workforce reports: operator performance, certification coverage and staffing pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    struct,
    try_divide,
    when,
)

from millwright.functions.numbers import null_as_zero, valid_rate_or_null
from millwright.functions.text import list_entries
from millwright.operators.components import connected_components
from millwright.operators.joins import join_dimension, lookup
from millwright.operators.scans import with_rank
from millwright.plans.terms import LINE
from millwright.sources.scratch import checkpoint

CREW_KEY = ("factory_id", "primary_line", "primary_shift")


def operator_scorecard(operators: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute operator metrics and rank operators by scrap rate within their home factory.

    Readings inside maintenance windows are excluded.
    """
    metrics = (
        fact.filter(col("in_maintenance_window") == 0)
        .groupBy("operator_id")
        .agg(
            count("*").alias("reading_count"),
            F.sum("produced_qty").alias("produced_qty"),
            F.sum("scrap_qty").alias("scrap_qty"),
            avg(valid_rate_or_null("oee")).alias("avg_oee"),
        )
    )
    scores = operators.join(metrics, "operator_id", "left").select(
        "operator_id",
        "factory_id",
        "team_norm",
        "skill_level_norm",
        *[
            null_as_zero(name).alias(name)
            for name in ("reading_count", "produced_qty", "scrap_qty")
        ],
        try_divide("scrap_qty", "produced_qty").alias("scrap_rate"),
        "avg_oee",
    )
    ranked = with_rank(scores, ["factory_id"], "scrap_rate", "scrap_rank")
    return ranked.withColumn("scrap_rank", col("scrap_rank").cast("int"))


def certification_coverage(operators: DataFrame) -> DataFrame:
    """Compute the count and share of holders for each certification present in a shift crew."""
    certifications = array_distinct(list_entries("certifications"))
    holder_counts = (
        operators.withColumn("certification", explode(certifications))
        .groupBy(*CREW_KEY, "certification")
        .agg(
            count("*").alias("holder_count"),
            count_if("overtime_eligible").alias("overtime_holders"),
        )
    )
    crew_sizes = operators.groupBy(*CREW_KEY).agg(count("*").alias("crew_size"))
    coverage = col("holder_count") / col("crew_size")
    return lookup(holder_counts, crew_sizes, CREW_KEY).withColumn("coverage", coverage)


def staffing_pools(readings: DataFrame) -> DataFrame:
    """Assign each line to a staffing pool: a connected component of lines that share operators.

    A pool is identified by its minimum line key. Each of an operator's lines gets a single edge
    to that operator's minimum line key, which yields the same components as linking all pairs.
    """
    assignments = checkpoint(readings.select(*LINE, "operator_id").distinct()).select(
        struct(*LINE).alias("node"), "operator_id"
    )
    min_nodes = assignments.groupBy("operator_id").agg(F.min("node").alias("base"))
    edges = checkpoint(
        join_dimension(assignments, min_nodes, ["operator_id"])
        .groupBy("node", "base")
        .count()
    )
    self_loop_weight = when(col("node") == col("base"), col("count"))
    lines = edges.groupBy("node").agg(
        null_as_zero(F.sum(self_loop_weight)).alias("operators")
    )
    members = lookup(
        lines, connected_components(edges, "node", "base"), ["node"]
    ).withColumn("root", coalesce("root", "node"))
    pools = members.groupBy("root").agg(
        count("*").alias("pool_lines"), F.sum("operators").alias("pool_operators")
    )
    return lookup(members, pools, ["root"]).select(
        "node.*",
        *[col("root")[name].alias(f"pool_{name}") for name in LINE],
        "pool_lines",
        "pool_operators",
    )
