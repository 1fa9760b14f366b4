"""Estimate operator and product scrap rates, each adjusted for the effect of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from millwright.operators.joins import lookup
from millwright.plans.terms import is_producing
from millwright.sources.scratch import checkpoint, materialize

# Iterations between checkpoints. A longer chain of joins takes longer to plan than to run.
_SWEEPS_PER_CHECKPOINT = 2


def fit_adjusted_scrap_rates(
    readings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit rate = mean + product effect + operator effect by alternating least squares.

    Each iteration updates all products and then all operators. ``damping`` is added to their
    reading counts, which shrinks effects based on few readings towards 0. The readings are scanned
    once; the iterations run on one row per product-operator pair.
    """
    is_valid = is_producing() & (col("scrap_qty") <= col("produced_qty"))
    rate = col("scrap_qty") / col("produced_qty")
    pairs = materialize(
        readings.filter(is_valid)
        .dropna(subset=["product_id", "operator_id"])
        .groupBy(
            col("product_id").alias("product"), col("operator_id").alias("operator")
        )
        .agg(count("*").alias("readings"), F.sum(rate).alias("rate_sum"))
    )
    mean_rate = pairs.select(F.sum("rate_sum") / F.sum("readings")).first()[0] or 0.0

    def fit_effects(kind: str, with_other_effect: DataFrame) -> DataFrame:
        residual = col("rate_sum") - col("readings") * (mean_rate + col("effect"))
        return with_other_effect.groupBy(kind).agg(
            F.sum("readings").alias("reading_count"),
            (F.sum(residual) / (F.sum("readings") + damping)).alias("effect"),
        )

    def to_adjusted_rates(kind: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            lit(kind).alias("kind"),
            col(kind).alias("member_id"),
            "reading_count",
            (mean_rate + col("effect")).alias("adjusted_rate"),
        )

    with_operator_effect = pairs.withColumn("effect", lit(0.0))
    for iteration in range(1, iterations + 1):
        product_effects = fit_effects("product", with_operator_effect)
        if iteration % _SWEEPS_PER_CHECKPOINT == 0:
            product_effects = checkpoint(product_effects)
        operator_effects = fit_effects(
            "operator", lookup(pairs, product_effects, ["product"])
        )
        with_operator_effect = lookup(pairs, operator_effects, ["operator"])
    return to_adjusted_rates("product", product_effects).union(
        to_adjusted_rates("operator", operator_effects)
    )
