"""Find factors and factor combinations associated with high scrap, using subgroup discovery.

A combination is reported only if its scrap rate is significantly higher than its subsets predict.
A bad product therefore appears once, rather than again for each shift or high-scrap operator that
ran it. Findings are associations for an engineer to investigate, not proven causes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    size,
    sqrt,
    stddev,
    try_divide,
    when,
    xxhash64,
)

from millwright.functions.columns import flag
from millwright.functions.times import (
    DAY,
    HOUR,
    period_index,
    add_duration,
    time_between,
)
from millwright.operators.interval_join import join_latest_covering
from millwright.operators.intervals import Intervals
from millwright.operators.joins import lookup
from millwright.operators.scans import Running, with_running_aggregates
from millwright.plans.terms import LINE, SENSORS, is_producing, valid_sensor_value
from millwright.session import get_shuffle_partitions
from millwright.sources.scratch import materialize

FACTORS = ("product_id", "operator_id", "shift", *SENSORS, "maintenance")
FACT_COLUMNS = (
    "operator_id",
    "shift",
    *SENSORS,
    "produced_qty",
    "scrap_qty",
    "in_maintenance_window",
)
_TERM_SEPARATOR = " & "
# Each aggregated row expands into up to 64 combinations, which its task keeps in memory.
_AGGREGATES_PER_TASK = 50_000


def find_scrap_causes(
    fact: DataFrame,
    events: DataFrame,
    min_lift: float = 1.1,
    min_z_score: float = 4.0,
    sensor_band: float = 1.5,
) -> DataFrame:
    """Find all significant factor combinations of any size, ranked by excess scrap.

    Args:
        sensor_band: Standard deviations from the line's mean beyond which a sensor is low or high.

    Returns:
        ``position`` and ``cause``; the combination's reading count, output, scrap and
        ``scrap_rate``; the ``expected_rate`` predicted by its subsets; ``lift`` and
        ``excess_scrap_qty`` over that rate; and the ``z_score`` of the excess. If a narrower
        finding accounts for most of that excess, ``trace_of`` names it, and the row is ranked
        after all rows with a null ``trace_of``.
    """
    totals = _aggregate_combinations(_extract_factors(fact, events, sensor_band))
    # The z-score cannot exceed the square root of the reading count, so pruning loses no findings.
    subgroups = materialize(totals.filter(col("reading_count") >= min_z_score**2))
    cause = col("cause")
    scrap = col("scrap_qty")
    produced = col("produced_qty")
    expected_rate = col("expected_rate")
    excess = scrap - expected_rate * produced
    # Scrap occurs in batches, so the standard error is estimated from per-reading squared residuals.
    std_error = sqrt(
        col("scrap_sq")
        - 2 * expected_rate * col("scrap_produced")
        + expected_rate * expected_rate * col("produced_sq")
    )
    findings = (
        _with_expected_rate(subgroups, min_lift, min_z_score)
        .select(
            cause,
            size(cause).alias("factor_count"),
            "reading_count",
            produced,
            scrap,
            (scrap / produced).alias("scrap_rate"),
            expected_rate,
            try_divide(scrap / produced, expected_rate).alias("lift"),
            excess.alias("excess_scrap_qty"),
            try_divide(excess, std_error).alias("z_score"),
        )
        .filter((col("lift") >= min_lift) & (col("z_score") >= min_z_score))
    )
    annotated = _with_narrower_cause(materialize(findings)).withColumn(
        "cause", array_join(cause, _TERM_SEPARATOR)
    )
    sort_keys = {
        "is_trace": col("trace_of").isNotNull(),
        "worst_first": -col("excess_scrap_qty"),
    }
    ranked = with_running_aggregates(
        annotated.withColumns(sort_keys),
        [],
        [*sort_keys, "cause"],
        position=Running(F.sum, lit(1)),
    )
    return ranked.select(col("position").cast("int"), *annotated.columns)


def _with_narrower_cause(findings: DataFrame) -> DataFrame:
    """Add ``trace_of``: the highest-rate narrower finding that explains most of a row's excess."""
    proper_subsets_sql = (
        "transform(sequence(1, shiftleft(1, size(cause)) - 2),"
        " subset -> filter(cause, (term, n) -> getbit(subset, n) = 1))"
    )
    subsets = findings.filter("factor_count > 1").selectExpr(
        "struct(scrap_rate, cause, scrap_qty, produced_qty) AS narrower",
        f"explode({proper_subsets_sql}) AS part",
    )
    narrower_causes = (
        lookup(subsets.withColumnRenamed("part", "cause"), findings, ["cause"], "inner")
        .filter(
            "narrower.scrap_qty - expected_rate * narrower.produced_qty > excess_scrap_qty / 2"
        )
        .groupBy("cause")
        .agg(array_join(F.max("narrower")["cause"], _TERM_SEPARATOR).alias("trace_of"))
    )
    return lookup(findings, narrower_causes, ["cause"])


def _may_be_significant(min_lift: float, min_z_score: float) -> Column:
    """Check whether a combination passes at its lowest possible expected rate and standard error."""
    if min_lift < 1 or min_z_score < 0:
        return lit(True)
    scrap = col("scrap_qty")
    produced = col("produced_qty")
    overall_rate = col("overall_rate")
    # The least-squares rate minimises the residual sum of squares. The factor allows for rounding.
    min_rss = (1 - 1e-9) * col("scrap_sq") - col("scrap_produced") ** 2 / col(
        "produced_sq"
    )
    return (try_divide(scrap / produced, overall_rate) >= min_lift) & (
        (scrap - overall_rate * produced) ** 2 >= min_z_score**2 * min_rss
    )


def _with_expected_rate(
    subgroups: DataFrame, min_lift: float, min_z_score: float
) -> DataFrame:
    """Add the highest rate predicted by treating any one factor and the rest as independent.

    Subsets whose lift over the overall rate is below ``min_lift`` are ignored. Otherwise a
    combination could be masked by its own effect on subsets that are not reported either.
    Combinations that cannot be significant at any possible expected rate are pruned.
    """
    cause = col("cause")
    rate = col("scrap_qty") / col("produced_qty")
    overall_rate = subgroups.filter(size(cause) == 0).select(rate).scalar()
    candidates = subgroups.withColumn("overall_rate", overall_rate).filter(
        _may_be_significant(min_lift, min_z_score)
    )
    splits = candidates.withColumn("term", explode(cause)).withColumns(
        {
            "one": when(size(cause) > 1, array("term")),
            "rest": array_remove(cause, col("term")),
        }
    )
    expected_rate = col("overall_rate")
    for part in ("one", "rest"):
        rates = subgroups.select(cause.alias(part), rate.alias(f"{part}_rate"))
        splits = lookup(splits, rates, [part])
        lift = try_divide(f"{part}_rate", "overall_rate")
        expected_rate *= when(lift >= min_lift, lift).otherwise(1.0)
    return splits.groupBy(subgroups.columns).agg(
        F.max(expected_rate).alias("expected_rate")
    )


def _extract_factors(
    fact: DataFrame, events: DataFrame, sensor_band: float
) -> DataFrame:
    """Derive the ``FACTORS`` columns for producing readings whose scrap does not exceed output."""
    readings = materialize(
        fact.filter(is_producing() & (col("scrap_qty") <= col("produced_qty"))).select(
            "timestamp", *LINE, "product_id", *FACT_COLUMNS
        )
    )
    baselines = readings.groupBy(*LINE).agg(
        *[
            avg(valid_sensor_value(sensor)).alias(f"{sensor}_mean")
            for sensor in SENSORS
        ],
        *[
            stddev(valid_sensor_value(sensor)).alias(f"{sensor}_stddev")
            for sensor in SENSORS
        ],
    )

    def classify_sensor(sensor: str) -> Column:
        deviation = valid_sensor_value(sensor) - col(f"{sensor}_mean")
        threshold = sensor_band * col(f"{sensor}_stddev")
        return when(deviation > threshold, "high").when(deviation < -threshold, "low")

    hours_since_maintenance = time_between("end_ts", "timestamp", HOUR)
    maintenance_status = (
        when(col("in_maintenance_window") == 1, "under way")
        .when(hours_since_maintenance <= 4, "within 4 hours")
        .when(hours_since_maintenance <= 24, "4 to 24 hours ago")
        .otherwise("none for a day")
    )
    post_maintenance = events.select(
        *LINE, "end_ts", add_duration("end_ts", DAY).alias("until")
    )
    intervals = Intervals(post_maintenance, LINE, start="end_ts", end="until")
    group_key = xxhash64(
        *LINE, "product_id", "operator_id", period_index("timestamp", DAY)
    )
    with_maintenance = join_latest_covering(
        readings, "timestamp", intervals, tie_break="until", within=group_key
    )
    bands = {sensor: classify_sensor(sensor) for sensor in SENSORS}
    with_baselines = lookup(with_maintenance, baselines, LINE, within=group_key)
    return with_baselines.withColumns({"maintenance": maintenance_status, **bands})


def _aggregate_combinations(readings: DataFrame) -> DataFrame:
    """Aggregate by ``cause``, an array of ``factor = value`` terms that is empty for the grand total.

    Nearly all combinations include an operator. These are generated after repartitioning by
    operator, so they are never shuffled.
    """
    scrap = col("scrap_qty").cast("double")
    produced = col("produced_qty").cast("double")
    base_totals = materialize(
        readings.groupBy(*FACTORS).agg(
            count("*").alias("reading_count"),
            F.sum("produced_qty").alias("produced_qty"),
            F.sum("scrap_qty").alias("scrap_qty"),
            F.sum(scrap * scrap).alias("scrap_sq"),
            F.sum(scrap * produced).alias("scrap_produced"),
            F.sum(produced * produced).alias("produced_sq"),
        )
    )
    sums = [
        F.sum(name).alias(name) for name in base_totals.columns if name not in FACTORS
    ]
    other_factors = [name for name in FACTORS if name != "operator_id"]
    num_tasks = max(
        get_shuffle_partitions(base_totals.sparkSession),
        base_totals.count() // _AGGREGATES_PER_TASK,
    )
    by_operator = base_totals.filter(col("operator_id").isNotNull()).repartition(
        num_tasks, "operator_id"
    )
    pooled = base_totals.groupBy(other_factors).agg(*sums)
    terms = array_compact(array(*[concat(lit(f"{name} = "), name) for name in FACTORS]))
    return (
        _explode_factor_subsets(by_operator, other_factors)
        .groupBy(*FACTORS)
        .agg(*sums)
        .unionByName(
            _explode_factor_subsets(pooled, other_factors)
            .groupBy(other_factors)
            .agg(*sums),
            allowMissingColumns=True,
        )
        .withColumn("cause", terms)
        .drop(*FACTORS)
    )


def _explode_factor_subsets(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Explode each row into one row per subset of its non-null factors, setting the rest to null."""
    bits = {name: 2**index for index, name in enumerate(factors)}
    subset = col("subset")
    # Missing values and in-range sensors are null and explain nothing, which prunes most subsets.
    non_null_mask = sum(flag(col(name).isNotNull()) * bit for name, bit in bits.items())
    masked_factors = {
        name: when(subset.bitwiseAND(bit) > 0, col(name)) for name, bit in bits.items()
    }
    return (
        df.withColumn("subset", explode(sequence(lit(0), lit(sum(bits.values())))))
        .filter(subset.bitwiseAND(non_null_mask) == subset)
        .withColumns(masked_factors)
    )
