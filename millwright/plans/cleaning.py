"""Clean raw exports into typed, normalised, validated rows, deduplicated by key.

Each source is configured by a ``CleaningRules`` instance. Cleaning, quarantine, row counts, upserts
and streams all share these rules, so they use the same definition of a valid row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, trim
from pyspark.sql.types import AtomicType, DataType, StructField, StructType, VariantType

from millwright.functions.columns import evaluate_once, quoted, select_by_name
from millwright.functions.text import normalize_text
from millwright.functions.times import parse_date, parse_timestamp
from millwright.operators.dedup import PRECEDENCE, deduplicate_by_key, with_precedence
from millwright.operators.grouping import Group, estimate_task_count
from millwright.operators.validation import (
    Check,
    failed_checks,
    in_order,
    not_negative,
    passes_checks,
    not_null,
)
from millwright.plans.terms import READING_KEY, daily_series_key
from millwright.sources.schemas import (
    DATE,
    EVENTS_SCHEMA,
    READINGS_SCHEMA,
    ROSTER_SCHEMA,
    TEXT,
    TIMESTAMP,
)

# With more non-key columns than this, an input split is too large to sort before the shuffle.
_NARROW_COLUMNS = 10


@dataclass(frozen=True)
class DerivedColumn:
    """A column added during cleaning, computed from a single raw column."""

    name: str
    source: str
    function: Callable[[str], Column]
    data_type: DataType


def _timestamp(source: str, name: str) -> DerivedColumn:
    return DerivedColumn(name, source, parse_timestamp, TIMESTAMP)


def _date(source: str) -> DerivedColumn:
    return DerivedColumn(f"{source}_dt", source, parse_date, DATE)


def _category(source: str) -> DerivedColumn:
    return DerivedColumn(f"{source}_norm", source, normalize_text, TEXT)


@dataclass(frozen=True)
class CleaningRules:
    """Normalisation, validation and deduplication rules for one source.

    The input may omit pass-through columns and may contain extra columns.

    Attributes:
        defaults: Fill values for nulls, applied before validation.
        newest: A derived column to deduplicate by, keeping the row with the greatest value per
            key. If unset or tied, the first row is kept, sorting by the raw columns in file order
            with nulls last, so the result does not depend on row order or partitioning.
        group: Returns the shuffle key for wide rows; see ``operators.grouping``.
    """

    raw_schema: StructType
    key: Sequence[str]
    defaults: Mapping[str, float]
    derived: Sequence[DerivedColumn]
    checks: Sequence[Check]
    newest: str | None = None
    group: Callable[[], Column] | None = None

    @property
    def clean_schema(self) -> StructType:
        """The schema of the cleaned source."""
        derived_fields = [
            StructField(column.name, column.data_type) for column in self.derived
        ]
        return StructType([*self.raw_schema, *derived_fields])

    def prepared(self, raw: DataFrame) -> DataFrame:
        """Return all rows with defaults applied and derived columns added."""
        filled_columns = {
            name: coalesce(name, lit(value)) for name, value in self.defaults.items()
        }
        return _with_derived(raw.withColumns(filled_columns), self.derived)

    def valid(self, raw: DataFrame) -> DataFrame:
        """Return prepared rows that pass all checks, without deduplicating. Supports streaming."""
        return self.prepared(raw).filter(passes_checks(self.checks))

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw values and a ``failed_checks`` column."""
        return (
            _with_derived(raw, self.derived)
            .filter(~passes_checks(self.checks))
            .select(
                *map(quoted, raw.columns),
                failed_checks(self.checks).alias("failed_checks"),
            )
        )

    def clean(
        self,
        raw: DataFrame,
        columns: Sequence[str] | None = None,
        within: Group | None = None,
        validated: bool = False,
    ) -> DataFrame:
        """Validate and deduplicate the input, returning one row per key.

        Args:
            columns: Return only the key and these columns. The values are unaffected, but far
                less data is read and shuffled: raw columns after the last required one could
                only break ties between rows with identical output. For a large source, the
                columns before it are shuffled only for duplicate keys.
            within: Shuffle key that overrides ``group``. Must be determined by ``key``.
            validated: Whether the rows come from ``valid`` and still have their parsed
                timestamps, in which case parsing and validation are skipped.
        """
        valid_df = raw if validated else self.valid(raw)
        output_columns = (
            valid_df.columns
            if columns is None
            else list(dict.fromkeys([*self.key, *columns]))
        )
        tie_breakers = self._tie_breakers(valid_df, output_columns)
        if not tie_breakers:
            return select_by_name(
                valid_df.dropDuplicates(list(self.key)), output_columns
            )
        if within is None and self.group and len(tie_breakers) > _NARROW_COLUMNS:
            within = self.group()
        sort_only_columns = set(tie_breakers) - self._sources(output_columns)
        if (
            within is not None
            and len(sort_only_columns) > _NARROW_COLUMNS
            and estimate_task_count(raw)
        ):
            valid_df = with_precedence(valid_df, self.key, tie_breakers)
            # Sorting by the output columns prevents their pruning, so later steps reuse one shuffle.
            tie_breakers = [
                PRECEDENCE,
                *[name for name in tie_breakers if name not in sort_only_columns],
            ]
        sort_order = [f"{quoted(name)} NULLS LAST" for name in tie_breakers]
        if self.newest is not None:
            sort_order.insert(0, f"{quoted(self.newest)} DESC NULLS LAST")
        # Derive these columns after deduplication to keep them out of the shuffle.
        deferred_columns = [
            column for column in self.derived if column.data_type != TIMESTAMP
        ]
        deduplicated_df = deduplicate_by_key(valid_df, self.key, sort_order, within)
        return select_by_name(
            _with_derived(deduplicated_df, deferred_columns), output_columns
        )

    def _sources(self, output_columns: Sequence[str]) -> set[str]:
        source_by_name = {column.name: column.source for column in self.derived}
        return {
            source_by_name.get(name, name)
            for name in output_columns
            if name not in self.key
        }

    def _tie_breakers(
        self, valid_df: DataFrame, output_columns: Sequence[str]
    ) -> list[str]:
        derived_names = {column.name for column in self.derived}
        sortable_columns = [
            field.name for field in valid_df.schema if _is_sortable(field.dataType)
        ]
        candidates = [
            name
            for name in dict.fromkeys([*self.raw_schema.names, *sortable_columns])
            if name in sortable_columns
            and name not in derived_names
            and name not in self.key
        ]
        required_columns = self._sources(output_columns)
        while candidates and candidates[-1] not in required_columns:
            candidates.pop()
        return candidates


def _with_derived(df: DataFrame, derived: Sequence[DerivedColumn]) -> DataFrame:
    return df.withColumns(
        {column.name: _cached_expression(df.sparkSession, column) for column in derived}
    )


@lru_cache
def _cached_expression(_session: SparkSession, column: DerivedColumn) -> Column:
    """Build a derived column's expression, cached per session because it takes many JVM calls."""
    expression = column.function(column.source)
    # Timestamps are used in both validation and the output, but should be parsed only once.
    return evaluate_once(expression) if column.data_type == TIMESTAMP else expression


def _is_sortable(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


QUANTITIES = ("planned_qty", "produced_qty", "scrap_qty", "defects_count")

READING_RULES = CleaningRules(
    raw_schema=READINGS_SCHEMA,
    key=READING_KEY,
    defaults={**dict.fromkeys(QUANTITIES, 0), "energy_kwh": 0.0},
    derived=(
        _timestamp("timestamp", "timestamp_ts"),
        _date("maintenance_due_date"),
        _category("shift"),
        _category("machine_state"),
        _category("downtime_reason"),
        _category("maintenance_type"),
        _category("workorder_status"),
    ),
    checks=(
        not_null("timestamp_ts", name="timestamp"),
        not_null("factory_id"),
        not_null("line_id"),
        *map(not_negative, QUANTITIES),
    ),
    group=lambda: daily_series_key("timestamp_ts"),
)

EVENT_RULES = CleaningRules(
    raw_schema=EVENTS_SCHEMA,
    key=("event_id",),
    defaults={"downtime_min": 0, "cost_eur": 0.0},
    derived=(
        _timestamp("start_time", "start_ts"),
        _timestamp("end_time", "end_ts"),
        _date("next_due_date"),
        _category("maintenance_type"),
        _category("reason"),
        _category("outcome"),
    ),
    checks=(
        not_null("event_id"),
        not_null("factory_id"),
        not_null("line_id"),
        not_null("start_ts", name="start_time"),
        not_null("end_ts", name="end_time"),
        in_order("start_ts", "end_ts", name="end_before_start"),
        not_negative("downtime_min"),
        not_negative("cost_eur"),
    ),
)

OPERATOR_RULES = CleaningRules(
    raw_schema=ROSTER_SCHEMA,
    key=("operator_id",),
    defaults={"hourly_rate_eur": 0.0, "reliability_score": 0.0},
    derived=(
        _date("hire_date"),
        DerivedColumn("name_norm", "name", trim, TEXT),
        _category("team"),
        _category("skill_level"),
    ),
    checks=(not_null("operator_id"),),
    newest="hire_date_dt",
)


def clean_readings(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    within: Group | None = None,
    validated: bool = False,
) -> DataFrame:
    """Drop invalid readings and deduplicate by timestamp, line, order and product."""
    return READING_RULES.clean(raw, columns, within, validated)


def clean_events(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop invalid maintenance events and deduplicate by event id."""
    return EVENT_RULES.clean(raw, columns)


def clean_operators(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the record with the latest hire date for each operator."""
    return OPERATOR_RULES.clean(raw, columns)
