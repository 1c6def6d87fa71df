"""Infer a table spec and its constraints by profiling the source data."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal, localcontext

from pyspark.sql import DataFrame, Row

from dimkeep.functions.numbers import INTEGER_TYPES
from dimkeep.functions.text import is_in
from dimkeep.operators.grouping import value_counts
from dimkeep.operators.labels import VARIANT_TYPES, map_labels
from dimkeep.operators.profiling import profile_columns
from dimkeep.plans.spec import Check, ColumnSpec, PrimaryKey, TableSpec

STANDARD_WIDTHS = (1, 5, 10, 20, 25, 30, 50, 100, 200, 500, 1000, 2000, 4000)
# Fraction by which observed widths and ranges are padded.
HEADROOM = Decimal("0.25")
# Minimum number of values needed to infer a key, a required column, allowed values or a range.
MIN_SAMPLE_SIZE = 30
MAX_CATEGORIES = 64
MAX_CATEGORY_LENGTH = 100
# Suggest allowed values only if the probability of an unseen value in the next row is at most this.
MAX_UNSEEN_RATE = 0.01


@dataclass(frozen=True)
class RuleSuggestion:
    """The suggested rules for one column, with supporting statistics."""

    column: ColumnSpec
    n_rows: int
    n_null: int
    n_distinct: int
    is_unique: bool
    is_key: bool
    allowed_values: tuple[str, ...] | None
    value_range: tuple[Decimal, Decimal] | None
    slips: dict[str, str]
    """Suspected typos among the allowed values, mapped to their canonical values."""

    @property
    def predicate(self) -> str | None:
        """The suggested check predicate. Allowed-value checks ignore trailing spaces, as width checks do."""
        if self.allowed_values:
            return is_in(f"rtrim({self.column.name})", self.allowed_values)
        if self.value_range:
            return f"{self.column.name} BETWEEN {self.value_range[0]:f} AND {self.value_range[1]:f}"
        return None


def suggest_rules(
    rows: DataFrame, latest_year: int | None = None
) -> list[RuleSuggestion]:
    """Suggest rules that every input row satisfies, with headroom for similar data.

    The primary key is the first unique integer column. A string column gets allowed values if it has
    low cardinality and, by the Good-Turing estimate, new values are unlikely. A numeric column gets a
    range, unless it is the key or named as an id, since those are expected to grow. The range of a
    column named as a year is capped at ``latest_year``, if given, even if some rows exceed it.
    """
    profiles = {
        row.column_name: row for row in profile_columns(rows, rows.columns).collect()
    }
    categorical_columns = [
        name for name in rows.columns if _is_categorical(profiles[name])
    ]
    labels: dict[str, list[Row]] = {name: [] for name in rows.columns}
    if categorical_columns:
        counts_df = value_counts(rows, categorical_columns).filter("value IS NOT NULL")
        counts_df = counts_df.selectExpr(
            "column_name", "rtrim(value) AS label", "n_rows"
        )
        # Safe to collect: at most MAX_CATEGORIES short strings per column.
        for row in map_labels(counts_df, declared=counts_df.limit(0)).collect():
            labels[row.column_name].append(row)
    key = next(
        (name for name in rows.columns if _is_candidate_key(profiles[name])), None
    )
    return [
        _suggest_column_rules(profiles[name], labels[name], name == key, latest_year)
        for name in rows.columns
    ]


def build_suggested_spec(name: str, suggestions: list[RuleSuggestion]) -> TableSpec:
    """Build a table spec from the suggested rules."""
    primary_keys = [
        PrimaryKey(f"PK_{name}".upper(), (suggestion.column.name,))
        for suggestion in suggestions
        if suggestion.is_key
    ]
    checks = [
        Check(
            f"CK_{suggestion.column.name}".upper(),
            suggestion.column.name,
            suggestion.predicate,
        )
        for suggestion in suggestions
        if suggestion.predicate
    ]
    return TableSpec(
        name,
        [suggestion.column for suggestion in suggestions],
        [*primary_keys, *checks],
    )


def _is_unique(profile: Row) -> bool:
    return profile.n_distinct == profile.n_rows >= MIN_SAMPLE_SIZE


def _is_candidate_key(profile: Row) -> bool:
    return profile.data_type in INTEGER_TYPES and _is_unique(profile)


def _is_categorical(profile: Row) -> bool:
    n_non_null = profile.n_rows - profile.n_null
    return (
        profile.data_type == "string"
        and n_non_null >= MIN_SAMPLE_SIZE
        and profile.n_distinct <= MAX_CATEGORIES
        and profile.max_length <= MAX_CATEGORY_LENGTH
        and profile.n_seen_once <= MAX_UNSEEN_RATE * n_non_null
    )


def _suggest_column_rules(
    profile: Row, labels: list[Row], is_key: bool, latest_year: int | None
) -> RuleSuggestion:
    name = profile.column_name
    has_enough_samples = profile.n_rows - profile.n_null >= MIN_SAMPLE_SIZE
    is_id = is_key or name.endswith("_id")
    has_range = has_enough_samples and profile.min_value is not None and not is_id
    width = None if profile.max_length is None else _width(profile.max_length)
    value_range = (
        _pad_range(profile.min_value, profile.max_value) if has_range else None
    )
    if value_range and latest_year is not None and "year" in name.split("_"):
        value_range = tuple(min(bound, Decimal(latest_year)) for bound in value_range)
    return RuleSuggestion(
        ColumnSpec(
            name,
            profile.data_type,
            width,
            required=has_enough_samples and profile.n_null == 0,
        ),
        profile.n_rows,
        profile.n_null,
        profile.n_distinct,
        _is_unique(profile),
        is_key,
        tuple(sorted(row.label for row in labels)) or None,
        value_range,
        {row.label: row.category for row in labels if row.relation in VARIANT_TYPES},
    )


def _width(max_length: int) -> int:
    min_width = max_length + int(max_length * HEADROOM)
    return next((width for width in STANDARD_WIDTHS if width >= min_width), min_width)


def _pad_range(min_value: Decimal, max_value: Decimal) -> tuple[Decimal, Decimal]:
    """Pad the observed range at both ends without changing the sign of either bound."""
    with localcontext(prec=60):
        spread = max_value - min_value
        return -_pad_bound(-min_value, spread), _pad_bound(max_value, spread)


def _pad_bound(bound: Decimal, spread: Decimal) -> Decimal:
    """Add headroom to the bound and round up to a multiple of a power of ten."""
    padding = min(spread, abs(bound)) * HEADROOM
    step = Decimal(10) ** max(padding, Decimal(1)).adjusted()
    return ((bound + padding) / step).to_integral_value(ROUND_CEILING) * step
