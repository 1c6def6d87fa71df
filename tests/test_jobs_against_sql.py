"""Compare every job that has an exact result with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dimkeep.jobs import (
    appends,
    appends_sql,
    checks,
    checks_sql,
    country_changes,
    country_changes_sql,
    derived,
    derived_sql,
    identity,
    identity_sql,
    inspection,
    inspection_sql,
    loads,
    loads_sql,
    maintenance,
    maintenance_sql,
    merges,
    merges_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
    schema_changes,
    schema_changes_sql,
    streams,
    streams_sql,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, query

REFERENCE_SQL_BY_JOB = {
    loads.create_dimensions: loads_sql.CREATED_COLUMNS,
    loads.load_country: loads_sql.LOADED_COUNTRIES,
    loads.load_customer: loads_sql.LOADED_CUSTOMERS,
    loads.load_channels: loads_sql.LOADED_CHANNELS,
    loads.load_all_dimensions: loads_sql.LOAD_OUTCOMES,
    loads.resume_dimension_loads: loads_sql.RESTART_STATES,
    loads.relax_and_retry_customer_load: loads_sql.VIOLATIONS_PER_STAGE,
    appends.append_new_countries: appends_sql.COUNTRIES_AFTER_APPEND,
    appends.append_new_customers: appends_sql.CUSTOMERS_AFTER_APPEND,
    appends.append_customer_batches: appends_sql.BATCH_OUTCOMES,
    appends.append_with_quarantine: appends_sql.ROW_DESTINATIONS,
    appends.ingest_customer_files: appends_sql.PARSED_LINES,
    merges.upsert_customers: merges_sql.MERGED_CUSTOMERS,
    merges.upsert_countries: merges_sql.MERGED_COUNTRIES,
    merges.merge_demographics: merges_sql.PATCHED_DEMOGRAPHICS,
    merges.customer_history: merges_sql.CUSTOMER_VERSIONS,
    merges.customers_as_of: merges_sql.CUSTOMERS_ON_NOVEMBER_FIRST,
    maintenance.sync_dimensions: maintenance_sql.SYNC_ACTIONS,
    maintenance.migrate_stored_table: maintenance_sql.MIGRATION_STEPS,
    maintenance.enforce_referential_actions: maintenance_sql.GUARDED_CUSTOMER_CHANGES,
    maintenance.query_dimensions_by_name: maintenance_sql.TOTALS_BEFORE_AND_AFTER,
    country_changes.delete_no_action: country_changes_sql.DELETE_OUTCOMES,
    country_changes.update_cascade: country_changes_sql.REKEYED_CUSTOMERS,
    country_changes.check_country_rekeys: country_changes_sql.REKEY_OUTCOMES,
    schema_changes.alter_column: schema_changes_sql.COLUMN_CHANGE_DRY_RUNS,
    schema_changes.drop_constraint: schema_changes_sql.VIOLATIONS_WITHOUT_MARITAL_RULE,
    schema_changes.drop_constraint_impact: schema_changes_sql.DROPPED_RULE_IMPACT,
    schema_changes.relaxation_plan: schema_changes_sql.RELAXATION_ORDER,
    schema_changes.replace_domain_constraints: schema_changes_sql.STORED_AND_INCOMING_VALUES,
    checks.check_not_null: checks_sql.MISSING_VALUES,
    checks.check_length: checks_sql.LENGTH_VIOLATIONS,
    checks.check_primary_key: checks_sql.KEY_CONFLICTS,
    checks.check_foreign_key: checks_sql.UNKNOWN_COUNTRIES,
    checks.check_domain_rules: checks_sql.DISALLOWED_VALUES,
    checks.check_gender: checks_sql.INVALID_GENDERS,
    checks.check_marital_status: checks_sql.INVALID_MARITAL_STATUSES,
    checks.check_income_level: checks_sql.INVALID_INCOME_LEVELS,
    checks.check_credit_limit: checks_sql.INVALID_CREDIT_LIMITS,
    checks.check_birth_year: checks_sql.INVALID_BIRTH_YEARS,
    checks.check_email: checks_sql.INVALID_EMAILS,
    checks.check_business_rules: checks_sql.BUSINESS_RULE_FLAGS,
    checks.check_birth_year_today: checks_sql.OUT_OF_RANGE_BIRTH_YEARS,
    checks.check_channel_class: checks_sql.INVALID_CHANNELS,
    checks.check_stored_dimensions: checks_sql.STORED_VIOLATIONS,
    checks.conform_types: checks_sql.CONVERTED_UPDATES,
    quality.violation_report: quality_sql.VIOLATIONS_PER_RULE,
    quality.violation_patterns: quality_sql.VIOLATION_PATTERNS,
    quality.violation_examples: quality_sql.RECENT_VIOLATIONS,
    quality.daily_quality_trend: quality_sql.DAILY_VIOLATION_RATES,
    quality.repair_quarantined_rows: quality_sql.REPAIRED_ROWS,
    profiles.profile_channel_classes: profiles_sql.NUMBERED_CHANNEL_CLASSES,
    profiles.profile_customer_domains: profiles_sql.CODED_VALUES,
    profiles.profile_customer_columns: profiles_sql.COLUMN_PROFILES,
    profiles.collation_collisions: profiles_sql.NORMALIZATION_COLLISIONS,
    profiles.country_conflicts: profiles_sql.CONFLICTING_COUNTRIES,
    profiles.domain_drift: profiles_sql.WEEKLY_DRIFT,
    profiles.discover_dependencies: profiles_sql.GEOGRAPHY_DEPENDENCIES,
    profiles.discover_candidate_keys: profiles_sql.CANDIDATE_KEYS,
    reconciliation.source_join_audit: reconciliation_sql.JOIN_AUDIT,
    reconciliation.gender_precedence_audit: reconciliation_sql.GENDER_PAIRS,
    reconciliation.reconcile_customers: reconciliation_sql.CUSTOMER_DIFFERENCES,
    reconciliation.reconcile_control_totals: reconciliation_sql.CONTROL_TOTALS,
    derived.extract_income_bands: derived_sql.INCOME_BANDS,
    derived.geography_rollup: derived_sql.GEOGRAPHY_TOTALS,
    identity.duplicate_customer_pairs: identity_sql.FUZZY_NAME_MATCHES,
    identity.customer_identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    identity.golden_customer_records: identity_sql.GOLDEN_RECORDS,
    streams.stream_validate_customers: streams_sql.ROUTED_ROWS,
    streams.stream_upsert_customers: streams_sql.CURRENT_CUSTOMERS,
    streams.stream_country_dimension: streams_sql.COUNTRY_VARIANTS,
    streams.stream_violation_windows: streams_sql.HOURLY_QUALITY,
    streams.stream_key_guard: streams_sql.INSERT_OUTCOMES,
    streams.stream_join_demographics: streams_sql.ROWS_WITH_DEMOGRAPHICS,
    inspection.core_extract: inspection_sql.CORE_EXTRACT,
    inspection.offered_channels: inspection_sql.SOURCE_CHANNELS,
    inspection.offered_countries: inspection_sql.SOURCE_COUNTRIES,
    inspection.joined_extracts: inspection_sql.JOINED_EXTRACTS,
    inspection.channel_classes: inspection_sql.CHANNEL_CLASSES,
    inspection.channels_by_class: inspection_sql.CHANNELS_BY_CLASS,
    inspection.rows_with_listed_gender: inspection_sql.ROWS_WITH_LISTED_GENDER,
    inspection.rows_without_gender: inspection_sql.ROWS_WITHOUT_GENDER,
    inspection.rows_with_allowed_gender: inspection_sql.ROWS_WITH_ALLOWED_GENDER,
    inspection.rows_with_credit_limit: inspection_sql.ROWS_WITH_CREDIT_LIMIT,
    inspection.rows_with_possible_birth_year: inspection_sql.ROWS_WITH_VALID_BIRTH_YEAR,
    inspection.rows_with_email: inspection_sql.ROWS_WITH_EMAIL,
    inspection.merged_genders: inspection_sql.MERGED_GENDERS,
    inspection.rows_born_in_future: inspection_sql.ROWS_BORN_IN_FUTURE,
    inspection.ages_at_change: inspection_sql.AGES_AT_CHANGE,
}

# Jobs that use a different execution strategy on large or skewed tables.
SIZE_DEPENDENT_JOBS = [
    loads.load_customer,
    appends.append_new_customers,
    appends.append_customer_batches,
    appends.append_with_quarantine,
    merges.upsert_customers,
    merges.customer_history,
    maintenance.enforce_referential_actions,
    country_changes.update_cascade,
    identity.duplicate_customer_pairs,
    identity.golden_customer_records,
    streams.stream_upsert_customers,
    streams.stream_key_guard,
    streams.stream_join_demographics,
]

CASES = [
    *(
        (job, tables)
        for tables in ("sample", "awkward", "empty")
        for job in REFERENCE_SQL_BY_JOB
    ),
    *((job, "awkward_as_if_large") for job in SIZE_DEPENDENT_JOBS),
]


@pytest.fixture(scope="module")
def results(
    request, spark, data_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since each spends most of its time in single-threaded query planning."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    inputs = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward": (spark, awkward_dir),
        "empty": (spark, empty_dir),
        "awkward_as_if_large": (large_data_session, awkward_dir),
    }

    def run_case(job, tables):
        session, source_dir = inputs[tables]
        return job(session, source_dir).toArrow(), query(
            source_dir, REFERENCE_SQL_BY_JOB[job]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(results, job, tables):
    assert_same_rows(*results[job, tables].result())
