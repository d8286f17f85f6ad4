"""Checks, dashboard and operations queries agree with their reference SQL."""

import pytest
from support import assert_same_rows, data_dir

from ledgerlake.operators import audit_sql, quality_sql, reports_sql
from ledgerlake.plans import checks, dashboards, landing
from ledgerlake.sources import landing_sql

CASES = [
    (checks.check_silver_not_null, quality_sql.CHECK_SILVER_NOT_NULL_SQL, False),
    (checks.check_unique_keys, quality_sql.CHECK_UNIQUE_KEYS_SQL, False),
    (checks.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL, False),
    (checks.check_amount_range, quality_sql.CHECK_AMOUNT_RANGE_SQL, False),
    (checks.check_fx_rate_floor, quality_sql.CHECK_FX_RATE_FLOOR_SQL, False),
    (checks.check_fact_relationships, quality_sql.CHECK_FACT_RELATIONSHIPS_SQL, False),
    (checks.check_fx_grain, quality_sql.CHECK_FX_GRAIN_SQL, False),
    (checks.reconcile_row_count, quality_sql.RECONCILE_ROW_COUNT_SQL, False),
    (checks.reconcile_fact_to_silver, quality_sql.RECONCILE_FACT_TO_SILVER_SQL, False),
    (checks.reconcile_aggregates, quality_sql.RECONCILE_AGGREGATES_SQL, False),
    (checks.check_fx_coverage, quality_sql.CHECK_FX_COVERAGE_SQL, False),
    (checks.check_flag_rule, quality_sql.CHECK_FLAG_RULE_SQL, False),
    (checks.check_gold_not_null, quality_sql.CHECK_GOLD_NOT_NULL_SQL, False),
    (checks.find_resent_transactions, quality_sql.RESENT_TRANSACTIONS_SQL, False),
    (dashboards.risk_kpis, reports_sql.RISK_KPIS_SQL, False),
    (dashboards.fraud_rate_by_type, reports_sql.FRAUD_RATE_BY_TYPE_SQL, True),
    (dashboards.unpivot_fraud_rates, reports_sql.UNPIVOT_FRAUD_RATES_SQL, False),
    (dashboards.finance_kpis, reports_sql.FINANCE_KPIS_SQL, False),
    (dashboards.monthly_summary, reports_sql.MONTHLY_SUMMARY_SQL, True),
    (dashboards.export_monthly_summary_csv, reports_sql.EXPORT_MONTHLY_SUMMARY_CSV_SQL, True),
    (dashboards.date_bounds_freshness, reports_sql.DATE_BOUNDS_FRESHNESS_SQL, False),
    (dashboards.weekly_rule_series, reports_sql.WEEKLY_RULE_SERIES_SQL, True),
    (dashboards.daily_fraud_series, reports_sql.DAILY_FRAUD_SERIES_SQL, True),
    (dashboards.daily_volume_series, reports_sql.DAILY_VOLUME_SERIES_SQL, True),
    (dashboards.pivot_daily_volume, reports_sql.PIVOT_DAILY_VOLUME_SQL, False),
    (dashboards.review_dates, reports_sql.REVIEW_DATES_SQL, True),
    (dashboards.morning_review_list, reports_sql.MORNING_REVIEW_LIST_SQL, True),
    (dashboards.recent_runs, audit_sql.RECENT_RUNS_SQL, True),
    (dashboards.last_run_status, audit_sql.LAST_RUN_STATUS_SQL, False),
    (dashboards.run_steps, audit_sql.RUN_STEPS_SQL, True),
    (dashboards.recent_log_entries, audit_sql.RECENT_LOG_ENTRIES_SQL, False),
    (dashboards.summarise_check_results, audit_sql.SUMMARISE_CHECK_RESULTS_SQL, False),
    (dashboards.alert_events, audit_sql.ALERT_EVENTS_SQL, False),
    (dashboards.failure_incidents, audit_sql.FAILURE_INCIDENTS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, scale, job, sql, ordered):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)


LANDING_CASES = [
    (landing.load_manifest, landing_sql.LOAD_MANIFEST_SQL),
    (landing.fx_high_watermark, landing_sql.FX_HIGH_WATERMARK_SQL),
    (landing.sample_extract, landing_sql.SAMPLE_EXTRACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", LANDING_CASES, ids=[c[0].__name__ for c in LANDING_CASES])
def test_landing_query_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)
