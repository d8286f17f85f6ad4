"""Reference SQL (DuckDB dialect) for the dashboard queries, over the default date range."""

from ledgerlake.operators.model_sql import over_models

IN_RANGE = (
    "BETWEEN (SELECT min(date_key) FROM dim_date) AND (SELECT max(date_key) FROM dim_date)"
)


def ratio_sql(num: str, den: str) -> str:
    """Unrounded 100 * num / den as a double from whole cents; NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(CAST(({num}) * 100 AS HUGEINT) * 100 AS DOUBLE) / CAST(CAST(({den}) * 100 AS HUGEINT) AS DOUBLE) END)"
    )


def millions_sql(x: str) -> str:
    return f"(CAST(CAST(({x}) * 100 AS HUGEINT) AS DOUBLE) / 100000000.0)"


RISK_KPIS_SQL = over_models(
    f"""
SELECT caught, missed, false_alarms, caught + missed AS fraud_count, lost_eur,
       {ratio_sql('caught', 'caught + missed')} AS catch_rate_pct,
       {ratio_sql('caught', 'caught + false_alarms')} AS precision_pct
FROM (SELECT CAST(count(*) FILTER (WHERE rule_outcome = 'caught') AS BIGINT) AS caught,
             CAST(count(*) FILTER (WHERE rule_outcome = 'missed') AS BIGINT) AS missed,
             CAST(count(*) FILTER (WHERE rule_outcome = 'false_alarm') AS BIGINT) AS false_alarms,
             CAST(coalesce(sum(amount_eur) FILTER (WHERE rule_outcome = 'missed'), 0) AS DECIMAL(28,2)) AS lost_eur
      FROM fact WHERE event_date {IN_RANGE})"""
)

_FRAUD_RATES = f"""
SELECT a.txn_type,
       {ratio_sql('sum(a.fraud_count)', 'sum(a.txn_count)')} AS by_count_pct,
       {ratio_sql('sum(a.fraud_value_eur)', 'sum(a.txn_value_eur)')} AS by_value_pct
FROM agg_daily_by_type a JOIN dim_txn_type d ON d.txn_type = a.txn_type AND d.can_be_fraud
WHERE a.event_date {IN_RANGE}
GROUP BY a.txn_type"""

FRAUD_RATE_BY_TYPE_SQL = over_models(_FRAUD_RATES + "\nORDER BY a.txn_type DESC")

UNPIVOT_FRAUD_RATES_SQL = over_models(
    f"""
SELECT txn_type, 'By count' AS measure, by_count_pct AS fraud_rate_pct FROM ({_FRAUD_RATES})
UNION ALL
SELECT txn_type, 'By value' AS measure, by_value_pct AS fraud_rate_pct FROM ({_FRAUD_RATES})"""
)

FINANCE_KPIS_SQL = over_models(
    f"""
SELECT CAST(coalesce((SELECT sum(txn_count) FROM agg_daily_by_type WHERE event_date {IN_RANGE}), 0) AS BIGINT) AS txn_count,
       CAST(coalesce((SELECT sum(txn_value_eur) FROM agg_daily_by_type WHERE event_date {IN_RANGE}), 0) AS DECIMAL(28,2)) AS value_eur,
       CAST(coalesce((SELECT sum(txn_value_usd) FROM agg_daily_by_type WHERE event_date {IN_RANGE}), 0) AS DECIMAL(28,2)) AS value_usd,
       CAST(coalesce((SELECT sum(fraud_value_lost_eur) FROM agg_daily_fraud WHERE event_date {IN_RANGE}), 0) AS DECIMAL(28,2)) AS lost_eur"""
)

MONTHLY_SUMMARY_SQL = over_models(
    f"""
SELECT strftime(event_date, '%Y-%m') AS month, txn_type,
       CAST(sum(txn_count) AS BIGINT) AS txn_count,
       CAST(sum(txn_value_eur) AS DECIMAL(28,2)) AS value_eur,
       CAST(sum(txn_value_usd) AS DECIMAL(28,2)) AS value_usd,
       CAST(sum(fraud_count) AS BIGINT) AS fraud_count,
       CAST(sum(fraud_value_eur) AS DECIMAL(28,2)) AS fraud_value_eur
FROM agg_daily_by_type WHERE event_date {IN_RANGE}
GROUP BY 1, 2
ORDER BY month, value_eur DESC NULLS LAST, txn_type"""
)

EXPORT_MONTHLY_SUMMARY_CSV_SQL = MONTHLY_SUMMARY_SQL

DATE_BOUNDS_FRESHNESS_SQL = over_models(
    """
SELECT (SELECT min(date_key) FROM dim_date) AS first_day,
       (SELECT max(date_key) FROM dim_date) AS last_day,
       (SELECT max(event_date) FROM fact) AS latest_data_day"""
)

WEEKLY_RULE_SERIES_SQL = over_models(
    """
SELECT week_start, caught, missed, false_alarms, catch_rate_pct, precision_pct
FROM agg_rule_performance ORDER BY week_start"""
)

DAILY_FRAUD_SERIES_SQL = over_models(
    f"""
SELECT event_date, fraud_count, {millions_sql('fraud_value_lost_eur')} AS fraud_value_lost_eur_m
FROM agg_daily_fraud WHERE event_date {IN_RANGE} ORDER BY event_date"""
)

_VOLUME_EUR_M = f"""
SELECT event_date, txn_type, {millions_sql('txn_value_eur')} AS value
FROM agg_daily_by_type WHERE event_date {IN_RANGE}"""

DAILY_VOLUME_SERIES_SQL = over_models(_VOLUME_EUR_M + "\nORDER BY event_date, txn_type")

PIVOT_DAILY_VOLUME_SQL = over_models(
    f"""
SELECT event_date,
       max(value) FILTER (WHERE txn_type = 'PAYMENT') AS PAYMENT,
       max(value) FILTER (WHERE txn_type = 'TRANSFER') AS TRANSFER,
       max(value) FILTER (WHERE txn_type = 'CASH_OUT') AS CASH_OUT,
       max(value) FILTER (WHERE txn_type = 'CASH_IN') AS CASH_IN,
       max(value) FILTER (WHERE txn_type = 'DEBIT') AS DEBIT
FROM ({_VOLUME_EUR_M}) GROUP BY event_date"""
)

REVIEW_DATES_SQL = over_models(
    "SELECT DISTINCT review_date FROM suspicious_report ORDER BY review_date DESC"
)

MORNING_REVIEW_LIST_SQL = over_models(
    """
SELECT review_rank, event_ts, txn_type, amount_eur, amount_usd, rule_outcome,
       sender_customer_id, receiver_id, receiver_type
FROM suspicious_report
WHERE review_date = (SELECT max(review_date) FROM suspicious_report)
ORDER BY review_rank"""
)
