"""Reference SQL (DuckDB dialect) for the table builds, over the landed tables as views.

Each constant is a complete query stating what one build returns, written
independently of the DataFrame code so that tests can compare the two.
They use the development salt and the default time anchor.
"""


def percent_sql(num: str, den: str, places: int) -> str:
    """100 * num / den rounded half away from zero, computed on whole cents in integers."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST("
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({n}) * {10 ** (places + 2)} + abs({d})) // (2 * abs({d}))) "
        f"AS DOUBLE) / {float(10 ** places)} END)"
    )


SILVER_CTE = """
silver AS (
  SELECT
    sha256(_source_sha256 || ':' || CAST(_source_row AS VARCHAR)) AS txn_id,
    TIMESTAMP '2025-01-01 00:00:00' + (CAST(step AS INTEGER) - 1) * INTERVAL 1 HOUR AS event_ts,
    CAST(TIMESTAMP '2025-01-01 00:00:00' + (CAST(step AS INTEGER) - 1) * INTERVAL 1 HOUR AS DATE) AS event_date,
    type AS txn_type,
    CAST(amount AS DECIMAL(18,2)) AS amount_eur,
    sha256('dev-only-salt' || nameOrig) AS sender_key,
    CASE WHEN starts_with(nameDest, 'M') THEN nameDest ELSE sha256('dev-only-salt' || nameDest) END AS receiver_key,
    CASE WHEN starts_with(nameDest, 'M') THEN 'merchant' ELSE 'customer' END AS receiver_type,
    CAST(oldbalanceOrg AS DECIMAL(18,2)) AS sender_balance_before,
    CAST(newbalanceOrig AS DECIMAL(18,2)) AS sender_balance_after,
    CAST(oldbalanceDest AS DECIMAL(18,2)) AS receiver_balance_before,
    CAST(newbalanceDest AS DECIMAL(18,2)) AS receiver_balance_after,
    coalesce(isFraud = '1', false) AS is_fraud,
    coalesce(isFlaggedFraud = '1', false) AS is_flagged,
    CASE WHEN type = 'CASH_IN'
         THEN CAST(oldbalanceOrg AS DECIMAL(18,2)) + CAST(amount AS DECIMAL(18,2)) <> CAST(newbalanceOrig AS DECIMAL(18,2))
         ELSE CAST(oldbalanceOrg AS DECIMAL(18,2)) - CAST(amount AS DECIMAL(18,2)) <> CAST(newbalanceOrig AS DECIMAL(18,2))
    END AS balance_mismatch,
    _source_file, _source_sha256, _source_row, _ingested_at
  FROM txn_raw
)"""

FX_CTE = """
fx_currencies AS (SELECT * FROM (VALUES ('USD'), ('GBP')) AS c(quote_currency)),
fx_published AS (
  SELECT CAST(b.rate_date AS DATE) AS rate_date, c.quote_currency,
         CAST(json_extract_string(b.rates_json, '$.' || c.quote_currency) AS DECIMAL(18,8)) AS rate,
         b._ingested_at
  FROM fx_bronze b CROSS JOIN fx_currencies c
),
fx_days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS rate_date
  FROM (SELECT min(rate_date) AS lo, max(rate_date) AS hi FROM fx_published)
),
fx_day_rate AS (
  SELECT rate_date, quote_currency,
         arg_max(rate, _ingested_at) FILTER (WHERE rate IS NOT NULL) AS day_rate
  FROM fx_published GROUP BY rate_date, quote_currency
),
fx_carried AS (
  SELECT d.rate_date, c.quote_currency,
         (SELECT arg_max(r.day_rate, r.rate_date) FROM fx_day_rate r
           WHERE r.quote_currency = c.quote_currency AND r.rate_date <= d.rate_date
             AND r.day_rate IS NOT NULL) AS carried_rate
  FROM fx_days d CROSS JOIN fx_currencies c
),
fx AS (
  SELECT k.rate_date, 'EUR' AS base_currency, k.quote_currency,
         CAST(coalesce(p.rate, k.carried_rate) AS DECIMAL(18,8)) AS rate,
         p.rate IS NULL AS is_filled
  FROM fx_carried k
  LEFT JOIN fx_published p ON p.rate_date = k.rate_date AND p.quote_currency = k.quote_currency
)"""

FACT_CTE = """
fact AS (
  SELECT s.txn_id, s.event_ts, s.event_date, s.txn_type, s.amount_eur,
         r.rate AS eur_usd_rate,
         CAST(round(CAST(s.amount_eur AS DECIMAL(38,2)) * r.rate, 2) AS DECIMAL(18,2)) AS amount_usd,
         s.is_fraud, s.is_flagged,
         CASE WHEN s.is_fraud AND s.is_flagged THEN 'caught'
              WHEN s.is_fraud THEN 'missed'
              WHEN s.is_flagged THEN 'false_alarm'
              ELSE 'clean' END AS rule_outcome,
         s.balance_mismatch, s.sender_key, s.receiver_key, s.receiver_type
  FROM silver s
  LEFT JOIN (SELECT rate_date, rate FROM fx WHERE quote_currency = 'USD') r ON r.rate_date = s.event_date
)"""

CUSTOMER_MAP_CTE = """
cmap AS (
  SELECT sha256('dev-only-salt' || customer_id) AS customer_key, customer_id
  FROM (SELECT nameOrig AS customer_id FROM txn_raw WHERE nameOrig IS NOT NULL
        UNION
        SELECT nameDest FROM txn_raw WHERE starts_with(nameDest, 'C'))
)"""

DIM_DATE_CTE = """
dim_date AS (
  SELECT d AS date_key,
         CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS iso_week,
         CAST(date_trunc('week', d) AS DATE) AS week_start,
         CAST(isodow(d) AS INTEGER) AS day_of_week,
         strftime(d, '%A') AS day_name,
         isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
        FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM silver))
)"""

DIM_TXN_TYPE_CTE = """
dim_txn_type AS (
  SELECT txn_type, direction, CAST(can_be_fraud AS BOOLEAN) AS can_be_fraud, description FROM txn_types
)"""

AGG_DAILY_BY_TYPE_CTE = f"""
agg_daily_by_type AS (
  SELECT event_date, txn_type, txn_count, txn_value_eur, txn_value_usd, fraud_count, fraud_value_eur,
         {percent_sql('fraud_count', 'txn_count', 4)} AS fraud_rate_count_pct,
         {percent_sql('fraud_value_eur', 'txn_value_eur', 4)} AS fraud_rate_value_pct
  FROM (
    SELECT event_date, txn_type,
           CAST(count(*) AS BIGINT) AS txn_count,
           CAST(sum(amount_eur) AS DECIMAL(28,2)) AS txn_value_eur,
           CAST(sum(amount_usd) AS DECIMAL(28,2)) AS txn_value_usd,
           CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
           CAST(coalesce(sum(amount_eur) FILTER (WHERE is_fraud), 0) AS DECIMAL(28,2)) AS fraud_value_eur
    FROM fact GROUP BY event_date, txn_type)
)"""

AGG_DAILY_FRAUD_CTE = f"""
agg_daily_fraud AS (
  SELECT event_date, txn_count, fraud_count, flagged_count,
         {percent_sql('fraud_count', 'txn_count', 4)} AS fraud_rate_count_pct,
         fraud_value_attempted_eur, fraud_value_lost_eur, fraud_value_lost_usd
  FROM (
    SELECT event_date,
           CAST(count(*) AS BIGINT) AS txn_count,
           CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
           CAST(count(*) FILTER (WHERE is_flagged) AS BIGINT) AS flagged_count,
           CAST(coalesce(sum(amount_eur) FILTER (WHERE is_fraud), 0) AS DECIMAL(28,2)) AS fraud_value_attempted_eur,
           CAST(coalesce(sum(amount_eur) FILTER (WHERE is_fraud AND NOT is_flagged), 0) AS DECIMAL(28,2)) AS fraud_value_lost_eur,
           CAST(coalesce(sum(amount_usd) FILTER (WHERE is_fraud AND NOT is_flagged), 0) AS DECIMAL(28,2)) AS fraud_value_lost_usd
    FROM fact GROUP BY event_date)
)"""

AGG_RULE_PERFORMANCE_CTE = f"""
agg_rule_performance AS (
  SELECT week_start, caught, missed, false_alarms, total_fraud, txn_count,
         {percent_sql('caught', 'caught + missed', 2)} AS catch_rate_pct,
         {percent_sql('caught', 'caught + false_alarms', 2)} AS precision_pct
  FROM (
    SELECT d.week_start,
           CAST(count(*) FILTER (WHERE f.rule_outcome = 'caught') AS BIGINT) AS caught,
           CAST(count(*) FILTER (WHERE f.rule_outcome = 'missed') AS BIGINT) AS missed,
           CAST(count(*) FILTER (WHERE f.rule_outcome = 'false_alarm') AS BIGINT) AS false_alarms,
           CAST(count(*) FILTER (WHERE f.is_fraud) AS BIGINT) AS total_fraud,
           CAST(count(*) AS BIGINT) AS txn_count
    FROM fact f JOIN dim_date d ON d.date_key = f.event_date
    GROUP BY d.week_start)
)"""

SUSPICIOUS_REPORT_CTE = """
suspicious_report AS (
  SELECT f.event_date + 1 AS review_date, f.event_ts, f.txn_id, f.txn_type, f.amount_eur, f.amount_usd,
         f.rule_outcome, s.customer_id AS sender_customer_id,
         coalesce(r.customer_id, f.receiver_key) AS receiver_id, f.receiver_type,
         CAST(row_number() OVER (PARTITION BY f.event_date
                                 ORDER BY f.amount_eur DESC, f.txn_id, f.eur_usd_rate NULLS FIRST) AS BIGINT)
           AS review_rank
  FROM fact f
  LEFT JOIN cmap s ON s.customer_key = f.sender_key
  LEFT JOIN cmap r ON r.customer_key = f.receiver_key
  WHERE f.is_flagged OR f.is_fraud
)"""

ALL_MODELS_CTE = ",".join(
    [
        SILVER_CTE,
        FX_CTE,
        FACT_CTE,
        CUSTOMER_MAP_CTE,
        DIM_DATE_CTE,
        DIM_TXN_TYPE_CTE,
        AGG_DAILY_BY_TYPE_CTE,
        AGG_DAILY_FRAUD_CTE,
        AGG_RULE_PERFORMANCE_CTE,
        SUSPICIOUS_REPORT_CTE,
    ]
)


def over_models(select: str) -> str:
    """A query over all model tables (DuckDB inlines and prunes the unused CTEs)."""
    return f"WITH {ALL_MODELS_CTE}\n{select}"


SILVER_TRANSACTIONS_SQL = over_models("SELECT * FROM silver")
SILVER_FX_RATES_SQL = over_models("SELECT * FROM fx")
CUSTOMER_MAP_SQL = over_models("SELECT * FROM cmap")
DIM_DATE_SQL = over_models("SELECT * FROM dim_date")
DIM_TXN_TYPE_SQL = over_models("SELECT * FROM dim_txn_type")
FACT_TRANSACTIONS_SQL = over_models("SELECT * FROM fact")
AGG_DAILY_BY_TYPE_SQL = over_models("SELECT * FROM agg_daily_by_type")
AGG_DAILY_FRAUD_SQL = over_models("SELECT * FROM agg_daily_fraud")
AGG_RULE_PERFORMANCE_SQL = over_models("SELECT * FROM agg_rule_performance")
SUSPICIOUS_REPORT_SQL = over_models("SELECT * FROM suspicious_report")

FX_RATE_GAPS_SQL = over_models(
    """
SELECT d.rate_date, c.quote_currency,
       (SELECT arg_max(r.day_rate, r.rate_date) FROM fx_day_rate r
         WHERE r.quote_currency = c.quote_currency AND r.rate_date <= d.rate_date AND r.day_rate IS NOT NULL) AS rate,
       (SELECT max(r.rate_date) FROM fx_day_rate r
         WHERE r.quote_currency = c.quote_currency AND r.rate_date <= d.rate_date AND r.day_rate IS NOT NULL) AS source_date,
       CAST(d.rate_date - (SELECT max(r.rate_date) FROM fx_day_rate r
         WHERE r.quote_currency = c.quote_currency AND r.rate_date <= d.rate_date AND r.day_rate IS NOT NULL) AS INTEGER)
         AS gap_days
FROM fx_days d CROSS JOIN fx_currencies c
WHERE NOT EXISTS (SELECT 1 FROM fx_published p
                  WHERE p.rate_date = d.rate_date AND p.quote_currency = c.quote_currency AND p.rate IS NOT NULL)"""
)

CUSTOMER_ACTIVITY_DAILY_SQL = over_models(
    """
SELECT customer_key, event_date,
       CAST(count(*) FILTER (WHERE sent) AS BIGINT) AS sent_count,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE sent), 0) AS DECIMAL(28,2)) AS sent_eur,
       CAST(count(*) FILTER (WHERE NOT sent) AS BIGINT) AS received_count,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE NOT sent), 0) AS DECIMAL(28,2)) AS received_eur
FROM (SELECT sender_key AS customer_key, event_date, amount_eur, true AS sent FROM silver WHERE sender_key IS NOT NULL
      UNION ALL
      SELECT receiver_key, event_date, amount_eur, false FROM silver
      WHERE receiver_type = 'customer' AND receiver_key IS NOT NULL)
GROUP BY customer_key, event_date"""
)
