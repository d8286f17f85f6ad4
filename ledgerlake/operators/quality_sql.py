"""Reference SQL (DuckDB dialect) for the data checks and reconciliations."""

from ledgerlake.operators.model_sql import over_models
from ledgerlake.settings import SOURCE_COLUMNS

CHECK_SILVER_NOT_NULL_SQL = over_models(
    """
SELECT DISTINCT txn_id, column_name FROM (
  SELECT txn_id, unnest([
    CASE WHEN txn_id IS NULL THEN 'txn_id' END,
    CASE WHEN event_ts IS NULL THEN 'event_ts' END,
    CASE WHEN event_date IS NULL THEN 'event_date' END,
    CASE WHEN txn_type IS NULL THEN 'txn_type' END,
    CASE WHEN amount_eur IS NULL THEN 'amount_eur' END,
    CASE WHEN sender_key IS NULL THEN 'sender_key' END,
    CASE WHEN is_fraud IS NULL THEN 'is_fraud' END,
    CASE WHEN is_flagged IS NULL THEN 'is_flagged' END]) AS column_name
  FROM silver)
WHERE column_name IS NOT NULL"""
)


def _dupes(table_name: str, source: str, key: str) -> str:
    return (
        f"SELECT '{table_name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS n FROM {source} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1"
    )


CHECK_UNIQUE_KEYS_SQL = over_models(
    "\nUNION ALL\n".join(
        [
            _dupes("transactions", "silver", "txn_id"),
            _dupes("fact_transactions", "fact", "txn_id"),
            _dupes("dim_date", "dim_date", "date_key"),
            _dupes("dim_txn_type", "dim_txn_type", "txn_type"),
            _dupes("agg_daily_fraud", "agg_daily_fraud", "event_date"),
            _dupes("agg_rule_performance", "agg_rule_performance", "week_start"),
            _dupes("rpt_suspicious_transactions", "suspicious_report", "txn_id"),
        ]
    )
)


def _outside(table_name: str, source: str, column: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{table_name}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS n FROM {source} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}) GROUP BY {column}"
    )


CHECK_ACCEPTED_VALUES_SQL = over_models(
    "\nUNION ALL\n".join(
        [
            _outside("transactions", "silver", "txn_type", ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")),
            _outside("transactions", "silver", "receiver_type", ("customer", "merchant")),
            _outside("fx_rates", "fx", "quote_currency", ("USD", "GBP")),
            _outside("dim_txn_type", "dim_txn_type", "direction", ("in", "out")),
            _outside("fact_transactions", "fact", "rule_outcome", ("caught", "missed", "false_alarm", "clean")),
        ]
    )
)

CHECK_AMOUNT_RANGE_SQL = over_models(
    """
SELECT txn_id, txn_type, amount_eur, 'min' AS rule FROM silver WHERE amount_eur < 0
UNION ALL
SELECT txn_id, txn_type, amount_eur, 'max' AS rule FROM silver
WHERE amount_eur > 10000000.00 AND (txn_type <> 'TRANSFER' OR txn_type IS NULL)"""
)

CHECK_FX_RATE_FLOOR_SQL = over_models(
    """
SELECT rate_date, quote_currency, rate, 'min' AS rule FROM fx WHERE rate < 0.000001
UNION ALL
SELECT rate_date, quote_currency, rate, 'rate_null' AS rule FROM fx WHERE rate IS NULL
UNION ALL
SELECT rate_date, quote_currency, rate, 'not_null' AS rule FROM fx WHERE rate_date IS NULL OR is_filled IS NULL"""
)

CHECK_FACT_RELATIONSHIPS_SQL = over_models(
    """
SELECT 'event_date' AS column_name, CAST(event_date AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM fact WHERE event_date IS NOT NULL AND event_date NOT IN (SELECT date_key FROM dim_date)
GROUP BY event_date
UNION ALL
SELECT 'txn_type' AS column_name, txn_type AS value, CAST(count(*) AS BIGINT) AS n
FROM fact WHERE txn_type IS NOT NULL AND txn_type NOT IN (SELECT txn_type FROM dim_txn_type)
GROUP BY txn_type"""
)

CHECK_FX_GRAIN_SQL = over_models(
    """
SELECT rate_date, quote_currency, CAST(count(*) AS BIGINT) AS n FROM fx
GROUP BY rate_date, quote_currency HAVING count(*) > 1"""
)

RECONCILE_ROW_COUNT_SQL = over_models(
    """
SELECT * FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM txn_raw) AS bronze_rows,
         (SELECT CAST(count(*) AS BIGINT) FROM silver) AS silver_rows)
WHERE bronze_rows <> silver_rows"""
)

RECONCILE_FACT_TO_SILVER_SQL = over_models(
    """
SELECT * FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM silver) AS silver_rows,
         (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows,
         (SELECT CAST(sum(amount_eur) AS DECIMAL(28,2)) FROM silver) AS silver_eur,
         (SELECT CAST(sum(amount_eur) AS DECIMAL(28,2)) FROM fact) AS fact_eur)
WHERE silver_rows <> fact_rows OR silver_eur IS DISTINCT FROM fact_eur"""
)

RECONCILE_AGGREGATES_SQL = over_models(
    """
SELECT 'agg_daily_by_type' AS report, f.n AS fact_rows, a.n AS report_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS eur,
             CAST(sum(amount_usd) AS DECIMAL(28,2)) AS usd, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud
      FROM fact) f,
     (SELECT CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS n, CAST(sum(txn_value_eur) AS DECIMAL(28,2)) AS eur,
             CAST(sum(txn_value_usd) AS DECIMAL(28,2)) AS usd, CAST(coalesce(sum(fraud_count), 0) AS BIGINT) AS fraud
      FROM agg_daily_by_type) a
WHERE f.n IS DISTINCT FROM a.n OR f.eur IS DISTINCT FROM a.eur OR f.usd IS DISTINCT FROM a.usd
   OR f.fraud IS DISTINCT FROM a.fraud
UNION ALL
SELECT 'agg_daily_fraud', f.n, a.n
FROM (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud FROM fact) f,
     (SELECT CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS n, CAST(coalesce(sum(fraud_count), 0) AS BIGINT) AS fraud
      FROM agg_daily_fraud) a
WHERE f.n IS DISTINCT FROM a.n OR f.fraud IS DISTINCT FROM a.fraud
UNION ALL
SELECT 'agg_rule_performance', f.n, a.n
FROM (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud FROM fact) f,
     (SELECT CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS n, CAST(coalesce(sum(caught + missed), 0) AS BIGINT) AS fraud
      FROM agg_rule_performance) a
WHERE f.n IS DISTINCT FROM a.n OR f.fraud IS DISTINCT FROM a.fraud"""
)

CHECK_FX_COVERAGE_SQL = over_models(
    """
SELECT d.event_date, c.quote_currency
FROM (SELECT DISTINCT event_date FROM silver WHERE event_date IS NOT NULL) d CROSS JOIN fx_currencies c
WHERE NOT EXISTS (SELECT 1 FROM fx WHERE fx.rate_date = d.event_date AND fx.quote_currency = c.quote_currency
                  AND fx.rate IS NOT NULL)"""
)

CHECK_FLAG_RULE_SQL = over_models(
    """
SELECT txn_id, txn_type, amount_eur FROM silver
WHERE is_flagged AND (txn_type <> 'TRANSFER' OR amount_eur <= 200000)"""
)


def _nulls(table_name: str, source: str, *columns: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{table_name}' AS table_name, '{c}' AS column_name, count(*) AS n FROM {source} WHERE {c} IS NULL" for c in columns)


CHECK_GOLD_NOT_NULL_SQL = over_models(
    "SELECT * FROM ("
    + "\nUNION ALL\n".join(
        [
            _nulls("dim_date", "dim_date", "date_key"),
            _nulls("dim_txn_type", "dim_txn_type", "txn_type"),
            _nulls("fact_transactions", "fact", "txn_id", "event_date", "eur_usd_rate", "amount_usd"),
            _nulls("agg_daily_fraud", "agg_daily_fraud", "event_date"),
            _nulls("agg_rule_performance", "agg_rule_performance", "week_start"),
            _nulls("rpt_suspicious_transactions", "suspicious_report", "txn_id", "sender_customer_id"),
        ]
    )
    + ") WHERE n > 0"
)

_SOURCE = ", ".join(SOURCE_COLUMNS)

RESENT_TRANSACTIONS_SQL = f"""
WITH landed AS (SELECT DISTINCT {_SOURCE}, _source_row, _source_file, _source_sha256, _ingested_at FROM txn_raw),
placed AS (
  SELECT *, first_value(_source_sha256) OVER w AS first_sha, first_value(_source_file) OVER w AS first_file
  FROM landed WINDOW w AS (PARTITION BY {_SOURCE} ORDER BY _ingested_at, _source_sha256))
SELECT sha256(_source_sha256 || ':' || CAST(_source_row AS VARCHAR)) AS txn_id,
       CAST(TIMESTAMP '2025-01-01 00:00:00' + (CAST(step AS INTEGER) - 1) * INTERVAL 1 HOUR AS DATE) AS event_date,
       first_file, _source_file AS resent_file, CAST(amount AS DECIMAL(18,2)) AS amount_eur
FROM placed WHERE _source_sha256 <> first_sha"""
