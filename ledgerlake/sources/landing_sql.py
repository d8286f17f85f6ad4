"""Reference SQL (DuckDB dialect) for the landing queries that read the landed tables directly."""

LOAD_MANIFEST_SQL = """
WITH d AS (
  SELECT _source_sha256,
         strftime(CAST(TIMESTAMP '2025-01-01 00:00:00' + (CAST(step AS INTEGER) - 1) * INTERVAL 1 HOUR AS DATE),
                  '%Y-%m-%d') AS day,
         CAST(count(*) AS BIGINT) AS n, min(_source_file) AS f, min(_ingested_at) AS t
  FROM txn_raw GROUP BY 1, 2)
SELECT _source_sha256 AS source_sha256, min(f) AS source_file, min(t) AS ingested_at,
       CAST(sum(n) AS BIGINT) AS total_rows,
       map_from_entries(list({'k': day, 'v': n} ORDER BY day)) AS partitions
FROM d GROUP BY _source_sha256"""

FX_HIGH_WATERMARK_SQL = """
SELECT max(CAST(rate_date AS DATE)) AS watermark,
       coalesce(max(CAST(rate_date AS DATE)) + 1, DATE '2024-12-23') AS next_start
FROM fx_bronze"""

SAMPLE_EXTRACT_SQL = """
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
       newbalanceDest, isFraud, isFlaggedFraud
FROM txn_raw WHERE TRY_CAST(step AS INTEGER) <= 24"""

# Raw rate rows of every landed response: one per (response, date key) inside the
# requested range, each date's object re-serialised with its keys sorted.
FX_PAYLOAD_ROWS_CTE = """
fx_p AS (
  SELECT response_id, request_url, CAST(requested_start AS DATE) AS rs, CAST(requested_end AS DATE) AS re,
         received_at, json_extract_string(body, '$.base') AS base, json_extract(body, '$.rates') AS rates
  FROM fx_payloads),
fx_d AS (SELECT fx_p.*, unnest(json_keys(rates)) AS k FROM fx_p WHERE rates IS NOT NULL),
fx_o AS (SELECT fx_d.*, json_extract(rates, '$."' || k || '"') AS obj FROM fx_d),
fx_c AS (SELECT fx_o.*, unnest(json_keys(obj)) AS ccy FROM fx_o),
fx_rows AS (
  SELECT response_id, CAST(k AS DATE) AS rate_date, base AS base_currency,
         '{' || string_agg('"' || ccy || '":' ||
                           CAST(CAST(json_extract_string(obj, '$."' || ccy || '"') AS DOUBLE) AS VARCHAR),
                           ',' ORDER BY ccy) || '}' AS rates_json,
         request_url AS _source_url, received_at AS _ingested_at
  FROM fx_c WHERE CAST(k AS DATE) BETWEEN rs AND re
  GROUP BY response_id, k, base, request_url, received_at)"""

FX_PAYLOAD_TO_ROWS_SQL = f"""
WITH {FX_PAYLOAD_ROWS_CTE}
SELECT response_id, rate_date, base_currency, rates_json, _source_url, _ingested_at FROM fx_rows"""


def fx_latest_rows_sql(start_sql: str, end_sql: str) -> str:
    """The latest-received row per date within [start, end] (SQL expressions)."""
    return f"""
WITH {FX_PAYLOAD_ROWS_CTE}
SELECT rate_date, base_currency, rates_json, _source_url, response_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rate_date ORDER BY _ingested_at DESC, response_id DESC) AS rn
  FROM fx_rows WHERE rate_date BETWEEN {start_sql} AND {end_sql})
WHERE rn = 1"""
