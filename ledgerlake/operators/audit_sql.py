"""Reference SQL (DuckDB dialect) for the operations-log queries."""

from ledgerlake.operators.audit import HINTS, OTHER_HINT

_RECENT = """
SELECT run_id, env, status, started_at, finished_at,
       CAST(round(CAST(CAST(duration_s AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE) AS duration_s,
       message, error_message
FROM (SELECT DISTINCT * FROM run_log WHERE step = 'pipeline')
ORDER BY finished_at DESC, run_id DESC
LIMIT 50"""

RECENT_RUNS_SQL = _RECENT

LAST_RUN_STATUS_SQL = f"""
WITH r AS ({_RECENT})
SELECT run_id, status, finished_at, duration_s, error_message,
       (SELECT max(finished_at) FROM r WHERE status = 'success') AS last_success_at
FROM r ORDER BY finished_at DESC, run_id DESC LIMIT 1"""

RUN_STEPS_SQL = """
WITH latest AS (
  SELECT run_id FROM (SELECT DISTINCT * FROM run_log WHERE step = 'pipeline')
  ORDER BY finished_at DESC, run_id DESC LIMIT 1)
SELECT step, status, started_at, finished_at, duration_s, rows_in, rows_out,
       coalesce(error_message, message) AS detail
FROM (SELECT DISTINCT * FROM run_log WHERE run_id = (SELECT run_id FROM latest))
ORDER BY started_at, step"""

RECENT_LOG_ENTRIES_SQL = """
SELECT run_id, pipeline, env, step, status, started_at, finished_at, duration_s, rows_in, rows_out,
       message, error_message
FROM run_log ORDER BY finished_at DESC, run_id DESC, step DESC LIMIT 10"""

_NAME = r"regexp_extract(unique_id, '^[^.]*\.[^.]*\.(.*)$', 1)"
_FAIL_LINE = f"{_NAME} || ': ' || coalesce(message, coalesce(CAST(failures AS VARCHAR), 'None') || ' failing rows')"
_WARN_LINE = f"{_NAME} || ': ' || coalesce(CAST(failures AS VARCHAR), 'None') || ' rows'"

SUMMARISE_CHECK_RESULTS_SQL = f"""
WITH counts AS (
  SELECT run_id, map_from_entries(list({{'k': status, 'v': n}} ORDER BY status)) AS counts
  FROM (SELECT run_id, status, CAST(count(*) AS BIGINT) AS n FROM check_results GROUP BY run_id, status)
  GROUP BY run_id),
lines AS (
  SELECT run_id,
         coalesce(list({_FAIL_LINE} ORDER BY unique_id) FILTER (WHERE status IN ('fail', 'error')),
                  CAST([] AS VARCHAR[])) AS failures,
         coalesce(list({_WARN_LINE} ORDER BY unique_id) FILTER (WHERE status = 'warn'),
                  CAST([] AS VARCHAR[])) AS warnings
  FROM check_results GROUP BY run_id)
SELECT c.run_id, c.counts, CAST(len(l.failures) AS BIGINT) AS n_failures, l.failures,
       l.failures[1:10] AS first_failures, l.warnings
FROM counts c JOIN lines l USING (run_id)"""

_HINTS = " ".join("WHEN '{}' THEN '{}'".format(step, text.replace("'", "''")) for step, text in HINTS.items()) + " ELSE '{}'".format(OTHER_HINT.replace("'", "''"))

ALERT_EVENTS_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM run_log),
runs AS (SELECT run_id, env, status, epoch_us(finished_at) - epoch_us(started_at) AS us FROM log WHERE step = 'pipeline'),
steps AS (SELECT * FROM log WHERE step <> 'pipeline'),
failed AS (
  SELECT run_id, arg_min({{'step': step, 'msg': error_message}}, started_at) AS f
  FROM steps WHERE status = 'failed' GROUP BY run_id),
lists AS (
  SELECT run_id,
         list(step ORDER BY started_at, step) FILTER (WHERE status = 'success') AS done,
         list(step ORDER BY started_at, step) AS all_steps
  FROM steps GROUP BY run_id)
SELECT r.run_id, 'critical' AS severity, r.env, f.f.step AS step, f.f.msg AS message,
       coalesce(l.done, CAST([] AS VARCHAR[])) AS completed,
       CASE f.f.step {_HINTS} END AS hint
FROM runs r LEFT JOIN failed f USING (run_id) LEFT JOIN lists l USING (run_id)
WHERE r.status = 'failed'
UNION ALL
SELECT c.run_id, 'warning', r.env, 'dbt_build', {_WARN_LINE.replace('unique_id', 'c.unique_id').replace('failures', 'c.failures')},
       CAST(NULL AS VARCHAR[]), CAST(NULL AS VARCHAR)
FROM check_results c JOIN runs r ON r.run_id = c.run_id
WHERE r.status = 'success' AND c.status = 'warn'
UNION ALL
SELECT r.run_id, 'info', r.env, CAST(NULL AS VARCHAR),
       printf('All %d steps completed in %ds.', len(coalesce(l.all_steps, CAST([] AS VARCHAR[]))),
              CAST(round_even(r.us / 1000000.0, 0) AS BIGINT)),
       coalesce(l.all_steps, CAST([] AS VARCHAR[])), CAST(NULL AS VARCHAR)
FROM runs r LEFT JOIN lists l USING (run_id)
WHERE r.status = 'success'"""

FAILURE_INCIDENTS_SQL = """
WITH log AS (SELECT DISTINCT * FROM run_log),
failed AS (
  SELECT run_id, arg_min(step, (started_at, step)) AS step FROM log WHERE step <> 'pipeline' AND status = 'failed' GROUP BY 1),
runs AS (
  SELECT r.run_id, r.env, r.status, r.finished_at, f.step, row_number() OVER (PARTITION BY r.env ORDER BY r.finished_at, r.run_id) AS nr
  FROM log r LEFT JOIN failed f USING (run_id) WHERE r.step = 'pipeline'),
-- Failures of one series have the same distance between their place among all runs and among those of their kind.
series AS (
  SELECT *, nr - row_number() OVER (PARTITION BY env, step ORDER BY nr) AS series FROM runs WHERE status = 'failed'),
found AS (
  SELECT env, step, arg_min(run_id, nr) AS first_run_id, arg_min(finished_at, nr) AS first_failed_at,
         arg_max(finished_at, nr) AS last_failed_at, count(*) AS failed_runs, max(nr) AS nr
  FROM series GROUP BY env, step, series)
SELECT f.env, f.step, first_run_id, first_failed_at, last_failed_at, failed_runs, ok.finished_at AS resolved_at
FROM found f ASOF LEFT JOIN (SELECT env, nr, finished_at FROM runs WHERE status = 'success') ok ON f.env = ok.env AND f.nr < ok.nr"""
