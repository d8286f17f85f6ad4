"""Dashboard jobs of the Risk, Finance and Operations pages.

The Risk and Finance jobs take a folder of landed tables, from which they
build what they show, or the lake's `Published` tables, from which they only
read.  Date-range parameters default to the calendar dimension's first and last
day.  The page views return every panel of a page together as
(panel, row) pairs, each row as JSON text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import audit, incidents, reports
from ledgerlake.plans.models import Models
from ledgerlake.plans.published import Published
from ledgerlake.sources import tables
from ledgerlake.sources.lake import Lake


def _models(spark: SparkSession, folder: str | Models) -> Models:
    return folder if isinstance(folder, Models) else Models(spark, folder)


def _bounds(m: Models, start, end) -> tuple[dt.date, dt.date]:
    if start is not None and end is not None:
        return start, end
    lo, hi = m.date_bounds()
    return (start if start is not None else lo), (end if end is not None else hi)


def risk_kpis(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """Risk headline figures for a date range."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    return reports.risk_kpis(m.fact, s, e)


def fraud_rate_by_type(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """Fraud rate by count and value for the types that can be fraud."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    return reports.fraud_rate_by_type(m.agg_daily_by_type, m.dim_txn_type, s, e)


def unpivot_fraud_rates(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """By-type fraud rates in long form for charting."""
    return reports.unpivot_fraud_rates(fraud_rate_by_type(spark, folder, start, end))


def finance_kpis(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """Finance headline totals for a date range."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    return reports.finance_kpis(m.agg_daily_by_type, m.agg_daily_fraud, s, e)


def monthly_summary(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """Monthly totals per transaction type."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    return reports.monthly_summary(m.agg_daily_by_type, s, e)


def export_monthly_summary_csv(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """Write the monthly summary as a CSV folder with a header and return the rows read back."""
    from ledgerlake.sources.files import export_csv

    summary = monthly_summary(spark, folder, start, end)
    target = Lake.for_run(spark, "monthly_summary_export").root + "/exports/monthly_summary"
    return export_csv(summary, target)


def date_bounds_freshness(spark: SparkSession, folder: str | Models) -> DataFrame:
    """Selectable date range of the dashboards and the latest day with data."""
    m = _models(spark, folder)
    return reports.date_bounds_freshness(m.dim_date, m.fact)


def weekly_rule_series(spark: SparkSession, folder: str | Models) -> DataFrame:
    """Weekly rule outcomes and rates for the catch-rate chart."""
    return reports.weekly_rule_series(_models(spark, folder).agg_rule_performance)


def daily_fraud_series(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """Daily fraud count and EUR lost in millions."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    return reports.daily_fraud_series(m.agg_daily_fraud, s, e)


def daily_volume_series(
    spark: SparkSession, folder: str | Models, measure: str = "eur_m", start=None, end=None
) -> DataFrame:
    """Daily volume per type in one measure."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    return reports.daily_volume_series(m.agg_daily_by_type, measure, s, e)


def pivot_daily_volume(
    spark: SparkSession, folder: str | Models, measure: str = "eur_m", start=None, end=None
) -> DataFrame:
    """Daily volume with one column per transaction type."""
    return reports.pivot_daily_volume(daily_volume_series(spark, folder, measure, start, end))


def _stored_report(spark: SparkSession, folder: str | Models) -> DataFrame:
    m = _models(spark, folder)
    if isinstance(m, Published):
        return m.suspicious_report
    return Lake.for_run(spark, "suspicious_report").materialize(
        m.suspicious_report, "pii", "rpt_suspicious_transactions"
    )


def review_dates(spark: SparkSession, folder: str | Models) -> DataFrame:
    """Distinct review dates, newest first."""
    return reports.review_dates(_models(spark, folder).suspicious_report)


def latest_review_date(report: DataFrame):
    """The newest review date of a report (the page's default selection), or None."""
    row = report.agg(F.max("review_date").alias("d")).first()
    return row["d"] if row else None


def morning_review_list(spark: SparkSession, folder: str | Models, review_date=None) -> DataFrame:
    """One review day's suspicious transactions in rank order; defaults to the newest day."""
    report = _stored_report(spark, folder)
    day = review_date if review_date is not None else latest_review_date(report)
    return reports.morning_review_list(report, day if day is not None else "1900-01-01")


def _panels(parts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in parts.items():
        p = df.select(F.lit(name).alias("panel"), F.to_json(F.struct("*")).alias("row"))
        out = p if out is None else out.unionByName(p)
    return out


def risk_dashboard_view(spark: SparkSession, folder: str | Models, start=None, end=None) -> DataFrame:
    """The Risk page: headline figures, rates by type, weekly series, daily series and review list."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    report = _stored_report(spark, folder)
    day = latest_review_date(report)
    rates = reports.fraud_rate_by_type(m.agg_daily_by_type, m.dim_txn_type, s, e)
    return _panels(
        {
            "kpis": reports.risk_kpis(m.fact, s, e),
            "fraud_rate_by_type": reports.unpivot_fraud_rates(rates),
            "weekly_rule_series": reports.weekly_rule_series(m.agg_rule_performance),
            "daily_fraud_series": reports.daily_fraud_series(m.agg_daily_fraud, s, e),
            "morning_review_list": reports.morning_review_list(report, day or "1900-01-01"),
        }
    )


def finance_dashboard_view(spark: SparkSession, folder: str | Models, start=None, end=None, measure="eur_m") -> DataFrame:
    """The Finance page: headline totals, daily volume by type and the monthly summary."""
    m = _models(spark, folder)
    s, e = _bounds(m, start, end)
    series = reports.daily_volume_series(m.agg_daily_by_type, measure, s, e)
    return _panels(
        {
            "kpis": reports.finance_kpis(m.agg_daily_by_type, m.agg_daily_fraud, s, e),
            "daily_volume": reports.pivot_daily_volume(series),
            "monthly_summary": reports.monthly_summary(m.agg_daily_by_type, s, e),
        }
    )


# Operations page -------------------------------------------------------------


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most recent whole-run rows."""
    return audit.recent_runs(tables.run_log(spark, folder), 50)


def last_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest run status plus the latest success among the last 50 runs."""
    return audit.last_run_status(tables.run_log(spark, folder), 50)


def latest_run_id(run_log: DataFrame):
    """The run the operations page selects first: the newest whole run, or None."""
    row = audit.recent_runs(run_log, 1).first()
    return row["run_id"] if row else None


def run_steps(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """One run's steps in start order; defaults to the newest run."""
    log = tables.run_log(spark, folder)
    rid = run_id if run_id is not None else latest_run_id(log)
    return audit.run_steps(log, rid if rid is not None else "")


def recent_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten latest log rows of any step."""
    return audit.recent_log_entries(tables.run_log(spark, folder), 10)


def operations_dashboard_view(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The Operations page: last run status, recent runs and the chosen run's steps."""
    log = tables.run_log(spark, folder)
    rid = run_id if run_id is not None else latest_run_id(log)
    return _panels(
        {
            "last_run_status": audit.last_run_status(log, 50),
            "recent_runs": audit.recent_runs(log, 50),
            "run_steps": audit.run_steps(log, rid if rid is not None else ""),
        }
    )


def summarise_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per-build counts per status, failure lines and warning lines."""
    return audit.summarise_check_results(tables.check_results(spark, folder))


def alert_events(spark: SparkSession, folder: str) -> DataFrame:
    """The alert stream derived from the run log and the check results."""
    return audit.alert_events(tables.run_log(spark, folder), tables.check_results(spark, folder))


def failure_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of the nightly run as incidents; each raises one critical alert, kept with the run's lake."""
    found = incidents.failure_incidents(tables.run_log(spark, folder))
    raise_incident_alerts(Lake.for_run(spark, "failure_incidents"), found)
    return found


def raise_incident_alerts(lake: Lake, found: DataFrame) -> None:
    """Add an alert to the lake's `ops` for each incident that has none yet; repeated calls add nothing."""
    known = lake.read("ops", "incident_alerts", audit.ALERT_SCHEMA) if lake.exists("ops", "incident_alerts") else lake.spark.createDataFrame([], audit.ALERT_SCHEMA)
    lake.append(incidents.incident_alerts(found, known).coalesce(1), "ops", "incident_alerts")
