"""Dashboard queries of the Risk and Finance pages.

They read the small pre-aggregated gold tables (one row per day, or per day
and type) wherever they can, so a dashboard query never scans the fact unless
it needs row-level outcomes.  Date ranges are inclusive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings

DateLike = dt.date | str


def in_range(df: DataFrame, column: str, start: DateLike, end: DateLike) -> DataFrame:
    """Rows with start <= column <= end (a pushed-down filter on stored tables)."""
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _cents(c: Column) -> Column:
    return (c * F.lit(100)).cast("decimal(38,0)")


def ratio_percent(num: Column, den: Column) -> Column:
    """Unrounded 100 * num / den as a double, from whole cents; NULL when den is 0."""
    n = (_cents(num) * F.lit(100)).cast("double")
    d = _cents(den).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n / d)


def millions(c: Column) -> Column:
    """A money total in millions, as a double (from whole cents)."""
    return _cents(c).cast("double") / F.lit(1e8)


def risk_kpis(fact: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row for the range, also when empty: outcomes, fraud count, EUR lost, catch rate, precision."""
    rows = in_range(fact, "event_date", start, end)
    outcome = F.col("rule_outcome")
    agg = rows.agg(
        F.count_if(outcome == "caught").alias("caught"),
        F.count_if(outcome == "missed").alias("missed"),
        F.count_if(outcome == "false_alarm").alias("false_alarms"),
        F.coalesce(F.sum(F.when(outcome == "missed", F.col("amount_eur"))), F.lit(0))
        .cast(settings.MONEY_TOTAL)
        .alias("lost_eur"),
    )
    caught, missed, fa = F.col("caught"), F.col("missed"), F.col("false_alarms")
    return agg.select(
        "caught",
        "missed",
        "false_alarms",
        (caught + missed).alias("fraud_count"),
        "lost_eur",
        ratio_percent(caught, caught + missed).alias("catch_rate_pct"),
        ratio_percent(caught, caught + fa).alias("precision_pct"),
    )


def fraud_rate_by_type(
    daily_by_type: DataFrame, dim_txn_type: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Fraud rate by count and by value for types that can be fraud; type descending, unrounded."""
    fraud_types = dim_txn_type.where(F.col("can_be_fraud")).select("txn_type")
    rows = in_range(daily_by_type, "event_date", start, end).join(
        F.broadcast(fraud_types), "txn_type", "inner"
    )
    agg = rows.groupBy("txn_type").agg(
        F.sum("fraud_count").alias("f"),
        F.sum("txn_count").alias("n"),
        F.sum("fraud_value_eur").alias("fv"),
        F.sum("txn_value_eur").alias("v"),
    )
    return agg.select(
        "txn_type",
        ratio_percent(F.col("f"), F.col("n")).alias("by_count_pct"),
        ratio_percent(F.col("fv"), F.col("v")).alias("by_value_pct"),
    ).orderBy(F.col("txn_type").desc())


def unpivot_fraud_rates(rates: DataFrame) -> DataFrame:
    """Long form of the by-type rates: one row per type and measure, NULL rates kept."""
    return rates.select(
        "txn_type",
        F.col("by_count_pct").alias("By count"),
        F.col("by_value_pct").alias("By value"),
    ).unpivot("txn_type", ["By count", "By value"], "measure", "fraud_rate_pct")


def finance_kpis(
    daily_by_type: DataFrame, daily_fraud: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Range totals: count, EUR, USD and fraud value lost; an empty range gives 0 everywhere.

    Both inputs feed one aggregate through a union, so there is no join.
    """
    volume = in_range(daily_by_type, "event_date", start, end).select(
        F.col("txn_count").alias("txn_count"),
        F.col("txn_value_eur").alias("value_eur"),
        F.col("txn_value_usd").alias("value_usd"),
    )
    lost = in_range(daily_fraud, "event_date", start, end).select(
        F.col("fraud_value_lost_eur").alias("lost_eur")
    )
    both = volume.unionByName(lost, allowMissingColumns=True)
    return both.agg(
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce(F.sum("value_eur"), F.lit(0)).cast(settings.MONEY_TOTAL).alias("value_eur"),
        F.coalesce(F.sum("value_usd"), F.lit(0)).cast(settings.MONEY_TOTAL).alias("value_usd"),
        F.coalesce(F.sum("lost_eur"), F.lit(0)).cast(settings.MONEY_TOTAL).alias("lost_eur"),
    )


def monthly_summary(daily_by_type: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per YYYY-MM and type: sums of the daily columns; by month, EUR descending, then type."""
    rows = in_range(daily_by_type, "event_date", start, end)
    agg = rows.groupBy(F.date_format("event_date", "yyyy-MM").alias("month"), "txn_type").agg(
        F.sum("txn_count").cast("long").alias("txn_count"),
        F.sum("txn_value_eur").cast(settings.MONEY_TOTAL).alias("value_eur"),
        F.sum("txn_value_usd").cast(settings.MONEY_TOTAL).alias("value_usd"),
        F.sum("fraud_count").cast("long").alias("fraud_count"),
        F.sum("fraud_value_eur").cast(settings.MONEY_TOTAL).alias("fraud_value_eur"),
    )
    return agg.orderBy("month", F.col("value_eur").desc_nulls_last(), "txn_type")


def date_bounds_freshness(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """First and last selectable day, and the latest day with data, as one row.

    One aggregate over the union of both date columns; no join.
    """
    days = dim_date.select(F.col("date_key").alias("d"), F.lit(None).cast("date").alias("f"))
    data = fact.select(F.lit(None).cast("date").alias("d"), F.col("event_date").alias("f"))
    return days.unionByName(data).agg(
        F.min("d").alias("first_day"), F.max("d").alias("last_day"), F.max("f").alias("latest_data_day")
    )


def weekly_rule_series(rule_performance: DataFrame) -> DataFrame:
    """Weekly outcomes and rates in week order, over all weeks."""
    return rule_performance.select(
        "week_start", "caught", "missed", "false_alarms", "catch_rate_pct", "precision_pct"
    ).orderBy("week_start")


def daily_fraud_series(daily_fraud: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Daily fraud count and EUR lost in millions, in date order."""
    return (
        in_range(daily_fraud, "event_date", start, end)
        .select(
            "event_date",
            "fraud_count",
            millions(F.col("fraud_value_lost_eur")).alias("fraud_value_lost_eur_m"),
        )
        .orderBy("event_date")
    )


VOLUME_MEASURES = {
    "eur_m": lambda: millions(F.col("txn_value_eur")),
    "usd_m": lambda: millions(F.col("txn_value_usd")),
    "count": lambda: F.col("txn_count").cast("double"),
}


def daily_volume_series(
    daily_by_type: DataFrame, measure: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Day, type and one measure: 'eur_m', 'usd_m' (NULL stays NULL) or 'count', as a double."""
    if measure not in VOLUME_MEASURES:
        raise ValueError(f"measure must be one of {sorted(VOLUME_MEASURES)}")
    return (
        in_range(daily_by_type, "event_date", start, end)
        .select("event_date", "txn_type", VOLUME_MEASURES[measure]().alias("value"))
        .orderBy("event_date", "txn_type")
    )


def pivot_daily_volume(series: DataFrame, types: Sequence[str] = settings.TXN_TYPES) -> DataFrame:
    """One row per day and one column per listed type; other types get no column.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    return (
        series.groupBy("event_date")
        .pivot("txn_type", list(types))
        .agg(F.first("value"))
        .select("event_date", *[F.col(t).cast("double").alias(t) for t in types])
    )


def review_dates(report: DataFrame) -> DataFrame:
    """Distinct review dates of the suspicious report, newest first."""
    return report.select("review_date").distinct().orderBy(F.col("review_date").desc())


MORNING_REVIEW_COLUMNS = (
    "review_rank",
    "event_ts",
    "txn_type",
    "amount_eur",
    "amount_usd",
    "rule_outcome",
    "sender_customer_id",
    "receiver_id",
    "receiver_type",
)


def morning_review_list(report: DataFrame, review_date: DateLike) -> DataFrame:
    """Every suspicious transaction of one review day, in rank order, with no limit."""
    return (
        report.where(F.col("review_date") == F.lit(review_date).cast("date"))
        .select(*MORNING_REVIEW_COLUMNS)
        .orderBy("review_rank")
    )
