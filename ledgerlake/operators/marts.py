"""Gold aggregates and the suspicious-transaction report.

The aggregates are one-pass conditional hash aggregates: each task combines
its rows per key before the shuffle, so a day or type holding a third of the
rows still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions import exact_percent, week_start
from ledgerlake.operators.privacy import unmask_ids
from ledgerlake.operators.ranking import rank_within_groups


def _total(c) -> F.Column:
    return c.cast(settings.MONEY_TOTAL)


def _zero_if_null(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(settings.MONEY_TOTAL)


def agg_daily_by_type(fact: DataFrame) -> DataFrame:
    """Per day and type: count, EUR and USD value, fraud count and value, fraud rates in percent (4 places)."""
    fraud = F.col("is_fraud")
    agg = fact.groupBy("event_date", "txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _total(F.sum("amount_eur")).alias("txn_value_eur"),
        _total(F.sum("amount_usd")).alias("txn_value_usd"),
        F.count_if(fraud).alias("fraud_count"),
        _zero_if_null(F.sum(F.when(fraud, F.col("amount_eur")))).alias("fraud_value_eur"),
    )
    return agg.select(
        "event_date",
        "txn_type",
        "txn_count",
        "txn_value_eur",
        "txn_value_usd",
        "fraud_count",
        "fraud_value_eur",
        exact_percent("fraud_count", "txn_count", 4).alias("fraud_rate_count_pct"),
        exact_percent("fraud_value_eur", "txn_value_eur", 4).alias("fraud_rate_value_pct"),
    )


def agg_daily_fraud(fact: DataFrame) -> DataFrame:
    """Per day: counts, fraud rate (4 places), value attempted, value lost in EUR and USD (0 if none)."""
    fraud = F.col("is_fraud")
    lost = fraud & ~F.col("is_flagged")
    agg = fact.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(fraud).alias("fraud_count"),
        F.count_if(F.col("is_flagged")).alias("flagged_count"),
        _zero_if_null(F.sum(F.when(fraud, F.col("amount_eur")))).alias("fraud_value_attempted_eur"),
        _zero_if_null(F.sum(F.when(lost, F.col("amount_eur")))).alias("fraud_value_lost_eur"),
        _zero_if_null(F.sum(F.when(lost, F.col("amount_usd")))).alias("fraud_value_lost_usd"),
    )
    return agg.select(
        "event_date",
        "txn_count",
        "fraud_count",
        "flagged_count",
        exact_percent("fraud_count", "txn_count", 4).alias("fraud_rate_count_pct"),
        "fraud_value_attempted_eur",
        "fraud_value_lost_eur",
        "fraud_value_lost_usd",
    )


def agg_rule_performance(fact: DataFrame) -> DataFrame:
    """Per Monday-start week: rule outcomes, catch rate and precision in percent (2 places).

    The week comes straight from the event date; the calendar dimension spans
    every fact date, so joining it would add a shuffle and change nothing.
    """
    outcome = F.col("rule_outcome")
    agg = fact.groupBy(week_start("event_date").alias("week_start")).agg(
        F.count_if(outcome == "caught").alias("caught"),
        F.count_if(outcome == "missed").alias("missed"),
        F.count_if(outcome == "false_alarm").alias("false_alarms"),
        F.count_if(F.col("is_fraud")).alias("total_fraud"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    return agg.select(
        "week_start",
        "caught",
        "missed",
        "false_alarms",
        "total_fraud",
        "txn_count",
        exact_percent("caught", F.col("caught") + F.col("missed"), 2).alias("catch_rate_pct"),
        exact_percent("caught", F.col("caught") + F.col("false_alarms"), 2).alias("precision_pct"),
    )


def suspicious_transactions(fact: DataFrame) -> DataFrame:
    """Flagged or fraudulent fact rows of every day."""
    return fact.where(F.col("is_flagged") | F.col("is_fraud"))


def review_rank(rows: DataFrame) -> DataFrame:
    """review_rank = 1, 2, ... within each event day by EUR amount descending, then txn_id."""
    return rank_within_groups(
        rows, "event_date", [F.col("amount_eur").desc_nulls_last(), F.col("txn_id").asc()], "review_rank"
    )


def rpt_suspicious_transactions(fact: DataFrame, cmap: DataFrame) -> DataFrame:
    """Risk's review list: suspicious rows with real IDs, ranked by EUR amount within each day.

    The filter runs first, so the unmasking joins and the ranking only see
    the suspicious rows.  review_date is the day after the event.
    """
    rows = unmask_ids(suspicious_transactions(fact), cmap)
    ranked = review_rank(rows)
    return ranked.select(
        F.date_add("event_date", 1).alias("review_date"),
        "event_ts",
        "txn_id",
        "txn_type",
        "amount_eur",
        "amount_usd",
        "rule_outcome",
        "sender_customer_id",
        "receiver_id",
        "receiver_type",
        F.col("review_rank").cast("long").alias("review_rank"),
    )
