"""Transaction fact: silver rows with the day's EUR-USD rate, the USD amount and the rule outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.session import bounded_broadcast

FACT_COLUMNS = (
    "txn_id",
    "event_ts",
    "event_date",
    "txn_type",
    "amount_eur",
    "eur_usd_rate",
    "amount_usd",
    "is_fraud",
    "is_flagged",
    "rule_outcome",
    "balance_mismatch",
    "sender_key",
    "receiver_key",
    "receiver_type",
)


def rule_outcome(is_fraud: Column, is_flagged: Column) -> Column:
    """First match wins: fraud and flagged 'caught', fraud 'missed', flagged 'false_alarm', else 'clean'."""
    return (
        F.when(is_fraud & is_flagged, F.lit("caught"))
        .when(is_fraud, F.lit("missed"))
        .when(is_flagged, F.lit("false_alarm"))
        .otherwise(F.lit("clean"))
    )


def daily_rate(fx: DataFrame, quote: str = settings.CONVERSION_CURRENCY) -> DataFrame:
    """The dense rates of one quote currency, keyed by event_date, size-checked for broadcast.

    Its size is one row per calendar day of the rate table (per loaded copy),
    independent of the transaction volume.
    """
    rates = fx.where(F.col("quote_currency") == F.lit(quote)).select(
        F.col("rate_date").alias("event_date"), F.col("rate").alias("fx_rate")
    )
    return bounded_broadcast(rates)


def convert_currency(txns: DataFrame, fx: DataFrame, quote: str = settings.CONVERSION_CURRENCY) -> DataFrame:
    """Left-join the day's rate and convert each amount, rounded to the cent half away from zero.

    A day without a rate keeps its rows with a NULL rate and amount.  The rate
    side is broadcast, so the transaction side is never shuffled.
    """
    return txns.join(daily_rate(fx, quote), "event_date", "left").withColumn(
        "converted", F.round(F.col("amount_eur") * F.col("fx_rate"), 2).cast(settings.MONEY)
    )


def fact_transactions(silver: DataFrame, fx: DataFrame) -> DataFrame:
    """Build the fact: one row per silver row and matching USD rate row; balances and lineage dropped."""
    converted = convert_currency(silver, fx, settings.CONVERSION_CURRENCY)
    return converted.select(
        "txn_id",
        "event_ts",
        "event_date",
        "txn_type",
        "amount_eur",
        F.col("fx_rate").cast(settings.RATE).alias("eur_usd_rate"),
        F.col("converted").alias("amount_usd"),
        "is_fraud",
        "is_flagged",
        rule_outcome(F.col("is_fraud"), F.col("is_flagged")).alias("rule_outcome"),
        "balance_mismatch",
        "sender_key",
        "receiver_key",
        "receiver_type",
    )
