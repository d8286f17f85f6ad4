"""Silver transactions: typed, time-stamped and pseudonymised raw rows.

One output row per raw row; nothing is dropped.  Every step is a narrow
projection, so the whole build is a single scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions import event_ts_from_step, mask_id, money, surrogate_txn_id

SILVER_COLUMNS = (
    "txn_id",
    "event_ts",
    "event_date",
    "txn_type",
    "amount_eur",
    "sender_key",
    "receiver_key",
    "receiver_type",
    "sender_balance_before",
    "sender_balance_after",
    "receiver_balance_before",
    "receiver_balance_after",
    "is_fraud",
    "is_flagged",
    "balance_mismatch",
    "_source_file",
    "_source_sha256",
    "_source_row",
    "_ingested_at",
)


def _flag(c: str) -> Column:
    """A label is true only for the exact text '1'; anything else, NULL included, is false."""
    return F.coalesce(F.col(c) == F.lit("1"), F.lit(False))


def cast_transactions(raw: DataFrame) -> DataFrame:
    """Rename and cast the export columns: step to int, money to decimal(18,2), labels to boolean."""
    return raw.select(
        F.col("step").cast("int").alias("step"),
        F.col("type").alias("txn_type"),
        money("amount").alias("amount_eur"),
        F.col("nameOrig").alias("sender_id"),
        F.col("nameDest").alias("receiver_id"),
        money("oldbalanceOrg").alias("sender_balance_before"),
        money("newbalanceOrig").alias("sender_balance_after"),
        money("oldbalanceDest").alias("receiver_balance_before"),
        money("newbalanceDest").alias("receiver_balance_after"),
        _flag("isFraud").alias("is_fraud"),
        _flag("isFlaggedFraud").alias("is_flagged"),
        *[F.col(c) for c in settings.LINEAGE_COLUMNS],
    )


def step_to_event_time(df: DataFrame, anchor: str = settings.TIME_ANCHOR) -> DataFrame:
    """event_ts = anchor + (step - 1) hours; event_date is its day."""
    ts = event_ts_from_step("step", anchor)
    return df.withColumn("event_ts", ts).withColumn("event_date", F.to_date(ts))


def mask_ids(df: DataFrame, columns: list[str], salt: str) -> DataFrame:
    """Replace each named ID column by its salted SHA-256 hex."""
    return df.withColumns({c: mask_id(c, salt) for c in columns})


def classify_receiver(df: DataFrame, salt: str, column: str = "receiver_id") -> DataFrame:
    """receiver_key and receiver_type: an `M...` merchant stays readable, anything else is a masked customer."""
    is_merchant = F.coalesce(F.col(column).startswith("M"), F.lit(False))
    return df.withColumns(
        {
            "receiver_key": F.when(is_merchant, F.col(column)).otherwise(mask_id(column, salt)),
            "receiver_type": F.when(is_merchant, F.lit("merchant")).otherwise(F.lit("customer")),
        }
    )


def balance_mismatch(
    txn_type: Column, before: Column, amount: Column, after: Column
) -> Column:
    """Exact check of the sender balance: CASH_IN adds the amount, every other type subtracts it."""
    return F.when(txn_type == F.lit(settings.CREDIT_TYPE), (before + amount) != after).otherwise(
        (before - amount) != after
    )


def silver_transactions(
    raw: DataFrame, salt: str, anchor: str = settings.TIME_ANCHOR
) -> DataFrame:
    """Build silver transactions from the raw table (all-text columns plus lineage).

    txn_id hashes the file hash and row number, senders are always masked,
    merchant receivers (`M...`) stay readable and any other receiver is masked.
    """
    typed = classify_receiver(step_to_event_time(cast_transactions(raw), anchor), salt)
    typed = mask_ids(typed.withColumn("sender_key", F.col("sender_id")), ["sender_key"], salt)
    return typed.select(
        surrogate_txn_id().alias("txn_id"),
        "event_ts",
        "event_date",
        "txn_type",
        "amount_eur",
        "sender_key",
        "receiver_key",
        "receiver_type",
        "sender_balance_before",
        "sender_balance_after",
        "receiver_balance_before",
        "receiver_balance_after",
        "is_fraud",
        "is_flagged",
        balance_mismatch(
            F.col("txn_type"),
            F.col("sender_balance_before"),
            F.col("amount_eur"),
            F.col("sender_balance_after"),
        ).alias("balance_mismatch"),
        "_source_file",
        "_source_sha256",
        "_source_row",
        "_ingested_at",
    )
