"""Fraud labels that arrive long after their transaction, kept in one stored row per transaction.

A label says since when a transaction is known as fraud.  The earliest date
counts, so labels may come twice or in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import exact_percent
from ledgerlake.plans.refresh import in_days
from ledgerlake.sources.lake import Lake

TABLE = ("silver", "fraud_labels")
LABELS_SCHEMA = "txn_id string, is_flagged boolean, fraud_since date, event_date date"
# Labels are expected until this many days after the transaction.
LATEST_LABEL_DAYS = 60


def add_transactions(lake: Lake, silver: DataFrame) -> None:
    """Store transactions that have no label yet, each once, by day.  Days that are stored already are replaced."""
    rows = silver.select("txn_id", "is_flagged", F.lit(None).cast("date").alias("fraud_since"), "event_date").distinct()
    lake.replace_partitions(rows, *TABLE, "event_date")


def apply_labels(lake: Lake, labels: DataFrame) -> None:
    """Update the stored transactions that `labels` (txn_id, event_date, confirmed_on) name.

    Only the days that labels are about are read and stored again.  Labels of
    unknown transactions change nothing.
    """
    days = sorted(r["event_date"] for r in labels.select("event_date").where("event_date is not null").distinct().collect())
    first = labels.groupBy("event_date", "txn_id").agg(F.min("confirmed_on").alias("confirmed_on"))
    stored = in_days(lake.read(*TABLE, LABELS_SCHEMA), days)
    known = F.least("fraud_since", "confirmed_on").alias("fraud_since")
    updated = stored.join(first, ["event_date", "txn_id"], "left").select("txn_id", "is_flagged", known, "event_date")
    lake.replace_partitions(updated, *TABLE, "event_date")


def daily_fraud_known(lake: Lake, as_of: dt.date, latest_days: int = LATEST_LABEL_DAYS) -> DataFrame:
    """Per day the fraud known on `as_of`, what the source system's rule caught of it, and whether more labels may follow."""
    fraud = F.coalesce(F.col("fraud_since") <= F.lit(as_of), F.lit(False))
    days = lake.read(*TABLE, LABELS_SCHEMA).groupBy("event_date").agg(
        F.count("*").alias("txn_count"),
        F.count_if(fraud).alias("fraud_count"),
        F.count_if(fraud & F.col("is_flagged")).alias("caught"),
        F.count_if(fraud & ~F.col("is_flagged")).alias("missed"),
    )
    provisional = F.lit(as_of) < F.date_add("event_date", latest_days)
    return days.select("*", exact_percent("caught", "fraud_count", 2).alias("catch_rate_pct"), provisional.alias("provisional"))
