"""Per-customer activity on masked keys, for engineers who must not see real IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings


def customer_activity_daily(silver: DataFrame) -> DataFrame:
    """Per masked customer key and day: transactions and EUR sent and received.

    Each row feeds its sender side and, for customer receivers, its receiver
    side through one explode, so both sides share a single partially
    aggregated shuffle; a very active customer costs one partial row per task.
    """
    sides = F.array(
        F.struct(F.col("sender_key").alias("customer_key"), F.lit(True).alias("sent")),
        F.when(
            F.col("receiver_type") == F.lit("customer"),
            F.struct(F.col("receiver_key").alias("customer_key"), F.lit(False).alias("sent")),
        ),
    )
    legs = silver.select("event_date", "amount_eur", F.explode(sides).alias("s")).where(
        F.col("s").isNotNull() & F.col("s.customer_key").isNotNull()
    )
    sent = F.col("s.sent")
    return legs.groupBy(F.col("s.customer_key").alias("customer_key"), "event_date").agg(
        F.count_if(sent).alias("sent_count"),
        F.coalesce(F.sum(F.when(sent, F.col("amount_eur"))), F.lit(0)).cast(settings.MONEY_TOTAL).alias("sent_eur"),
        F.count_if(~sent).alias("received_count"),
        F.coalesce(F.sum(F.when(~sent, F.col("amount_eur"))), F.lit(0)).cast(settings.MONEY_TOTAL).alias("received_eur"),
    )
