"""Restricted lookup from masked customer key back to the real customer ID, and its use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import mask_id
from ledgerlake.session import bounded_broadcast, keep


def customer_map(raw: DataFrame, salt: str) -> DataFrame:
    """Distinct senders and `C...` receivers as (customer_key, customer_id).

    IDs are de-duplicated before hashing (partial aggregation per task, so a
    hot sender costs nothing extra), and each distinct ID is hashed once.
    Merchants and receivers with another prefix are absent unless they send.
    """
    senders = raw.select(F.col("nameOrig").alias("customer_id"))
    receivers = raw.where(F.col("nameDest").startswith("C")).select(
        F.col("nameDest").alias("customer_id")
    )
    ids = senders.unionByName(receivers).where(F.col("customer_id").isNotNull()).distinct()
    return ids.select(mask_id("customer_id", salt).alias("customer_key"), "customer_id")


def unmask_ids(rows: DataFrame, cmap: DataFrame) -> DataFrame:
    """Restore real sender and receiver IDs on a (small) set of rows.

    The map is about as large as the fact, so it is never broadcast.  Instead
    the keys the rows need are collected into a size-checked broadcast set,
    the map is filtered against it in place (no shuffle of the map), and the
    much smaller matched part is joined back.  An unmatched receiver falls
    back to its key, which is how merchants stay readable.
    """
    # The rows are read three times (keys, size check, join); keep them once.
    rows = keep(rows)
    needed = (
        rows.select(F.col("sender_key").alias("customer_key"))
        .unionByName(rows.select(F.col("receiver_key").alias("customer_key")))
        .where(F.col("customer_key").isNotNull())
        .distinct()
    )
    matched = cmap.join(bounded_broadcast(needed), "customer_key", "left_semi")
    matched = bounded_broadcast(keep(matched))
    senders = matched.select(
        F.col("customer_key").alias("sender_key"), F.col("customer_id").alias("sender_customer_id")
    )
    receivers = matched.select(
        F.col("customer_key").alias("receiver_key"), F.col("customer_id").alias("receiver_customer_id")
    )
    return (
        rows.join(senders, "sender_key", "left")
        .join(receivers, "receiver_key", "left")
        .withColumn("receiver_id", F.coalesce("receiver_customer_id", "receiver_key"))
        .drop("receiver_customer_id")
    )
