"""Transactions that a later file delivers again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.columns import event_date_from_step, money, surrogate_txn_id
from ledgerlake.session import bounded_broadcast, keep


def resent_transactions(raw: DataFrame, anchor: str = settings.TIME_ANCHOR) -> DataFrame:
    """txn_id, event_date, first_file, resent_file and amount_eur of each row whose transaction came in an earlier file.

    Rows are the same transaction if all source columns are equal as text.  The
    first file is the one loaded first, then the one with the smaller hash;
    equal rows within it are transactions of their own.  Rows landed twice with
    one lineage count once.
    """
    columns = [*settings.SOURCE_COLUMNS]
    rows = raw.select(*columns, *settings.LINEAGE_COLUMNS, F.xxhash64(*columns).alias("_hash"))
    # Hashes that repeat find the few candidates, so that only these rows are shuffled whole.
    repeated = rows.groupBy("_hash").count().where("count > 1").select("_hash")
    candidates = rows.join(bounded_broadcast(repeated), "_hash", "left_semi")
    shared = keep(candidates.dropDuplicates(["_source_sha256", "_source_row"]))
    first = shared.groupBy("_hash", *columns).agg(F.min(F.struct("_ingested_at", "_source_sha256", "_source_file")).alias("first"))
    same = reduce(Column.__and__, (F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in columns), F.col("r._hash") == F.col("f._hash"))
    again = shared.alias("r").join(first.alias("f"), same).where("r._source_sha256 <> f.first._source_sha256")
    return again.select(
        surrogate_txn_id("r._source_sha256", "r._source_row").alias("txn_id"),
        event_date_from_step(F.col("r.step").cast("int"), anchor).alias("event_date"),
        F.col("f.first._source_file").alias("first_file"),
        F.col("r._source_file").alias("resent_file"),
        money("r.amount").alias("amount_eur"),
    )
