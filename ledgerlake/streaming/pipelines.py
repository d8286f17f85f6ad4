"""Streaming front ends of the lake.

* `start_transaction_ingest` watches a landing folder and lands each new file
  through the batch loader inside `foreachBatch`.  The file source tracks
  paths; the loader's content-hash manifests make a replayed batch or a
  file delivered twice under two names land once.
* `start_daily_fraud` keeps the daily fraud figures as a streaming
  aggregate (one state row per day; late rows update their own day) and
  rewrites the small result table after every micro-batch.
* `start_suspicious_feed` appends each flagged or fraudulent row to the
  Risk feed as soon as it arrives.

All three run with `availableNow` triggers by default and keep their
progress in a checkpoint folder, so a stopped query resumes where it ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import settings
from ledgerlake.functions import surrogate_txn_id
from ledgerlake.operators import fact as fact_ops
from ledgerlake.operators import marts, silver
from ledgerlake.sources import txn_ingest

RAW_SCHEMA = (
    ", ".join(f"{c} string" for c in settings.SOURCE_COLUMNS)
    + ", _source_row bigint, _source_file string, _source_sha256 string, _ingested_at timestamp"
)

# Size of the export files that one micro-batch lands (a larger file is a batch of its own).
BYTES_PER_BATCH = 2 << 30


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_transaction_ingest(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    manifest_path: str,
    checkpoint: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Land new export files as they arrive, exactly once per file content.

    Every micro-batch has a fixed cost, so waiting files are taken by size, not
    by number: many small files then need no more batches than a few large ones.
    """
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(landing)
        .select("path")
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        # Zero-length files never reach a micro-batch; list them with each batch.
        # Their content hash makes every later pick-up a skip.
        paths = [r["path"] for r in batch.collect()] + txn_ingest.empty_files(landing)
        if paths:
            txn_ingest.ingest_transactions(
                spark, paths, bronze_path, manifest_path, dt.datetime.now(dt.timezone.utc)
            )

    writer = arrivals.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def raw_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Raw transaction rows read as a stream of Parquet files, oldest first."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def start_daily_fraud(
    spark: SparkSession,
    rows: DataFrame,
    fx: DataFrame,
    target: str,
    checkpoint: str,
    salt: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain the daily fraud table from streaming raw rows and the static FX rates."""
    facts = fact_ops.fact_transactions(silver.silver_transactions(rows, salt), fx)
    daily = marts.agg_daily_fraud(facts)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


FEED_COLUMNS = ("txn_id", "review_date", "txn_type", "amount_eur", "rule_outcome", "sender_customer_id")


def suspicious_feed(rows: DataFrame) -> DataFrame:
    """Flagged or fraudulent rows with review day, outcome and real sender ID; row-local, no joins."""
    typed = silver.step_to_event_time(silver.cast_transactions(rows))
    suspicious = typed.where(F.col("is_flagged") | F.col("is_fraud"))
    return suspicious.select(
        surrogate_txn_id().alias("txn_id"),
        F.date_add("event_date", 1).alias("review_date"),
        "txn_type",
        "amount_eur",
        fact_ops.rule_outcome(F.col("is_fraud"), F.col("is_flagged")).alias("rule_outcome"),
        F.col("sender_id").alias("sender_customer_id"),
    )


def start_suspicious_feed(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Append every flagged or fraudulent row to the Risk feed (Parquet file sink, exactly once)."""
    writer = (
        suspicious_feed(rows)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()
