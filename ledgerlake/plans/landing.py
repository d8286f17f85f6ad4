"""Jobs over the landed tables that need no staged input: manifests, FX payload rows, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import session
from ledgerlake.sources import files, fx_ingest, tables, txn_ingest
from ledgerlake.sources.lake import Lake


def load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file load manifests rebuilt from the raw transaction table."""
    raw = tables.txn_raw(session.prepare(spark), folder)
    return txn_ingest.manifests_from_bronze(raw).select(
        "source_sha256", "source_file", "ingested_at", "total_rows", "partitions"
    )


def fx_payload_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One raw rate row per landed response and published date in its requested range."""
    return fx_ingest.payload_rows(tables.fx_payloads(session.prepare(spark), folder))


def fx_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The latest loaded rate date and the start of the next incremental load."""
    return fx_ingest.high_watermark(tables.fx_bronze(session.prepare(spark), folder))


def sample_extract(spark: SparkSession, folder: str, max_step: int = 24) -> DataFrame:
    """First-day sample of the landed rows as a CSV folder, read back as text."""
    raw = tables.txn_raw(session.prepare(spark), folder)
    target = Lake.for_run(spark, "sample_extract").root + "/samples/first_day"
    return files.sample_extract(raw, target, max_step)
