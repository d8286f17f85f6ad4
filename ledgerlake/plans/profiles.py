"""Profiling jobs over the landed raw transaction table, typed as a profiler reads the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import session
from ledgerlake.operators import profiling
from ledgerlake.sources import tables


def typed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as the profiler's typed source."""
    return profiling.typed_source(tables.txn_raw(session.prepare(spark), folder))


def profile_size_range(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and step range of the source."""
    return profiling.profile_size_range(typed(spark, folder))


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per key source column."""
    return profiling.profile_null_counts(typed(spark, folder))


def profile_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows in the source."""
    return profiling.profile_duplicate_rows(typed(spark, folder))


def profile_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: count, value, fraud count and fraud rate."""
    return profiling.profile_type_breakdown(typed(spark, folder))


def profile_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Amount minimum, maximum, mean and zero and negative counts."""
    return profiling.profile_amount_range(typed(spark, folder))


def profile_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Number of days and the quietest and busiest day."""
    return profiling.profile_daily_volume(typed(spark, folder))


def profile_sender_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How often senders repeat."""
    return profiling.profile_sender_repeats(typed(spark, folder))


def profile_account_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per account side and first character of the ID."""
    return profiling.profile_account_prefixes(typed(spark, folder))


def profile_account_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """IDs that both send and receive."""
    return profiling.profile_account_overlap(typed(spark, folder))


def profile_flag_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the source flag follows 'TRANSFER above 200,000'."""
    return profiling.profile_flag_rule(typed(spark, folder))


def profile_flagged_details(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged transactions per type."""
    return profiling.profile_flagged_details(typed(spark, folder))


def profile_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Flag-rule performance over the whole source."""
    return profiling.profile_confusion_matrix(typed(spark, folder))


def profile_balance_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: how often sender balances fail to add up."""
    return profiling.profile_balance_consistency(typed(spark, folder))


def profile_merchant_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant receivers and how many report both balances zero."""
    return profiling.profile_merchant_balances(typed(spark, folder))


def profile_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile of the source, as (profile, row) pairs."""
    return profiling.profile_source(typed(spark, folder))
