"""Jobs that build and store one table each from a landed folder.

Each job takes (spark, folder), writes its table into a fresh lake folder
under the session's lake root and returns the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.activity import customer_activity_daily
from ledgerlake.operators.fx_rates import fx_fill_sources
from ledgerlake.plans.models import Models
from ledgerlake.sources.lake import Lake


def _store(spark: SparkSession, job: str, df: DataFrame, namespace: str, table: str, **kw) -> DataFrame:
    return Lake.for_run(spark, job).materialize(df, namespace, table, **kw)


def build_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, time-stamped and pseudonymised transactions, one row per raw row."""
    m = Models(spark, folder)
    return _store(spark, "silver_transactions", m.silver, "silver", "transactions")


def build_silver_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily EUR rates for USD and GBP with gaps carried forward."""
    m = Models(spark, folder)
    return _store(spark, "silver_fx_rates", m.fx, "silver", "fx_rates")


def build_customer_map(spark: SparkSession, folder: str) -> DataFrame:
    """Restricted lookup from masked customer key to real customer ID."""
    m = Models(spark, folder)
    return _store(spark, "customer_map", m.customer_map, "pii", "customer_map")


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the transaction days."""
    m = Models(spark, folder)
    return _store(spark, "dim_date", m.dim_date, "gold", "dim_date")


def build_dim_txn_type(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction-type dimension."""
    m = Models(spark, folder)
    return _store(spark, "dim_txn_type", m.dim_txn_type, "gold", "dim_txn_type")


def build_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction fact with USD amounts and rule outcomes, stored by event day."""
    m = Models(spark, folder)
    return _store(
        spark, "fact_transactions", m.fact, "gold", "fact_transactions", partition_by=("event_date",)
    )


def build_agg_daily_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals and fraud rates per transaction type."""
    m = Models(spark, folder)
    return _store(spark, "agg_daily_by_type", m.agg_daily_by_type, "gold", "agg_daily_by_type")


def build_agg_daily_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fraud trend."""
    m = Models(spark, folder)
    return _store(spark, "agg_daily_fraud", m.agg_daily_fraud, "gold", "agg_daily_fraud")


def build_agg_rule_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly performance of the source system's flag rule."""
    m = Models(spark, folder)
    return _store(spark, "agg_rule_performance", m.agg_rule_performance, "gold", "agg_rule_performance")


def build_suspicious_report(spark: SparkSession, folder: str) -> DataFrame:
    """Risk's ranked review list with real customer IDs, stored in the restricted namespace."""
    m = Models(spark, folder)
    return _store(spark, "suspicious_report", m.suspicious_report, "pii", "rpt_suspicious_transactions")


def fx_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose EUR rate was carried forward, with the publishing day and the gap, for Finance sign-off."""
    m = Models(spark, folder)
    return fx_fill_sources(m.bronze_fx)


def build_customer_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per masked customer and day: count and EUR sent and received, stored in gold."""
    m = Models(spark, folder)
    return _store(spark, "customer_activity_daily", customer_activity_daily(m.silver), "gold", "customer_activity_daily")
