"""Jobs that run the data checks and reconciliations over the lake built from a landed folder.

An empty result is a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import quality, resends
from ledgerlake.plans.models import Models
from ledgerlake.sources import tables


def check_silver_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows where a required column is NULL."""
    return quality.check_silver_not_null(Models(spark, folder).silver)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values occurring more than once in the tables whose key must be unique."""
    m = Models(spark, folder)
    return quality.check_unique_keys(
        {
            "transactions": (m.silver, "txn_id"),
            "fact_transactions": (m.fact, "txn_id"),
            "dim_date": (m.dim_date, "date_key"),
            "dim_txn_type": (m.dim_txn_type, "txn_type"),
            "agg_daily_fraud": (m.agg_daily_fraud, "event_date"),
            "agg_rule_performance": (m.agg_rule_performance, "week_start"),
            "rpt_suspicious_transactions": (m.suspicious_report, "txn_id"),
        }
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the accepted lists of type, receiver type, currency, direction and outcome."""
    m = Models(spark, folder)
    return quality.check_model_values(m.silver, m.fx, m.dim_txn_type, m.fact)


def check_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Negative amounts, and amounts above 10,000,000 EUR for any type but TRANSFER."""
    return quality.check_amount_range(Models(spark, folder).silver)


def check_fx_rate_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Silver FX rows with a NULL or implausibly small rate, or a NULL date or fill flag."""
    return quality.check_fx_rate_floor(Models(spark, folder).fx)


def check_fact_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact dates or types with no row in their dimension."""
    m = Models(spark, folder)
    return quality.check_fact_relationships(m.fact, m.dim_date, m.dim_txn_type)


def check_fx_grain(spark: SparkSession, folder: str) -> DataFrame:
    """(date, currency) pairs that occur more than once in silver FX."""
    return quality.check_fx_grain(Models(spark, folder).fx)


def reconcile_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and silver row counts when they differ."""
    m = Models(spark, folder)
    return quality.reconcile_row_count(m.raw, m.silver)


def reconcile_fact_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and fact row counts and EUR totals when either differs."""
    m = Models(spark, folder)
    return quality.reconcile_fact_to_silver(m.silver, m.fact)


def reconcile_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Each gold aggregate whose totals disagree with the fact."""
    m = Models(spark, folder)
    return quality.reconcile_aggregates(m.fact, m.agg_daily_by_type, m.agg_daily_fraud, m.agg_rule_performance)


def check_fx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction dates without a non-NULL rate for a quote currency."""
    m = Models(spark, folder)
    return quality.check_fx_coverage(m.silver, m.fx)


def check_flag_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Warning: flagged transactions outside the known rule (TRANSFER above 200,000 EUR)."""
    return quality.check_flag_rule(Models(spark, folder).silver)


def check_gold_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Required gold columns that hold NULLs, such as a missing USD rate or customer ID."""
    m = Models(spark, folder)
    return quality.check_gold_not_null(
        {
            "dim_date": m.dim_date,
            "dim_txn_type": m.dim_txn_type,
            "fact_transactions": m.fact,
            "agg_daily_fraud": m.agg_daily_fraud,
            "agg_rule_performance": m.agg_rule_performance,
            "rpt_suspicious_transactions": m.suspicious_report,
        }
    )


def find_resent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that a later file delivers again, which would count twice in every total."""
    return resends.resent_transactions(tables.txn_raw(spark, folder))
