"""The ten table builds over one landed folder, as lazy DataFrames.

Nothing runs until a job writes or collects a table; Catalyst then plans the
whole chain from the raw scan to the written table as one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session, settings
from ledgerlake.operators import dimensions, fact, fx_rates, marts, privacy, silver
from ledgerlake.sources import tables


class Models:
    """Silver, restricted and gold tables derived from the landed tables in `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        salt: str | None = None,
        anchor: str = settings.TIME_ANCHOR,
        raw: DataFrame | None = None,
        bronze_fx: DataFrame | None = None,
    ):
        """`raw` and `bronze_fx` replace the landed tables of `folder` when given (e.g. a lake's bronze)."""
        self.spark = session.prepare(spark)
        self.folder = folder
        self.salt = salt if salt is not None else session.pii_salt(spark)
        self.anchor = anchor
        self._raw = raw
        self._bronze_fx = bronze_fx

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else tables.txn_raw(self.spark, self.folder)

    @cached_property
    def bronze_fx(self) -> DataFrame:
        return self._bronze_fx if self._bronze_fx is not None else tables.fx_bronze(self.spark, self.folder)

    @cached_property
    def seed(self) -> DataFrame:
        return tables.txn_types(self.spark, self.folder)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.silver_transactions(self.raw, self.salt, self.anchor)

    @cached_property
    def fx(self) -> DataFrame:
        return fx_rates.silver_fx_rates(self.bronze_fx)

    @cached_property
    def customer_map(self) -> DataFrame:
        return privacy.customer_map(self.raw, self.salt)

    @cached_property
    def dim_txn_type(self) -> DataFrame:
        return dimensions.dim_txn_type(self.seed)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.silver)

    @cached_property
    def fact(self) -> DataFrame:
        return fact.fact_transactions(self.silver, self.fx)

    @cached_property
    def agg_daily_by_type(self) -> DataFrame:
        return marts.agg_daily_by_type(self.fact)

    @cached_property
    def agg_daily_fraud(self) -> DataFrame:
        return marts.agg_daily_fraud(self.fact)

    @cached_property
    def agg_rule_performance(self) -> DataFrame:
        return marts.agg_rule_performance(self.fact)

    @cached_property
    def suspicious_report(self) -> DataFrame:
        return marts.rpt_suspicious_transactions(self.fact, self.customer_map)

    def date_bounds(self):
        """First and last calendar day (silver event dates), fetched as two scalars."""
        row = self.silver.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
        return row["lo"], row["hi"]
