"""Calendar and transaction-type dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import day_name, iso_day_of_week, month_name, week_start
from ledgerlake.operators.fx_rates import date_spine


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per day from the first to the last silver event_date.

    `year` stays the calendar year even where the ISO week belongs to the next
    year (2024-12-30 is year 2024, ISO week 1).
    """
    days = date_spine(silver, "event_date", "date_key")
    dow = iso_day_of_week("date_key")
    return days.select(
        "date_key",
        F.year("date_key").cast("int").alias("year"),
        F.month("date_key").cast("int").alias("month"),
        month_name("date_key").alias("month_name"),
        F.weekofyear("date_key").cast("int").alias("iso_week"),
        week_start("date_key").alias("week_start"),
        dow.cast("int").alias("day_of_week"),
        day_name("date_key").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def dim_txn_type(seed: DataFrame) -> DataFrame:
    """The transaction-type lookup with `can_be_fraud` as a boolean ('true' / 'false')."""
    return seed.select(
        "txn_type",
        "direction",
        F.col("can_be_fraud").cast("boolean").alias("can_be_fraud"),
        "description",
    )
