"""Approximate profiles for full-scale sources: distinct senders per day and amount quantiles per type.

Both are mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
summary behind `percentile_approx`), built per task and merged after the
shuffle, so memory per group stays fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings


def _day_of_step(step) -> F.Column:
    return F.date_add(F.lit("2025-01-01").cast("date"), F.floor((step.cast("int") - F.lit(1)) / F.lit(24)).cast("int"))


def approx_distinct_senders_by_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: estimated distinct senders (exact text; empty text counts) and the exact row count."""
    return raw.groupBy(_day_of_step(F.col("step")).alias("day")).agg(
        F.approx_count_distinct("nameOrig", rsd).cast("long").alias("approx_senders"),
        F.count(F.lit(1)).alias("rows"),
    )


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_amount_quantiles_by_type(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exact type text: row count and approximate amount quartiles and 99th percentile.

    With `accuracy` a, each returned value's rank is within n / a of the exact rank.
    """
    amount = F.col("amount").cast(settings.MONEY).cast("double")
    q = F.percentile_approx(amount, list(QUANTILES), accuracy)
    agg = raw.groupBy("type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(
        "type",
        "rows",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )
