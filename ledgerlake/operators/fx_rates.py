"""Silver FX rates: a dense daily EUR rate table with weekend and holiday gaps filled.

The rate documents are tiny and fixed in size (one row per published day), so
the calendar, the carry-forward window and the joins here all run on a table
of days x currencies, never on transaction data.  Together with the
equi-join in the fact build they act as a backward as-of join at day grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings


def fx_unpack_rates(
    bronze_fx: DataFrame, currencies: Sequence[str] = settings.QUOTE_CURRENCIES
) -> DataFrame:
    """One row per loaded rate row and quote currency; an absent key gives a NULL rate."""
    rates = F.from_json("rates_json", "map<string,string>")
    return (
        bronze_fx.select(
            F.col("rate_date").cast("date").alias("rate_date"),
            F.col("_ingested_at"),
            rates.alias("rates"),
            F.explode(F.array(*[F.lit(c) for c in currencies])).alias("quote_currency"),
        )
        .select(
            "rate_date",
            "quote_currency",
            F.try_element_at("rates", F.col("quote_currency")).cast(settings.RATE).alias("rate"),
            "_ingested_at",
        )
    )


def date_spine(df: DataFrame, date_col: str, name: str = "date_key") -> DataFrame:
    """Every day from the smallest to the largest value of `date_col`, inclusive.

    One global min/max aggregate (partial per task, so it scales) and one
    generated sequence; an empty input gives no rows.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select(
        F.explode(
            F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
        ).alias(name)
    )


def fx_densify(
    published: DataFrame, currencies: Sequence[str] = settings.QUOTE_CURRENCIES
) -> DataFrame:
    """Every calendar day x currency, left-joined to the published rows of that day.

    A day loaded twice keeps both rows; a day without a row gets one with a
    NULL `own_rate`.  Both sides are sized by days, not by transactions.
    """
    days = date_spine(published, "rate_date", "rate_date").select(
        "rate_date", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("quote_currency")
    )
    own = published.select("rate_date", "quote_currency", F.col("rate").alias("own_rate"), "_ingested_at")
    return days.join(own, ["rate_date", "quote_currency"], "left")


def fx_forward_fill(dense: DataFrame) -> DataFrame:
    """Carry the latest published rate forward per currency, with no limit on the gap.

    The day's own non-NULL rate wins (the latest-loaded copy when a day was
    loaded twice); leading days before any rate stay NULL.
    """
    day_rate = dense.groupBy("rate_date", "quote_currency").agg(
        F.max_by("own_rate", F.when(F.col("own_rate").isNotNull(), F.col("_ingested_at"))).alias("day_rate")
    )
    carry = Window.partitionBy("quote_currency").orderBy("rate_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = day_rate.select(
        "rate_date",
        "quote_currency",
        F.last("day_rate", ignorenulls=True).over(carry).alias("carried_rate"),
    )
    return dense.join(carried, ["rate_date", "quote_currency"], "inner").select(
        "rate_date",
        "quote_currency",
        F.coalesce("own_rate", "carried_rate").cast(settings.RATE).alias("rate"),
        F.col("own_rate").isNull().alias("is_filled"),
    )


def silver_fx_rates(
    bronze_fx: DataFrame, currencies: Sequence[str] = settings.QUOTE_CURRENCIES
) -> DataFrame:
    """Dense (day, currency) EUR rates: unpack, densify over the calendar, carry forward.

    Each published copy of a day keeps its own row and rate; a day without a
    rate of its own takes the latest non-NULL rate on or before it and is
    marked filled.  Days before the first rate stay NULL; the calendar ends at
    the last published day.
    """
    filled = fx_forward_fill(fx_densify(fx_unpack_rates(bronze_fx, currencies), currencies))
    return filled.select(
        "rate_date",
        F.lit(settings.BASE_CURRENCY).alias("base_currency"),
        "quote_currency",
        "rate",
        "is_filled",
    )


def fx_fill_sources(
    bronze_fx: DataFrame, currencies: Sequence[str] = settings.QUOTE_CURRENCIES
) -> DataFrame:
    """Days whose rate was carried forward: the day the rate was published and the gap in days.

    A leading day with no earlier rate has a NULL source and gap.  Like the
    dense table itself, this runs on days x currencies only.
    """
    dense = fx_densify(fx_unpack_rates(bronze_fx, currencies), currencies)
    per_day = dense.groupBy("rate_date", "quote_currency").agg(
        F.max_by("own_rate", F.when(F.col("own_rate").isNotNull(), F.col("_ingested_at"))).alias("day_rate"),
        F.count_if(F.col("own_rate").isNotNull()).alias("published"),
    )
    carry = Window.partitionBy("quote_currency").orderBy("rate_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = per_day.select(
        "rate_date",
        "quote_currency",
        "published",
        F.last("day_rate", ignorenulls=True).over(carry).alias("rate"),
        F.last(F.when(F.col("day_rate").isNotNull(), F.col("rate_date")), ignorenulls=True).over(carry).alias("source_date"),
    )
    return filled.where(F.col("published") == 0).select(
        "rate_date",
        "quote_currency",
        F.col("rate").cast(settings.RATE).alias("rate"),
        "source_date",
        F.datediff("rate_date", "source_date").alias("gap_days"),
    )
