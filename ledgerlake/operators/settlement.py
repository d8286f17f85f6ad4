"""Matching the payment ledger with the lines that the payment processor settled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settlement_breaks(ledger: DataFrame, settled: DataFrame) -> DataFrame:
    """reference, break_type, ledger_eur and settled_eur of every reference on which the two sides disagree.

    Both sides have the columns reference and amount; the ledger has each
    reference once, the processor may send several lines for one.  A missing
    side has a NULL amount.  The breaks explain the whole difference of the totals.
    """
    # Both sides are summed in one pass over their union, so that each row is shuffled once at most.
    sides = ledger.select("reference", F.col("amount").alias("ledger"), F.lit(None).cast("decimal(18,2)").alias("line"), F.lit(0).alias("lines"))
    sides = sides.unionAll(settled.select("reference", F.lit(None).cast("decimal(18,2)"), "amount", F.lit(1)))
    totals = sides.groupBy("reference").agg(
        F.max("ledger").alias("ledger_eur"),
        F.sum("line").alias("settled_eur"),
        F.sum("lines").alias("lines"),
        F.count_if(F.col("lines") == 0).alias("booked"),
    )
    break_type = (
        F.when(F.col("booked") == 0, "not_in_ledger")
        .when(F.col("lines") == 0, "not_settled")
        .when(F.col("lines") > 1, "settled_twice")
        .when(~F.col("ledger_eur").eqNullSafe(F.col("settled_eur")), "amount_differs")
    )
    return totals.withColumn("break_type", break_type).where("break_type is not null").select("reference", "break_type", "ledger_eur", "settled_eur")
