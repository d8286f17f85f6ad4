"""Row numbers within groups that never put a whole group into one task.

`row_number() OVER (PARTITION BY g ORDER BY ...)` sends each group to one
task; a day holding a third of the rows would then be ranked by one core.
Here the rows are range-partitioned on (group, order keys), so a large group
spreads over many contiguous partitions.  Each partition numbers its rows in
sorted order, a tiny (partition, group) count table is prefix-summed, and
the offsets are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` = 1, 2, ... within each `group_col` value, in `order`.

    All remaining columns are appended to the sort key, so rows that tie on
    the order keys are ordered by their full content: the numbering is the
    same on every recomputation, and only fully identical rows can swap.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order)
    tie_break = [F.col(c).asc_nulls_first() for c in df.columns if c != group_col]
    sort_key = [F.col(group_col).asc_nulls_first(), *order, *tie_break]

    tagged = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Stored once: sampled range borders may differ between two computations,
    # and the counts below must describe the very partitions they are joined with.
    checkpoint_dir(spark)
    tagged = tagged.checkpoint()
    stats = tagged.groupBy("_part", group_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Range partitions hold contiguous key ranges, so this table has at most
    # (partitions + groups - 1) rows whatever the data volume: safe to broadcast.
    stats = F.broadcast(
        stats.select(F.col("_part").alias("_sp"), F.col(group_col).alias("_sg"), "_first", "_offset")
    )
    joined = tagged.join(
        stats, (tagged["_part"] == stats["_sp"]) & tagged[group_col].eqNullSafe(stats["_sg"]), "inner"
    )
    return joined.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).drop(
        "_part", "_pos", "_sp", "_sg", "_first", "_offset"
    )
