"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """`node` and the smallest node it is linked with as `root`, for every node of the edges `a`, `b`.

    Each round points every node at its smallest neighbour, follows the
    pointers to their ends and contracts the graph to what is left.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "edges")
    found = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "root")
        roots = stored(both.groupBy("node").agg(F.least("node", F.min("root")).alias("root")), "roots")
        while True:
            ahead = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = stored(roots.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
            roots = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if found is None:
            found = roots
        else:
            on = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(on, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        a, b = roots.toDF("a", "ra"), roots.toDF("b", "rb")
        joined = edges.join(a, "a").join(b, "b").where("ra <> rb")
        edges = stored(joined.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "edges")
    return edges.toDF("node", "root") if found is None else found
