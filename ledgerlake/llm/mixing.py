"""Mixing of sources to temperature-scaled target weights.

A source's share of all tokens is raised to an exponent from 0 (all sources
alike) to 1 (as found) and normalised.  The exponent is bisected to the
flattest mix that a limit on repetition or entropy allows.  Each source is
split into blocks of documents, and its token budget is met by whole shuffled
passes over its blocks and part of one more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

BLOCKS = 256  # per source, so that a source of any size is spread over as many groups


def words(text: Column) -> Column:
    """Tokens of a text, counted as runs of characters other than white space."""
    # One character is left of each run, which takes less memory than a list of all runs.
    return F.coalesce(F.length(F.regexp_replace(text, r"(\S)\S*|\s+", "$1")), F.lit(0)).cast("long")


def weights_at(tokens: np.ndarray, exponent: float) -> np.ndarray:
    share = (tokens / tokens.sum()) ** exponent
    return share / share.sum()


def repetition(tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Passes over each source if the one that needs the fewest is read once."""
    passes = weights / tokens
    return passes / passes.min()


def entropy(weights: np.ndarray) -> float:
    """In bits."""
    return float(-(weights * np.log2(weights)).sum())


def find_exponent(tokens: np.ndarray, most_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The smallest exponent within the repetition limit, whose mix has no more than the target entropy.

    Both measures fall as the exponent rises.  If even the shares as found
    exceed the target entropy, the exponent is 1.
    """

    def within(exponent: float) -> bool:
        weights = weights_at(tokens, exponent)
        few = most_repeats is None or repetition(tokens, weights).max() <= most_repeats
        return few and (target_entropy is None or entropy(weights) <= target_entropy)

    return 0.0 if within(0.0) else _bisect(within)


def _bisect(within: Callable[[float], bool], steps: int = 50) -> float:
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, most_repeats: float | None = 2.0, target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their mixed weights; no document is left out.

    Adds `pass` (from 0) and `place`, from 0 to 1: reading in order of `place`
    interleaves all sources evenly, in another order of blocks in each pass.
    Columns of those names are replaced.  Documents without a source form one
    of their own, as do those whose text has no token, which come once.
    """
    columns = [c for c in docs.columns if c not in ("pass", "place")]
    source = F.struct("source", F.length(F.trim(F.coalesce("text", F.lit("")))).cast("boolean").alias("filled"))
    keys = [F.to_json(source).alias("_source"), F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(BLOCKS)).alias("_block")]
    keyed = docs.select(*columns, *keys)
    blocks = stored(keyed.groupBy("_source", "_block").agg(F.sum(words(F.col("text"))).alias("tokens")), "blocks")
    # One row for each source; their number doesn't grow with the documents.
    totals = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0").orderBy("_source").collect()
    passes = {}
    if totals:
        tokens = np.array([r["tokens"] for r in totals], float)
        weights = weights_at(tokens, find_exponent(tokens, most_repeats, target_entropy))
        passes = dict(zip([r["_source"] for r in totals], repetition(tokens, weights).tolist()))
    plan = docs.sparkSession.createDataFrame([*passes.items()], "_source string, passes double")

    # Whole passes take every block; of the last, blocks are taken in random order while they bring the sum closer to the budget.
    rounds = F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)).alias("pass")
    listed = blocks.join(plan, "_source", "left").withColumn("passes", F.greatest(F.coalesce("passes", F.lit(1.0)), F.lit(1.0))).select("*", rounds)
    shuffled = Window.partitionBy("_source", "pass").orderBy(F.xxhash64("_source", "_block", "pass", F.lit(seed)), "_block")
    every = Window.partitionBy("_source", "pass")
    taken = listed.withColumn("before", F.sum("tokens").over(shuffled) - F.col("tokens") / 2).withColumn("all", F.sum("tokens").over(every))
    taken = taken.where((F.col("pass") + 1 <= F.col("passes")) | (F.col("before") <= (F.col("passes") - F.col("pass")) * F.col("all")))
    order = Window.partitionBy("_source").orderBy("pass", F.xxhash64("_source", "_block", "pass", F.lit(seed)), "_block")
    schedule = taken.select("_source", "_block", "pass", (F.row_number().over(order) - 1).alias("_rank"), F.count("*").over(Window.partitionBy("_source")).alias("_of"))
    # Stored, its size is known: while it is small, the texts are not shuffled to meet it.
    schedule = stored(schedule.groupBy("_source", "_block").agg(F.collect_list(F.struct("pass", "_rank", "_of")).alias("_turns")), "schedule")
    within = (F.pmod(F.xxhash64("doc_id", "text", "_turn.pass"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    placed = keyed.join(schedule, ["_source", "_block"]).select(*columns, F.explode("_turns").alias("_turn"))
    return placed.select(*columns, F.col("_turn.pass").alias("pass"), ((F.col("_turn._rank") + within) / F.col("_turn._of")).alias("place"))
