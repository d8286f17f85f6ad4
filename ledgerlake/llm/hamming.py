"""Exact nearest neighbours of binary codes by Hamming distance.

Codes are split into segments, each indexed on its own.  Searches look up all
segment values within a radius that grows from round to round.  A code that no
lookup has met differs by more than the radius in every segment, which bounds
its distance from below; a search ends once its k-th best is within that bound.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

WORD = 32  # bits of a code in one column
FIRST_RADIUS = 2  # smaller ones take few lookups and seldom settle a search


def binary_codes(vectors: DataFrame, embedding: str = "embedding") -> tuple[DataFrame, int]:
    """Add `code`, an array of 32-bit words with a bit for each dimension above its mean, and return the bits' number.

    Missing, short or NaN dimensions count as the mean, so their bit is 0.
    """
    one = vectors.select(F.posexplode(embedding).alias("dim", "value")).where(~F.isnan("value"))
    means = [r["mean"] for r in one.groupBy("dim").agg(F.avg("value").alias("mean")).orderBy("dim").collect()]
    bits = [F.coalesce((F.try_element_at(embedding, F.lit(k + 1)) > F.lit(m)) & ~F.isnan(F.try_element_at(embedding, F.lit(k + 1))), F.lit(False)).cast("long") for k, m in enumerate(means)]
    words = [reduce(Column.__add__, (F.shiftleft(b, i) for i, b in enumerate(bits[w : w + WORD]))) for w in range(0, len(bits), WORD)]
    return vectors.withColumn("code", F.array(*words).cast("array<long>")), len(means)


def distance(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def segments(code: str, bits: int, width: int) -> Column:
    """The code's segments as numbers; the last one may be shorter.  `width` divides the word length."""
    cut = [F.shiftrightunsigned(F.element_at(code, s // WORD + 1), s % WORD).bitwiseAND(F.lit((1 << width) - 1)) for s in range(0, bits, width)]
    return F.array(*cut)


def segment_width(codes: int) -> int:
    """A segment width that divides the word length and leaves few codes for each segment value."""
    return 8 if codes < 1 << 12 else 16


def flips(width: int, least: int, most: int) -> Column:
    """Every number of `width` bits that has from `least` to `most` ones.

    It is written as one text, since thousands of literals would weigh on the plan.
    """
    masks = [sum(1 << b for b in ones) for radius in range(least, most + 1) for ones in combinations(range(width), radius)]
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")


def nearest_codes(items: DataFrame, queries: DataFrame, bits: int, k: int = 10, width: int = 16) -> DataFrame:
    """The `k` nearest items of each query: query_id, rank, item_id and distance.

    Both tables have `id` and `code`.  An item is no neighbour of the query
    with its own id; ties go to the smaller id.  Queries with fewer than `k`
    others get all of them; an empty table gives no result.  Equal codes are
    indexed once, with the k + 1 smallest ids, which are all that can be asked
    for.  Repeated rows count once.
    """
    same = Window.partitionBy("code").orderBy("id")
    ids = items.select("id", "code").distinct().withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1)
    index = stored(ids.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    slices = stored(index.select("code", "ids", F.posexplode(segments("code", bits, width)).alias("segment", "value")), "segments")
    # `worst` is the distance of the k-th best found so far; whatever is farther need not be looked at.
    open_ = stored(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"), F.lit(bits).alias("worst")).distinct(), "queries")
    done, met, parts = [], None, -(-bits // width)
    best = Window.partitionBy("query_id").orderBy("distance", "item_id")
    least = 0
    for radius in range(min(FIRST_RADIUS, width), width + 1):
        probes = open_.select("query_id", "query", "worst", F.posexplode(segments("query", bits, width)).alias("segment", "start"))
        probes = probes.select("query_id", "query", "worst", "segment", F.explode(F.transform(flips(width, least, radius), lambda m: F.col("start").bitwiseXOR(m))).alias("value"))
        # The lookups outgrow what Spark expects of them, so neither side may be broadcast.
        near = probes.join(slices.hint("merge"), ["segment", "value"]).withColumn("distance", distance("query", "code")).where("distance <= worst")
        found = near.select("query_id", F.explode("ids").alias("item_id"), "distance").where("item_id <> query_id")
        if met is not None:
            found = found.union(met.join(open_, "query_id", "left_semi").select("query_id", "item_id", "distance"))
        ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        met = stored(ranked, "met")
        last = met.where(F.col("rank") == k).select("query_id", F.col("distance").alias("last"))
        # Anything not met yet is at least parts * (radius + 1) bits away.
        sure = last.where(F.col("last") < parts * (radius + 1)) if radius < width else open_
        sure = stored(sure.select("query_id"), "sure")
        done.append(met.join(sure, "query_id", "left_semi"))
        left = open_.join(sure, "query_id", "left_anti").join(last, "query_id", "left")
        open_ = stored(left.select("query_id", "query", F.coalesce("last", "worst").alias("worst")), "queries")
        if open_.isEmpty():
            break
        least = radius + 1
    return reduce(DataFrame.unionByName, done).select("query_id", "rank", "item_id", "distance")


def nearest_vectors(vectors: DataFrame, k: int = 10, every: int = 50) -> DataFrame:
    """Search all vectors for the neighbours of those whose vec_id is divisible by `every`; rows without an id are left out."""
    coded, bits = binary_codes(vectors.where("vec_id is not null"))
    if not bits:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, item_id long, distance int")
    items = stored(coded.select(F.col("vec_id").alias("id"), "code"), "vectors")
    return nearest_codes(items, items.where(F.col("id") % every == 0), bits, k, segment_width(items.count()))
