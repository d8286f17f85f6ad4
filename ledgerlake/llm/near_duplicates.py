"""Documents whose sets of word shingles are nearly equal, and the groups they form.

An exact Jaccard join.  Two sets that are similar enough share one of their
rarest shingles, so only those prefixes are joined; lengths, positions and a
bound on the sets' difference discard most pairs, and the rest are compared
once.  Equal sets count as one from the start, and pairs that are already
linked through others are not compared, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import blocks, bound_batches, stored, utf8
from ledgerlake.llm.components import components
from ledgerlake.llm.shingles import shingle_hashes

FREQUENCY_BITS = 18  # shingle counts are kept in this many bits' worth of buckets, at any corpus size
SLICES = 64
SKETCH = ("s0", "s1", "s2", "s3")
BLOCK = 1 << 18
HUB_ROUNDS = 3


def bucket_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur in the whole corpus, summed by hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            data, at = utf8(batch.column(0))
            for i, j in blocks(at, BLOCK):
                hashes, _ = shingle_hashes(data[at[i] : at[j]], at[i : j + 1] - at[i], words)
                total += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        parts = [x.tobytes() for x in total.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
        return pd.DataFrame({"slice": rows["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInPandas(add, schema).collect()
    found = {s: np.frombuffer(c, np.int64) for s, c in parts}
    return np.concatenate([found.get(s, np.zeros((1 << FREQUENCY_BITS) // SLICES, np.int64)) for s in range(SLICES)])


def describe_sets(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """One row per document: set size, set hash, sketch and the prefix of its rarest shingles.

    The sketch holds the parity of the set's hashes in 256 slices.  Each
    shingle that only one of two sets has flips one bit, so the differing bits
    never outnumber the differing shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts.astype(np.uint64))
    columns = [("doc_id", pa.int64()), ("n", pa.int64()), ("set_hash", pa.int64()), *((s, pa.int64()) for s in SKETCH), ("prefix", pa.list_(pa.int64()))]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column(1))
            sizes, sums, sketches, prefixes = [], [], [], []
            for i, j in blocks(at, BLOCK):
                hashes, ends = shingle_hashes(data[at[i] : at[j]], at[i : j + 1] - at[i], words)
                for a, b in zip(ends[:-1], ends[1:]):
                    own = np.unique(hashes[a:b])
                    n = len(own)
                    rare = np.lexsort((own, shared.value[(own >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]))
                    needed = -(-percent * n // 100)  # a partner shares at least so many
                    prefixes.append(own[rare[: n - needed + 1 if n else 0]].view(np.int64))
                    sizes.append(n)
                    sums.append(int(np.bitwise_xor.reduce(own * (own | np.uint64(1)), initial=np.uint64(n)).view(np.int64)))
                    parity = np.bincount((own & np.uint64(255)).astype(np.int64), minlength=256).astype(np.uint8) & 1
                    sketches.append(np.packbits(parity).view(np.int64))
            bits = np.array(sketches, np.int64).reshape(-1, len(SKETCH))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)])))
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), *(pa.array(bits[:, k]) for k in range(len(SKETCH))), lists]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(columns))

    schema = f"doc_id long, n long, set_hash long, {', '.join(f'{s} long' for s in SKETCH)}, prefix array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def similar(a: Column, b: Column, words: int, percent: int) -> Column:
    """True if 100 * shared shingles reach `percent` * all shingles of the two texts."""

    @arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        sides = [utf8(left), utf8(right)]
        for i in range(len(left)):
            x, y = (np.unique(shingle_hashes(d[at[i] : at[i + 1]], np.array([0, at[i + 1] - at[i]]), words)[0]) for d, at in sides)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return compare(a, b)


def may_link(percent: int) -> Column:
    """Length, positional and suffix filter on two postings `x` and `y` of one shingle."""
    nx, ny = F.col("x.n"), F.col("y.n")
    shared = F.ceil(percent * (nx + ny) / (100 + percent))  # what similar sets of these sizes share at least
    beyond = F.least(nx - F.col("x.place"), ny - F.col("y.place"))
    apart = reduce(Column.__add__, (F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH))
    return (100 * F.least(nx, ny) >= percent * F.greatest(nx, ny)) & (beyond >= shared) & (apart <= nx + ny - 2 * shared)


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their
    sets of `words`-word shingles.  A text of fewer words is one shingle; null,
    empty and blank texts have none and link with nothing.  Rows that repeat a
    doc_id are taken as further texts of that document.  Other columns are
    ignored.
    """
    bound_batches(docs)
    sets = stored(describe_sets(docs, words, percent, bucket_counts(docs, words)), "sets")
    same = ["n", "set_hash"]
    classes = stored(sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")

    # One row for each prefix shingle that at least two different sets share.
    kept = sets.join(classes.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same]).dropDuplicates(["doc_id", *same])
    single = kept.select("doc_id", "n", F.posexplode("prefix").alias("place", "shingle"))
    group = Window.partitionBy("shingle")
    postings = stored(single.withColumn("sharing", F.count("*").over(group)).where("sharing > 1"), "postings")

    # The text that shares most is likely to be the one the others were copied from.
    weight = postings.groupBy("doc_id").agg(F.sum("sharing").alias("weight"))
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(weight, "doc_id"), "texts")
    # Sketches join the few shared shingles; all prefixes together would move them many times.
    postings = stored(postings.join(weight, "doc_id").join(sets.select("doc_id", "n", *SKETCH), ["doc_id", "n"]), "postings")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
        # Stored, their size is known: while they are few, the texts are not shuffled to meet them.
        pairs = stored(pairs, "pairs")
        a, b = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
        return pairs.join(a, "a").join(b, "b").where(similar(F.col("text_a"), F.col("text_b"), words, percent)).select("a", "b")

    links = stored(sets.where("n > 0").join(classes, same).select(F.col("first").alias("a"), F.col("doc_id").alias("b")), "links")
    near, roots = [], postings.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("root")).distinct()
    for step in range(HUB_ROUNDS + 1):
        rows = postings.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        others = rows
        if step < HUB_ROUNDS:
            tried = F.xxhash64("doc_id", F.lit(step)) if step else F.lit(0)
            rank = F.struct(F.col("weight") if not step else F.lit(0), tried, "doc_id")
            others = rows.groupBy("shingle").agg(F.max_by(F.struct("doc_id", "n", "place", "root", *SKETCH), rank).alias("hub")).select("shingle", "hub.*")
        once = F.col("x.doc_id") != F.col("y.doc_id") if step < HUB_ROUNDS else F.col("x.doc_id") < F.col("y.doc_id")
        on = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & once & may_link(percent)
        near.append(stored(verified(rows.alias("x").join(others.alias("y"), on)), "near"))
        if step < HUB_ROUNDS:
            roots = components(reduce(DataFrame.union, near))
    roots = components(reduce(DataFrame.union, [links, *near])).withColumnRenamed("node", "doc_id")
    sizes = sets.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
    return sizes.join(roots, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
