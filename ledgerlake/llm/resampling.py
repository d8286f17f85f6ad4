"""Importance resampling: draw the documents whose n-grams are most like those of a target set.

N-grams are hashed into buckets, counted over all documents and over the
target texts.  A document's weight sums the log ratios of its buckets, and
random noise on the weights turns the highest ones into a weighted sample
without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import bound_batches, stored
from ledgerlake.operators.ranking import rank_within_groups

# Words are runs of digits, letters and all bytes beyond ASCII; A-Z become small, everything else separates.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SEPARATORS = regex.compile(rb" +")


def gram_pattern(words: int) -> regex.Pattern:
    """Matches `words` whole words that single spaces part."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (words - 1))


def gram_hashes(text: str, patterns: list[regex.Pattern]) -> list[list[int]]:
    """For each pattern a hash of every n-gram of a text, repeats and overlaps included."""
    spaced = SEPARATORS.sub(b" ", text.encode().translate(FOLDED))
    return [[crc32(m[0]) for m in pattern.finditer(spaced, overlapped=True)] for pattern in patterns]


def count_buckets(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """How many n-grams of the `text` column fall into each bucket, over all rows.

    Each task sends one row a bucket at most, so the shuffle does not grow with the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [gram_pattern(n) for n in range(1, most_words + 1)]
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in gram_hashes(text.as_py(), patterns):
                    np.add.at(counts, np.array(found, np.int64) % buckets, 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.where("text is not null").select("text").mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of all n-grams, one added to each count."""
    ratio = (target + 1.0) * (every.sum() + len(every)) / ((every + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gram_weight(text: Column, gains: np.ndarray, most_words: int) -> Column:
    """A struct of words, n_features (n-grams) and weight, the sum of their gains; all 0 for null and wordless texts."""

    @arrow_udf("words long, n_features long, weight long")
    def run(texts: pa.Array) -> pa.Array:
        patterns = [gram_pattern(n) for n in range(1, most_words + 1)]
        rows = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            found = gram_hashes(text.as_py() or "", patterns)
            hashes = np.concatenate(found).astype(np.int64)
            rows[:, i] = len(found[0]), len(hashes), gains[hashes % len(gains)].sum()
        return pa.StructArray.from_arrays([pa.array(x) for x in rows], ["words", "n_features", "weight"])

    return run(text)


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 10, most_words: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; `rank` is null for those that are not drawn.

    `percent` of the documents with at least `least_words` words are drawn, the
    highest scores first and the smaller id first on ties.  Features are all
    runs of up to `most_words` words.  Texts that are null or have no word
    weigh 0 and are never drawn.  Repeated rows are drawn as rows of their own,
    with equal scores.  Of both tables only `doc_id` and `text` are read.
    """
    bound_batches(docs)
    gains = bucket_gains(count_buckets(target, most_words, buckets), count_buckets(docs, most_words, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    weighed = docs.select("doc_id", gram_weight(F.col("text"), gains, most_words).alias("found")).select("doc_id", "found.*")
    fit = (F.col("words") >= least_words).alias("fit")
    scored = stored(weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), fit), "scored")
    drawn = percent * scored.where("fit").count() // 100
    ranked = rank_within_groups(scored, "fit", [F.col("score").desc(), F.col("doc_id")], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
