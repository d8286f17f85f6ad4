"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Each n-gram that a text contains counts once, scaled by how much more often
toxic training texts contain it than others.  A logistic regression is fitted
on these scaled features.  N-grams are counted where the texts are; only the
features of the training rows, a bounded number, are gathered for the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import blocks, bound_batches, held_out, mix, stored, utf8

SIZES = (3, 4, 5)
BITS = 20
BLOCK = 1 << 19


@dataclass
class ToxicityModel:
    """`place` maps each hashed n-gram to its feature, 0 for none; `weights` and `bias` score the features."""

    place: np.ndarray
    weights: np.ndarray
    bias: float


def gram_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """The hash of the n-gram that starts at each character."""
    n = max(0, len(points) - size + 1)
    value = np.full(n, np.uint64(size))
    for k in range(size):
        value = value * np.uint64(0x110000) + points[k : k + n]
    return (mix(value) >> np.uint64(64 - BITS)).astype(np.int64)


def present(texts: pa.Array, place: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of texts i to j the features that each text contains, as pairs of text and feature without repeats."""
    data, at = utf8(pc.utf8_lower(texts))
    for i, j in blocks(at, BLOCK):
        part = data[at[i] : at[j]]
        points = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum(part & 0xC0 != 0x80)])[at[i : j + 1] - at[i]]
        found = []
        for size in SIZES:
            features = place[gram_hashes(points, size)]
            where = np.flatnonzero(features)
            text = np.searchsorted(ends, where, side="right") - 1
            inside = where + size <= ends[text + 1]
            found.append(text[inside] * len(place) + features[where[inside]])
        pairs = np.unique(np.concatenate(found))
        yield i, j, pairs // len(place), pairs % len(place)


def training_rows(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """`text` and `toxic` of at most `rows_per_class` documents of each class, picked by the hash of their id."""
    known = labels.where(~held_out()).select("doc_id", "toxic").distinct()
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    # At most twice the rows of a class, so the documents need not be shuffled to meet them.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")


def count_grams(rows: DataFrame) -> DataFrame:
    """bucket, toxic and other: how many texts of each class contain the n-grams of a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, counts = np.arange(1 << BITS), np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for i, _, text, gram in present(batch.column(0), every):
                for c in (0, 1):
                    counts[c] += np.bincount(gram[toxic[text + i] == c], minlength=1 << BITS)
        used = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[1][used], counts[0][used])], ["bucket", "toxic", "other"])

    found = rows.mapInArrow(count, "bucket long, toxic long, other long")
    return found.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def log_ratio(toxic: np.ndarray, other: np.ndarray, n_toxic: float, n_other: float) -> np.ndarray:
    return np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3_000, features: int = 10_000, folds: int = 3) -> ToxicityModel:
    """Learn from whole texts of at most `rows_per_class` labelled documents of each class that are not held out.

    Rows left out of a fit in turn show from which score on a text is better
    called toxic; that score becomes 0.5.  Without texts of both classes every
    score is 0.
    """
    bound_batches(docs)
    rows = stored(training_rows(docs, labels, rows_per_class), "labelled").coalesce(8)
    sizes = dict(rows.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.int32), np.zeros(1), -30.0)
    # Only n-grams that tell the classes apart are kept, judged by ratio and by how many texts have them.
    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("other") + 1) / (sizes[0] + 2))
    worth = F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("other"))
    kept = [r["bucket"] for r in count_grams(rows).orderBy(worth.desc(), "bucket").limit(features).collect()]
    place = np.zeros(1 << BITS, np.int32)
    place[kept] = np.arange(1, len(kept) + 1)

    def own_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, text, feature in present(batch.column(0), place):
                at = np.searchsorted(text, np.arange(j - i + 1))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(i, j - i).cast(pa.int32()), lists], ["toxic", "features"])

    found = rows.mapInArrow(own_features, "toxic int, features array<int>").toArrow()
    toxic = found["toxic"].to_numpy().astype(float)
    lists = found["features"].combine_chunks()
    row = np.repeat(np.arange(len(toxic)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    feature = lists.flatten().to_numpy()

    def learn(use: np.ndarray) -> tuple[np.ndarray, float]:
        """Weights and bias from the rows marked in `use`."""
        inside, number = use[row], np.cumsum(use) - 1
        r, f, label = number[row[inside]], feature[inside], toxic[use]
        counts = [np.bincount(f[label[r] == c], minlength=len(kept) + 1) for c in (1, 0)]
        scale = log_ratio(*counts, label.sum(), (1 - label).sum())
        weights, bias = _logistic(r, f, scale[f], label, len(scale))
        return weights * scale, bias

    raw, fold = np.zeros(len(toxic)), _folds(toxic, folds)
    for k in range(folds):
        weights, bias = learn(fold != k)
        raw += np.where(fold == k, np.bincount(row, weights=weights[feature], minlength=len(toxic)) + bias, 0)
    weights, bias = learn(np.ones(len(toxic), bool))
    shares = dict(labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect())
    return ToxicityModel(place, weights, bias - best_cut(raw, toxic, shares[1] / sizes[1], shares[0] / sizes[0]))


def _folds(toxic: np.ndarray, folds: int) -> np.ndarray:
    """Deals the rows of each class out in turn."""
    fold = np.zeros(len(toxic), int)
    for c in (0, 1):
        fold[toxic == c] = np.arange((toxic == c).sum()) % folds
    return fold


def best_cut(raw: np.ndarray, toxic: np.ndarray, toxic_weight: float, other_weight: float) -> float:
    """The score from which calling texts toxic has the best F1; each row stands for as many as its class's weight says."""
    order = np.argsort(-raw, kind="stable")
    hits, wrong = np.cumsum(toxic[order]) * toxic_weight, np.cumsum(1 - toxic[order]) * other_weight
    best = int(np.argmax(2 * hits / (hits + wrong + toxic.sum() * toxic_weight)))
    following = raw[order[best + 1]] if best + 1 < len(raw) else raw[order[best]] - 1
    return float((raw[order[best]] + following) / 2)


def _logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, width: int, steps: int = 200, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression with both classes of equal weight, fitted by Adam on all rows at once."""
    weights, moment, spread = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    balance = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    for step in range(1, steps + 1):
        raw = np.bincount(row, weights=weights[column] * value, minlength=len(label)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) * balance
        slope = np.append(np.bincount(column, weights=error[row] * value, minlength=width), error.sum())
        slope[:-1] += decay * weights[:-1]
        moment += 0.1 * (slope - moment)
        spread += 0.001 * (slope**2 - spread)
        weights -= 0.01 * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1; null counts as an empty text, which gets the score of no evidence."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        own = shared.value
        raw = np.full(len(texts), own.bias)
        for i, j, row, feature in present(texts, own.place):
            raw[i:j] += np.bincount(row, weights=own.weights[feature], minlength=j - i)
        return pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return run(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document.

    Labels are learned only from documents that are not held out.  Texts are
    read whole, however long; null and empty ones get the score of no evidence.
    Repeated rows get equal scores.
    """
    model = fit(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
