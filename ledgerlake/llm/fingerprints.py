"""Similarity digests of texts from their statistically improbable features.

A feature is a window of 32 bytes.  Windows are ranked by how rare their
entropy is in the whole corpus; those that stay the rarest over many
neighbouring windows enter a chain of Bloom filters.  Two digests are compared
by the bits they share beyond what chance would give.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import blocks, bound_batches, first_minimum, mix, stored, utf8
from ledgerlake.llm.suffix_runs import Hasher

WINDOW = 32  # bytes of a feature
NEIGHBOURS = 32  # windows among which the rarest is picked
POPULAR = 8  # picks that a window needs to be selected
LEVELS = 1024  # of entropy
FILTER_BITS = 2048
FILTER_FEATURES = 256  # after which the next filter begins
HASHES = 4
CHANCE = 0.1  # share of the range above chance overlap that still counts as chance
BLOCK = 1 << 18

# c * log2(c) for a byte value that occurs c times in a window, as whole numbers so that sums are exact.
TERM = np.array([0, *(round(c * np.log2(c) * 1024) for c in range(1, WINDOW + 1))], np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of a block, from 0 (one byte value) to LEVELS - 1 (all different)."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64)
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        ahead[:-k] += same
        behind[k:] += same
    # Each step takes one byte out and another one in.
    leaves, enters = ahead[: n - 1], behind[WINDOW:]
    change = TERM[leaves] - TERM[leaves + 1] + TERM[enters + 1] - TERM[enters]
    first = TERM[np.bincount(data[:WINDOW], minlength=256)].sum()
    total = np.concatenate([[first], first + np.cumsum(change)])
    return (TERM[WINDOW] - total) * (LEVELS - 1) // TERM[WINDOW]


def inside(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of `n` places start a run of `size` bytes within one text."""
    edges = np.zeros(n + 1, np.int64)
    long = np.diff(at) >= size
    np.add.at(edges, at[:-1][long], 1)
    np.add.at(edges, at[1:][long] - size + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Ranks of the entropy levels by how many windows of the whole corpus have them, the rarest first.

    Levels under a tenth of the highest are runs of hardly any variety and come last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            data, at = utf8(batch.column(0))
            for i, j in blocks(at, BLOCK):
                levels = entropy_levels(data[at[i] : at[j]])
                total += np.bincount(levels[inside(at[i : j + 1] - at[i], len(levels), WINDOW)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])

    rows = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        counts[level] = n
    counts[: LEVELS // 10] += counts.sum() + 1
    ranks = np.zeros(LEVELS, np.uint64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chained Bloom filters of each text, one row of bytes each.

    A text of one window or less is a single feature; one without any popular
    window has its rarest.  An empty text has no filter.
    """
    out: list[np.ndarray] = []
    at = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    for i, j in blocks(at, BLOCK):
        data, own = np.frombuffer(b"".join(texts[i:j]), np.uint8), at[i : j + 1] - at[i]
        hashed = Hasher(data)
        levels = entropy_levels(data)
        picked, row = np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = ranks[levels] << np.uint64(24)
        if len(order) >= NEIGHBOURS:
            where = first_minimum(order, NEIGHBOURS)
            within = inside(own, len(where), WINDOW + NEIGHBOURS - 1)
            votes = np.bincount(where[within], minlength=len(order))
            picked = np.flatnonzero(votes >= POPULAR)
            row = np.searchsorted(own, picked, side="right") - 1
        sizes = np.bincount(row, minlength=j - i)
        few = np.flatnonzero((sizes == 0) & (np.diff(own) > 0))
        if len(few):
            short = np.diff(own)[few] < WINDOW
            best = [own[k] if s else own[k] + int(np.argmin(order[own[k] : own[k + 1] - WINDOW + 1])) for k, s in zip(few, short)]
            picked, row = np.concatenate([picked, np.array(best, np.int64)]), np.concatenate([row, few])
            sorted_ = np.lexsort((picked, row))
            picked, row = picked[sorted_], row[sorted_]
            sizes = np.bincount(row, minlength=j - i)
        features = hashed(picked, np.minimum(picked + WINDOW, own[row + 1]))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        chain = (np.arange(len(picked)) - starts[row]) // FILTER_FEATURES
        filters = np.concatenate([[0], np.cumsum(-(-sizes // FILTER_FEATURES))])
        bits = np.zeros((int(filters[-1]), FILTER_BITS), np.uint8)
        for k in range(HASHES):
            bits[filters[row] + chain, (mix(features + np.uint64(k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
        packed = np.packbits(bits, axis=1)
        out += [packed[a:b] for a, b in zip(filters[:-1], filters[1:])]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the filters of the shorter digest of their best overlap with the other, from 0 to 1."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if len(a) > len(b) or len(a) == len(b) and a.tobytes() > b.tobytes():
        a, b = b, a
    x, y = np.bitwise_count(a).sum(1, dtype=float)[:, None], np.bitwise_count(b).sum(1, dtype=float)[None]
    shared = np.bitwise_count(a[:, None] & b[None]).sum(2, dtype=float)
    most = np.minimum(x, y)
    chance = x * y / FILTER_BITS
    cut = chance + CHANCE * (most - chance)
    return float(np.clip((shared - cut) / np.maximum(most - cut, 1e-9), 0, 1).max(1).mean())


COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of the next one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_pairs(rows: list[tuple], ranks: np.ndarray) -> pd.DataFrame:
    """Digests and likeness for rows of doc_id, text and the next document's text."""
    changed = [edited(t, n) for _, t, n in rows]
    every = digests([x.encode() for x in [*(r[1] for r in rows), *changed, *(r[2] for r in rows[-1:])]], ranks)
    own, other, last = every[: len(rows)], every[len(rows) : 2 * len(rows)], every[2 * len(rows) :]
    following = [*own[1:], *last]
    return pd.DataFrame(
        {
            "doc_id": [r[0] for r in rows],
            "n_chars": [len(r[1]) for r in rows],
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in changed],
            "fingerprint": [f.tobytes().hex() for f in own],
            "edited_fingerprint": [f.tobytes().hex() for f in other],
            "near_edited": [likeness(a, b) for a, b in zip(own, other)],
            "near_next": [likeness(a, b) for a, b in zip(own, following)],
        }
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and how they compare with an edited copy and with the next document.

    The next document is that of the next larger doc_id, for the last one the
    first; rows of one doc_id follow each other by their text's hash.  Null
    counts as an empty text.  Equal texts have equal fingerprints.
    """
    bound_batches(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(level_ranks(docs))
    # Borders of ranges are drawn from sampled keys on the driver, so keys must be short.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All but the last document of a range; its first and last one come back as texts, to meet other ranges."""
        held: list[tuple] = []
        edges = []
        for batch in batches:
            rows = held + list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            if rows and not edges:
                edges.append(rows[0])
            pairs = [(i, t, n) for (i, t), (_, n) in zip(rows, rows[1:])]
            if pairs:
                found = compare_pairs(pairs, ranks.value)
                yield _batch(found)
            held = rows[-1:]
        if held:
            edges += held
            yield _batch(pd.DataFrame({"doc_id": [e[0] for e in edges], "edge": ["first", "last"], "text": [e[1] for e in edges]}))

    ranged = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInArrow(neighbours, f"{COLUMNS}, edge string, text string"), "fingerprints")

    # Two rows for each range are left: the last document of one meets the first of the next.
    ends = found.where("edge is not null").select("doc_id", "edge", "text")
    line = Window.orderBy(*order, "edge")
    start = ends.where("edge = 'first'").orderBy(*order).limit(1).select(F.col("text").alias("start"))
    met = ends.withColumn("following", F.lead("text").over(line)).where("edge = 'last'").join(F.broadcast(start))
    rest = met.select("doc_id", "text", F.coalesce("following", "start").alias("following"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                yield compare_pairs([(None if pd.isna(row[0]) else row[0], row[1], row[2])], ranks.value)

    return found.where("edge is null").drop("edge", "text").unionByName(rest.mapInPandas(finish, COLUMNS))


def _batch(rows: pd.DataFrame) -> pa.RecordBatch:
    """Rows with any of the result's columns, the others null."""
    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64()}
    names = [c.split()[0] for c in COLUMNS.split(", ")] + ["edge", "text"]
    values = [pa.array(rows[n], kinds.get(n, pa.string()), from_pandas=True) if n in rows else pa.nulls(len(rows), kinds.get(n, pa.string())) for n in names]
    return pa.RecordBatch.from_arrays(values, names)
