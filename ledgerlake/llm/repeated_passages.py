"""Removal of long passages that occur more than once in a corpus.

Tasks sort sampled suffixes of their texts into front-coded runs, one for each
range of suffixes.  The runs of a range meet in one task, which merges them.
Suffixes that occur once are dropped there; what remains is settled by
comparing the bytes around equal suffixes by their hashes.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import blocks, bound_batches, mix, stored, utf8
from ledgerlake.llm.suffix_runs import PREFIX, Hasher, decode, front_code, merge, sample_suffixes

BLOCK = 1 << 18
RUN_BYTES = 16 << 20  # text whose samples one run holds
RANGE_BYTES = 24 << 20  # text whose samples one merge gets, on average
MOST_RANGES = 20_000
PER_RANGE = 32  # suffixes that are looked at to place each border

RUNS = [("range", pa.int32()), ("known", pa.binary()), ("rest", pa.binary()), ("copies", pa.binary()), ("entries", pa.binary())]
ENTRY = np.dtype([("doc", "<i8"), ("first", "<u4"), ("count", "u1"), ("core", "<u4"), ("whole", "<u8")])
FOUND = "same long, whole long, doc long, first long, count int"


def range_borders(docs: DataFrame, least: int) -> list[bytes]:
    """Suffix prefixes that split all sampled suffixes into ranges of about equal size.

    A suffix that is very frequent becomes several equal borders, between which
    its occurrences are dealt out.
    """
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = min(MOST_RANGES, 1 + size // RANGE_BYTES)
    if ranges == 1:
        return []
    share = min(1.0, PER_RANGE * ranges / rows)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column(0))
            out = []
            for i, j in blocks(at, BLOCK):
                text = data[at[i] : at[j]]
                found = np.unique(sample_suffixes(text, at[i : j + 1] - at[i], least).at)
                out += [text[k : k + PREFIX].tobytes() for k in found[:: 1 + len(found) // (4 * (j - i))]]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["prefix"])

    seen = sorted(bytes(r[0]) for r in docs.select("text").sample(share, seed=1).mapInArrow(pick, "prefix binary").collect())
    return [seen[len(seen) * k // ranges] for k in range(1, ranges)] if seen else []


def sorted_runs(docs: DataFrame, least: int, borders: list[bytes]) -> DataFrame:
    """Front-coded runs of sampled suffixes, cut at the borders; `docs` has `doc` and `text`."""
    words = _words(np.frombuffer(b"".join(borders), np.uint8).reshape(-1, PREFIX))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, entries, size = [], [], 0
        for batch in batches:
            data, at = utf8(batch.column(1))
            docs = batch.column(0).to_numpy()
            for i, j in blocks(at, BLOCK):
                text, own = data[at[i] : at[j]], at[i : j + 1] - at[i]
                found = sample_suffixes(text, own, least)
                row = np.searchsorted(own, found.first, side="right") - 1
                entry = np.zeros(len(row), ENTRY)
                entry["doc"], entry["first"], entry["count"] = docs[i:j][row], found.first - own[row], found.count
                entry["core"], entry["whole"] = found.core >> np.uint64(32), found.whole
                rows.append(text[found.at[:, None] + np.arange(PREFIX)])
                entries.append(entry)
                size += len(text)
                if size >= RUN_BYTES:
                    yield _run(np.concatenate(rows), np.concatenate(entries), words)
                    rows, entries, size = [], [], 0
        if rows:
            yield _run(np.concatenate(rows), np.concatenate(entries), words)

    return docs.mapInArrow(run, "range int, known binary, rest binary, copies binary, entries binary")


def _words(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of numbers that sort alike."""
    return np.ascontiguousarray(rows).view(">u8").astype(np.uint64)


def _run(rows: np.ndarray, entries: np.ndarray, borders: np.ndarray) -> pa.RecordBatch:
    """Sort one run and cut it; occurrences of a suffix that equals borders are dealt over their ranges."""
    words = _words(rows)
    order = np.lexsort(words.T[::-1])
    rows, words, entries = rows[order], words[order], entries[order]
    low, spread = np.zeros(len(rows), np.int64), np.ones(len(rows), np.int64)
    passed = 0
    for key, times in Counter(map(tuple, borders.tolist())).items():
        at, end = _search(words, key, "left"), _search(words, key, "right")
        low[at:end], spread[at:end] = passed + 1, times
        passed += times
        low[end:] = passed
    range_ = low + (mix(entries["doc"].view(np.uint64)) % spread.astype(np.uint64)).astype(np.int64)
    order = np.argsort(range_, kind="stable")
    rows, entries, range_ = rows[order], entries[order], range_[order]
    out: list[list] = [[] for _ in RUNS]
    for part in np.unique(range_):
        a, b = np.searchsorted(range_, [part, part + 1])
        known, _ = front_code(rows[a:b])
        distinct = np.flatnonzero(known < PREFIX)
        known, rest = front_code(rows[a:b][distinct])
        copies = np.diff(np.append(distinct, b - a)).astype(np.uint32)
        for column, value in zip(out, (int(part), known.tobytes(), rest, copies.tobytes(), entries[a:b].tobytes())):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, (_, t) in zip(out, RUNS)], names=[n for n, _ in RUNS])


def _search(words: np.ndarray, key: tuple, side: str) -> int:
    """Where `key` belongs among sorted rows of numbers."""
    lo, hi = 0, len(words)
    for k, value in enumerate(key):
        column = words[lo:hi, k]
        a, b = np.searchsorted(column, np.uint64(value), "left"), np.searchsorted(column, np.uint64(value), "right")
        if a == b:
            return lo + int(a)
        lo, hi = lo + int(a), lo + int(b)
    return lo if side == "left" else hi


def _merger(borders: list[bytes]):
    """The function that merges the runs of one range and keeps what may be repeated."""
    spread = {b for b, c in zip(borders, borders[1:]) if b == c}

    def merge_range(runs: pd.DataFrame) -> pd.DataFrame:
        copies = [np.frombuffer(c, np.uint32) for c in runs["copies"]]
        entries = [np.frombuffer(e, ENTRY) for e in runs["entries"]]
        ends = [np.concatenate([[0], np.cumsum(c, dtype=np.int64)]) for c in copies]
        place, names, kept = [0] * len(runs), [], []
        group: list[tuple[int, int]] = []

        def close(row: bytes) -> None:
            total = sum(int(copies[r][k]) for r, k in group) if len(group) < 2 else 2
            if total > 1 or row in spread:
                name = int.from_bytes(hashlib.blake2b(row, digest_size=8).digest(), "little")
                for r, k in group:
                    kept.append(entries[r][ends[r][k] : ends[r][k + 1]])
                    names.append(name)

        last = b""
        for r, equal, row in merge([decode(k, s) for k, s in zip(runs["known"], runs["rest"])]):
            if not equal and group:
                close(last)
                group = []
            group.append((r, place[r]))
            place[r] += 1
            last = row
        if group:
            close(last)
        if not kept:
            return pd.DataFrame({c: [] for c in ("same", "whole", "doc", "first", "count")})
        name = np.repeat(np.array(names, np.uint64), [len(k) for k in kept])
        found = np.concatenate(kept)
        same = mix(name + mix(found["core"].astype(np.uint64)))
        _, back, number = np.unique(same, return_inverse=True, return_counts=True)
        shared = number[back] > 1
        if spread:
            shared |= np.isin(name, [int.from_bytes(hashlib.blake2b(b, digest_size=8).digest(), "little") for b in spread])
        found, same = found[shared], same[shared]
        return pd.DataFrame({"same": same.view(np.int64), "whole": found["whole"].view(np.int64), "doc": found["doc"], "first": found["first"], "count": found["count"]})

    return merge_range


def stretch_hashes(docs: DataFrame, least: int) -> DataFrame:
    """A row for each stretch listed in `_parts`: its hash, place, and whether its repeats are still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, texts, docs = (batch.column(c) for c in ("_parts", "text", "_doc"))
            rows = np.flatnonzero(parts.is_valid().to_numpy(zero_copy_only=False))
            out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
            for i in rows.tolist():
                data, at = utf8(texts.slice(i, 1))
                hashed = Hasher(data[at[0] : at[1]])
                listed = parts[i].values
                first, count, open_ = (listed.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
                places = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                out[0].append(hashed(places, places + least).view(np.int64))
                out[1].append(np.full(len(places), docs[i].as_py()))
                out[2].append(places)
                out[3].append(np.repeat(open_, count))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["stretch", "doc", "at", "open"])

    return docs.mapInArrow(run, "stretch long, doc long, at long, open long")


def cut_out(text: Column, spans: Column) -> Column:
    """The bytes of a text outside the given spans, with the number of removed bytes and runs."""

    @arrow_udf("kept binary, n_removed long, n_spans long")
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, at = utf8(texts)
        kept, removed, runs = [], np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i in range(len(texts)):
            own = data[at[i] : at[i + 1]]
            if spans[i].is_valid and len(listed := spans[i].values):
                edges = np.zeros(len(own) + 1, np.int64)
                np.add.at(edges, listed.field(0).to_numpy(), 1)
                np.add.at(edges, listed.field(1).to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed[i], runs[i] = gone.sum(), gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()
                own = own[~gone]
            kept.append(own.tobytes())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed), pa.array(runs)], ["kept", "n_removed", "n_spans"])

    return run(text, spans)


def readable(kept: Column) -> Column:
    """Bytes as text, without the parts of characters that a cut has left.

    Where there are such parts, replacement characters (U+FFFD) of the text go with them.
    """
    text = kept.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))


def remove_repeated_passages(docs: DataFrame, least: int = 200) -> DataFrame:
    """Add `kept`, `n_removed` and `n_spans`: texts without the bytes of any `least`-byte string that starts twice.

    Texts count as UTF-8 bytes, null as empty; matches never cross texts, and
    all copies of a passage go.  `kept` may begin or end inside a character.
    Rows that repeat each other count as separate texts.  Columns of the three
    new names are replaced, and so are `_doc`, `_parts` and `_spans`; all others stay.
    """
    if not PREFIX * 2 <= least <= 255 + PREFIX:
        raise ValueError(f"least must be from {PREFIX * 2} to {255 + PREFIX} bytes")
    bound_batches(docs)
    columns = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans", "_doc", "_parts", "_spans")]
    texts = docs.select(F.xxhash64(*[c for c in ("doc_id", "text") if c in columns]).alias("_doc"), *columns)
    slim = texts.select(F.col("_doc").alias("doc"), "text")
    borders = range_borders(docs, least)
    runs = sorted_runs(slim, least, borders)
    found = stored(runs.groupBy("range").applyInPandas(_merger(borders), FOUND), "repeats")

    # Stretches around equal suffixes: equal as a whole, or to be compared one by one.
    units = found.groupBy("same", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first", "count")).alias("one"))
    units = stored(units.withColumn("variants", F.count("*").over(Window.partitionBy("same"))), "units")
    equal = found.join(units.where("copies > 1").select("same", "whole"), ["same", "whole"])
    spans = equal.select("doc", F.col("first").alias("lo"), (F.col("first") + F.col("count") - 1 + least).alias("hi"))
    open_ = F.struct("one.first", "one.count", (F.col("copies") == 1).cast("long").alias("open"))
    parts = units.where("variants > 1").select("one.doc", open_.alias("part")).groupBy("doc").agg(F.collect_list("part").alias("_parts"))
    # All columns go along, so that this join and the last one share one shuffle of the texts.
    stretches = stretch_hashes(texts.join(parts.withColumnRenamed("doc", "_doc"), "_doc", "left"), least)
    again = stretches.withColumn("times", F.count("*").over(Window.partitionBy("stretch"))).where("times > 1 and open = 1")
    spans = spans.union(again.select("doc", F.col("at").alias("lo"), (F.col("at") + least).alias("hi")))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("_spans")).withColumnRenamed("doc", "_doc")
    joined = texts.join(spans, "_doc", "left").withColumn("_cut", cut_out(F.col("text"), F.col("_spans")))
    return joined.select(*columns, "_cut.*")


def passage_report(docs: DataFrame, least: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of what `remove_repeated_passages` keeps."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    done = remove_repeated_passages(docs.select("doc_id", "text"), least)
    return done.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
