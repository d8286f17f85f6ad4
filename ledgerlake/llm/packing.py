"""Packing of documents into training sequences of a fixed token length.

Pieces are dealt into groups, each packed best-fit decreasing.  Dual-feasible
functions give every group a lower bound on its number of sequences, which
certifies it or shows a gap.  Loose sequences are then dissolved, and their
documents meet those of other groups in the next, much smaller round.
"""

from __future__ import annotations

import os
import zlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import bound_batches, stored
from ledgerlake.llm.word_tokens import encoder

PIECES = "array<struct<piece int, start long, length long, ids_crc32 long>>"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(text: Column, vocabulary: str, capacity: int, end_id: int = 0) -> Column:
    """Cut a text's token ids and a closing `end_id` into pieces of `capacity` tokens; null counts as empty."""

    @arrow_udf(PIECES)
    def run(texts: pa.Array) -> pa.Array:
        encode, end = encoder(vocabulary).text, int(end_id).to_bytes(4, "little")
        step = 4 * capacity
        counts, sizes, sums, starts, pieces = [], [], [], [], []
        for text in texts:
            ids = encode(text.as_py() or "") + end
            cut = range(0, len(ids), step)
            counts.append(len(cut))
            for k, i in enumerate(cut):
                part = ids[i : i + step]
                pieces.append(k)
                starts.append(i // 4)
                sizes.append(len(part) // 4)
                sums.append(zlib.crc32(part))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        columns = [pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, sizes, sums))]
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"]))

    return run(text)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The fewest sequences that any packing of `lengths` can need, as far as dual-feasible functions show.

    One family counts pieces over capacity - t as full ones and drops those
    under t; the other rounds lengths down to k-ths of the capacity.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    above = len(lengths) - np.cumsum(count)
    t = np.arange(capacity // 2 + 1)
    best = int(np.max(-(-(above[capacity - t] * capacity + total[capacity - t + 1] - total[t]) // capacity)))
    for k in range(2, 21):
        scaled = np.arange(capacity + 1) * (k + 1)
        # Exact multiples keep their length; all are in units of 1 / (k * capacity).
        worth = np.where(scaled % capacity == 0, np.arange(capacity + 1) * k, scaled // capacity * capacity)
        best = max(best, int(-(-(count * worth).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, longest first, each into the fullest sequence that takes it."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the room they have left
    rooms = 0  # bit r is set if some sequence has room r
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            s = free[room].pop()
            if not free[room]:
                rooms &= ~(1 << room)
        else:
            room, s = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = s, used[s]
        used[s] += size
        if room > size:
            free[room - size].append(s)
            rooms |= 1 << room - size
    return sequence, offset


def _filler(capacity: int, first: int, last: bool):
    """The function that packs one group; its sequences are numbered from group `first` on."""

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values([c for c in ("doc_id", "piece") if c in rows], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        gap = len(filled) - lower_bound(lengths, capacity)
        loose = np.zeros(len(filled), bool)
        if not last:
            open_ = min(int((filled < 0.99 * capacity).sum()), len(filled) // 2)
            loose[np.argsort(filled, kind="stable")[: max(1 + 2 * gap, open_)]] = True
        rows["sequence_id"], rows["offset"], rows["_free"] = (first + key[0] << 32) + sequence, offset, loose[sequence]
        return rows

    return fill


def pack(pieces: DataFrame, capacity: int = 2048, group_size: int = 50_000) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Each round groups at most about `group_size` pieces, certifies groups by
    `lower_bound` and sets the loosest sequences free for the next round: those
    with over 1 % of room, up to half of them, or two and more for each sequence
    over the bound.  The last round is the one that fits a single group.  Columns of those two names
    are replaced; an empty table gives an empty result.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in kept)
    left, done, first = pieces.select(*kept), [], 0
    while True:
        left = stored(left, "pieces")
        groups = max(1, -(-left.count() // group_size))
        last = groups == 1
        deal = F.pmod(F.xxhash64(*[c for c in ("doc_id", "piece") if c in kept] or kept), F.lit(groups))
        packed = left.withColumn("_group", deal).groupBy("_group").applyInPandas(_filler(capacity, first, last), f"{schema}, sequence_id long, offset long, _free boolean")
        packed = stored(packed, "packed")
        done.append(packed.where(~F.col("_free")).drop("_free"))
        if last:
            return reduce(DataFrame.unionByName, done)
        left, first = packed.where("_free").select(*kept), first + groups


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack whole documents; only those over `capacity` tokens are cut.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Repeated rows are packed as often as they occur.
    """
    bound_batches(docs)
    cut = token_pieces(F.col("text"), vocabulary or default_vocabulary(), capacity)
    return pack(docs.select("doc_id", F.inline(cut)), capacity)
