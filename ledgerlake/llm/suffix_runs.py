"""Sampled suffixes of texts, their sorted front-coded runs, and the merge of such runs.

Every stretch of `least` bytes owns one sampled suffix: the one whose first
`PREFIX` bytes have the smallest hash among those inside the stretch.  Equal
stretches therefore sample equal suffixes at the same place, so sorting the
samples brings all repeats together without sorting every suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerlake.llm.common import first_minimum, mix, powers

PREFIX = 32  # bytes of each suffix that are sorted
PARTS = 2  # the stretches of one sample are compared in so many groups
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Samples:
    """Sampled suffixes and the stretches they own, one entry for each sample and part.

    `at` is where the suffix starts, `first` where the first owned stretch
    does, `count` how many stretches follow each other.  `core` hashes the bytes
    that all stretches of the part would share, `whole` all bytes they cover.
    """

    at: np.ndarray
    first: np.ndarray
    count: np.ndarray
    core: np.ndarray
    whole: np.ndarray


class Hasher:
    """Hashes of any byte range of one block, from running sums."""

    def __init__(self, data: np.ndarray):
        self.back = powers(INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])

    def __call__(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self.sums[hi] - self.sums[lo]) * self.back[lo] + (hi - lo).astype(np.uint64))


def sample_suffixes(data: np.ndarray, at: np.ndarray, least: int) -> Samples:
    """Sample the suffixes of all texts of a block; texts shorter than `least` bytes have none."""
    empty = np.zeros(0, np.int64)
    if len(data) < least:
        return Samples(empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64))
    hashed, width = Hasher(data), least - PREFIX + 1
    starts = np.arange(len(data) - PREFIX + 1)
    sample = first_minimum(hashed(starts, starts + PREFIX), width)
    here = np.arange(len(sample))

    part_size = -(-width // PARTS)
    part = (sample - here) // part_size
    inside = np.zeros(len(here) + 1, np.int64)
    whole_texts = np.diff(at) >= least
    np.add.at(inside, at[:-1][whole_texts], 1)
    np.add.at(inside, at[1:][whole_texts] - least + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(here), bool)
    new[1:] = (sample[1:] != sample[:-1]) | (part[1:] != part[:-1]) | ~inside[:-1]
    new[at[:-1][whole_texts]] = True
    first = np.flatnonzero(new & inside)
    stops = np.append(np.flatnonzero(new | ~inside), len(here))
    count = stops[np.searchsorted(stops, first, side="right")] - first
    sample, part = sample[first], part[first]
    core = hashed(sample - part * part_size, sample - (part + 1) * part_size + 1 + least) + part.astype(np.uint64)
    whole = hashed(first, first + count - 1 + least) + mix((sample - first).astype(np.uint64))
    return Samples(sample, first, count, core, whole)


def front_code(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Shared prefix length of each sorted row with the one before, and all bytes after those prefixes."""
    differ = np.ones(rows.shape, bool)
    differ[1:] = rows[1:] != rows[:-1]
    known = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    known[:1] = 0
    return known.astype(np.uint8), rows[np.arange(rows.shape[1]) >= known[:, None]].tobytes()


def decode(known: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """The rows of a front-coded run, each with the length of the prefix it shares with the last."""
    last, at = b"", 0
    for k in known:
        if k < PREFIX:
            last = last[:k] + rest[at : at + PREFIX - k]
            at += PREFIX - k
        yield k, last


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bool, bytes]]:
    """Merge sorted runs; yields the run of the next row, whether it equals the row before, and the row.

    A loser tree whose entries remember how many bytes they share with the last
    winner.  Whoever shares more is smaller; only on a tie are bytes compared,
    and then only those beyond the shared ones.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    done = (-1, b"")
    heads = [next(r, done) for r in runs] + [done] * (size - len(runs))
    shared = [h[0] for h in heads]  # -1: the run has ended
    rows = [h[1] for h in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = shared[a], shared[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        left, right = rows[a], rows[b]
        while x < PREFIX and left[x] == right[x]:
            x += 1
        if x == PREFIX or left[x] < right[x]:
            shared[b] = x
            return a, b
        shared[a] = x
        return b, a

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner, started = build(1), False
    while shared[winner] >= 0:
        yield winner, started and shared[winner] == PREFIX, rows[winner]
        started = True
        shared[winner], rows[winner] = next(runs[winner], done)
        node = winner + size >> 1
        while node:
            other = losers[node]
            if shared[winner] < shared[other]:
                winner, losers[node] = other, winner
            elif shared[winner] == shared[other]:
                winner, losers[node] = play(winner, other)
            node >>= 1
