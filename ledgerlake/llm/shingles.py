"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.common import mix, powers

WORD = powers(0x9E3779B97F4A7C15, 1 << 12)
PLACE = mix(powers(0xC2B2AE3D27D4EB4F, 64)) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z lower-cased, and n+1 offsets of each text's words.

    Words are runs of bytes other than space, tab and line ends.
    """
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= SPACE[data[:-1]]
    starts_text = at[:-1][at[:-1] < at[1:]]
    first[starts_text] = inside[starts_text]
    where = np.flatnonzero(first)
    if not len(where):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    place = np.arange(len(data)) - np.repeat(where, np.diff(np.append(where, len(data)))) if where[0] == 0 else None
    if place is None:
        place = np.arange(len(data)) - np.concatenate([np.zeros(where[0], np.int64), np.repeat(where, np.diff(np.append(where, len(data))))])
    weight = WORD[place & (len(WORD) - 1)] + (place >> 12).astype(np.uint64)
    letters = np.where(inside, mix(LOWER[data].astype(np.uint64) + np.uint64(1)), np.uint64(0))
    return mix(np.add.reduceat(letters * weight, where)), np.searchsorted(where, at)


def shingle_hashes(data: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `words` words and their offsets by text; a shorter text counts as one run."""
    hashes, ends = word_hashes(data, at)
    sizes = np.diff(ends)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    start = np.arange(offsets[-1]) + np.repeat(ends[:-1] - offsets[:-1], counts)
    left = np.repeat(ends[1:], counts) - start
    total = np.minimum(left, words).astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        total += np.where(left > k, padded[start + k], np.uint64(0)) * PLACE[k]
    return mix(total), offsets
