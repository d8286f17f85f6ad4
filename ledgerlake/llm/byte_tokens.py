"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

Each piece of a text is merged on its own.  A segment tree over the piece's
bytes holds the lowest rank of any neighbouring pair, the leftmost on ties, at
its root; a merge changes three of its leaves.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import bound_batches

# How the vocabulary's texts are split before merging.  White space is the Unicode property, without control separators.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
NO_PAIR = 1 << 62


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Token ids of a piece: the pair of lowest rank is merged first, until no neighbours form a token."""
    n = len(piece)
    leaves = 1 << max(0, n - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    end = list(range(1, n + 1))  # where the token that starts at a byte ends, and the next one starts
    before = list(range(-1, n))  # where the token before it starts

    def pair(start: int) -> int:
        """The rank of a token joined with the next one, above the place, so that the leftmost is the lowest of equals."""
        following = end[start]
        rank = ranks.get(piece[start : end[following]]) if following < n else None
        return NO_PAIR if rank is None else rank * leaves + start

    for start in range(n - 1):
        tree[leaves + start] = pair(start)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(start: int, value: int) -> None:
        node = leaves + start
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    while n > 1 and tree[1] < NO_PAIR:
        start = tree[1] % leaves
        gone = end[start]
        end[start] = end[gone]
        before[end[gone]] = start
        update(gone, NO_PAIR)
        update(start, pair(start))
        if start:
            update(before[start], pair(before[start]))

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class PairRanks:
    """The ranks of many neighbouring pairs at once, by the ids of their tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.keys = np.array(sorted(found) or [-1])
        self.found = np.array([found.get(k, -1) for k in self.keys.tolist()])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """-1 for pairs that form no token, as for those with a missing token, whose id is -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.found[at], -1)


def merge_side_by_side(pieces: list[bytes], letters: np.ndarray, ranks: PairRanks) -> list[list[int]]:
    """What `merge` gives for each piece, one merge in every piece at a time; `letters` has the ids of single bytes.

    Each piece has `width` places, the last of which is always free and stands for a missing neighbour.
    """
    width = 1 << max(map(len, pieces)).bit_length()
    place, sizes = np.arange(width), np.array([*map(len, pieces)])[:, None]
    data = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in pieces), np.uint8).reshape(-1, width)
    token = np.where(place < sizes, letters[data], -1)
    end = np.tile(np.minimum(place + 1, width - 1), len(pieces))
    before = np.tile((place - 1) % width, len(pieces))

    def leaf(rank: np.ndarray, start: np.ndarray) -> np.ndarray:
        return np.where(rank < 0, NO_PAIR, rank * width + start)

    trees = np.full((len(pieces), 2 * width), NO_PAIR)
    trees[:, width:-1] = leaf(ranks(token[:, :-1], token[:, 1:]), place[:-1])
    for level in reversed(range(width.bit_length() - 1)):
        below = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])

    token, tree = token.ravel(), trees.ravel()
    rows = np.arange(len(pieces))
    while len(rows := rows[trees[rows, 1] < NO_PAIR]):
        own, root = rows * width, rows * (2 * width)
        rank, start = np.divmod(tree[root + 1], width)
        gone, last = end[own + start], before[own + start]
        following = end[own + gone]
        end[own + start], before[own + following] = following, start
        token[own + start], token[own + gone] = rank, -1
        joined = ranks(np.stack([rank, token[own + last]]), np.stack([token[own + following], rank]))
        node = np.stack([gone, start, last]) + width
        tree[root + node[0]] = NO_PAIR
        tree[root + node[1:]] = leaf(joined, np.stack([start, last]))
        while node[0, 0] > 1:
            node >>= 1
            child = root + 2 * node
            tree[root + node] = np.minimum(tree[child], tree[child + 1])
    ids, counts = token[token >= 0].tolist(), np.cumsum([0, *(token.reshape(-1, width) >= 0).sum(1)]).tolist()
    return [ids[i:j] for i, j in zip(counts, counts[1:])]


class ByteEncoder:
    """Encodes texts in batches and remembers the ids of their pieces, most of which occur again."""

    def __init__(self, path: str, remembered: int = 3_000_000, short: int = 31, together: int = 4096):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pairs = PairRanks(self.ranks)
        self.pieces = regex.compile(PIECE).findall
        self.remembered, self.short, self.together = remembered, short, together
        self._forget()

    def _forget(self) -> None:
        """Pieces are numbered as they come; the ids of piece k are `ids[at[k]:at[k + 1]]`."""
        self.numbers = defaultdict(count().__next__)
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merged(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece; short ones of like length are merged side by side."""
        found = [[self.ranks[x]] if x in self.ranks else merge(x, self.ranks) if len(x) > self.short else None for x in pieces]
        short = sorted((k for k, ids in enumerate(found) if ids is None), key=lambda k: len(pieces[k]))
        for i in range(0, len(short), self.together):
            part = short[i : i + self.together]
            for k, ids in zip(part, merge_side_by_side([pieces[k] for k in part], self.letters, self.pairs)):
                found[k] = ids
        return found

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin and end."""
        if len(self.ids) > self.remembered:
            self._forget()
        number = self.numbers.__getitem__
        split = [np.fromiter(map(number, self.pieces(text)), np.int32) for text in texts]
        new = [*islice(reversed(self.numbers), len(self.numbers) - len(self.at) + 1)][::-1]
        found = self._merged([x.encode() for x in new])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.at = np.append(self.at, self.at[-1] + np.cumsum([*map(len, found)], dtype=np.int64))

        pieces = np.concatenate([np.zeros(0, np.int32), *split])
        sizes = np.diff(self.at)[pieces]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.at[pieces] - ends[:-1], sizes)]
        return ids, ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """One encoder for each worker process and vocabulary file."""
    return ByteEncoder(path)


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of whole texts, without special tokens; none for null and empty ones."""

    @arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        ids, at = encoder(vocabulary).encode(x or "" for x in texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))

    # Declared so, ids that are used twice, as they are and decoded, are still computed once.
    return run.asNondeterministic()(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The bytes that token ids stand for.  Ids cut anywhere may end inside a character, so they are no text yet."""

    @arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        own = encoder(vocabulary).decode
        return pa.array([own(x.values.to_pylist()) if x.is_valid else None for x in lists], pa.binary())

    return run(ids)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, ids and decoded (the bytes made from the ids again) of every document.

    Texts that are null or empty have no ids.  Repeated rows give repeated
    results; other columns of `docs` are not read.
    """
    bound_batches(docs)
    path = vocabulary or default_vocabulary()
    encoded = docs.select("doc_id", encode(F.col("text"), path).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), path).alias("decoded"))
