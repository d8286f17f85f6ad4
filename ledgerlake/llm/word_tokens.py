"""Token ids of a word-end BPE vocabulary file, with each distinct word encoded once.

The vocabulary splits texts at white space, so a text's ids are the ids of its
words in order.  Words of Latin letters are encoded by merge ranks, which gives
the same ids several times faster; all others go through the vocabulary's own
library.
"""

from __future__ import annotations

import json
from array import array
from functools import cached_property, lru_cache

import regex

# Words are split like this before merging, by the vocabulary file's own rule.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
END_BYTE = b"\xff"  # never occurs in UTF-8
CLOSING = (".", ",")
# Names of special tokens, and separators on which libraries differ, are left to the vocabulary's own library.
SPECIAL = regex.compile(r"<\||[\x1c-\x1f]")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Maps words to the little-endian 32-bit ids of their tokens."""

    def __init__(self, path: str, remembered: int = 150_000):
        import tiktoken

        self.path = path
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        added = {x["content"] for x in described["added_tokens"]}
        letters, ranks = byte_letters(), {}
        for token, rank in described["model"]["vocab"].items():
            if token not in added:
                body = token.removesuffix(WORD_END)
                ranks[bytes(letters[c] for c in body) + END_BYTE * (body != token)] = rank
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _whole(self, word: str) -> bytes:
        return array("I", self._library.encode(word, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        return array("I", self.merge(piece.encode() + END_BYTE)).tobytes()

    def _any(self, word: str) -> bytes:
        try:
            word.encode("latin-1")
        except UnicodeEncodeError:
            return self._whole(word)
        return self._latin(word.lower())

    def _latin(self, word: str) -> bytes:
        """Ids of a lower-case word whose characters all are below 256."""
        if word.isalpha():
            return self._piece(word)
        if word[-1:] in CLOSING and word[:-1].isalpha():
            return (self.known.get(word[:-1]) or self._piece(word[:-1])) + self._piece(word[-1])
        if SPECIAL.search(word):
            return self._whole(word)
        return b"".join(map(self._piece, PIECE.findall(word)))

    def text(self, text: str) -> bytes:
        encode = self._latin
        try:
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            encode = self._any
        words, known = text.split(" "), self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > self.remembered:
                known.clear()
            known.update({w: encode(w) for w in set(words) if w not in known})
            return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and vocabulary file."""
    return WordEncoder(path)
