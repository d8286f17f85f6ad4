"""Infilled texts, byte-level tokens and resampling on small rows that are made up here, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import byte_tokens, infilling, resampling

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", " \n\t", "x", " x", "x ", "日本 語 😀😀 y", "has <P> in it " * 9, "a<", "<S", "\x1c \x85  a\x00b", "word" * 9000, "é " * 300, "it's WE'LL 3½ ٣٤  \n\n  end  "]
SCHEMA = "doc_id long, text string, form string, output string, ids string, words int"


def invented(seed: int) -> str:
    """Made-up text of random words and gaps."""
    pick = random.Random(seed)
    return "".join("".join(pick.choices("abcdéß語", k=pick.randint(1, 9))) + pick.choice([" ", "  ", "\n", ", ", "\t", "7 "]) for _ in range(pick.randint(1, 900)))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rows = [*enumerate(ODD), *((100 + k, invented(k)) for k in range(150)), (500, "megabytes of text, " * 60_000)]
    return [*rows, rows[40], (None, invented(7))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like those of the results."""
    return spark.createDataFrame([(i, t, "f", "o", "i", 3) for i, t in texts], SCHEMA).repartition(3)


def test_learned_index_is_exact():
    pick = np.random.default_rng(1)
    for steps in ([], [5], pick.integers(1, 9, 10_000), pick.integers(1, 5000, 3000), [1] * 5000 + [10**6] + [1] * 5000):
        offsets = np.cumsum(np.array(steps, np.int64))
        index = infilling.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(index.first) < 20


def test_infilled_texts_equal_brute_force(docs, texts):
    want = Counter()
    for i, t in texts:
        t = t or ""
        words = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", t)
        digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(words) + 1) for x in h[:2])
        p, m, s = ("".join(words[x:y]) for x, y in ((0, a), (a, b), (b, None)))
        if not t or re.search("<[PSM]>", t) or h[2] % 100 >= 50:
            want[i, len(words), "plain", None, None, t] += 1
        elif h[3] % 100 < 80:
            want[i, len(words), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"] += 1
        else:
            want[i, len(words), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"] += 1
    cut = infilling.infill_documents(docs)
    assert Counter(map(tuple, cut.collect())) == want
    back = cut.select("doc_id", infilling.restored("output", "form")).collect()
    assert Counter(map(tuple, back)) == Counter((i, t or "") for i, t in texts)


def test_byte_tokens_equal_the_library(docs, texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in byte_tokens.encode_documents(docs).collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in texts)


def test_merging_takes_the_leftmost_of_equal_pairs():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    assert byte_tokens.merge(b"aaab", ranks) == [2, 3]
    assert byte_tokens.merge(b"aaaaa", ranks) == [2, 2, 0]
    assert byte_tokens.merge(b"baab", ranks) == [1, 4]
    assert byte_tokens.merge(b"b", ranks) == [1]
    letters = np.zeros(256, int)
    letters[ord("b")] = 1
    pieces = [b"b", b"aaab", b"ab", b"aaaaa", b"baab", b"a" * 31, b"abaabaaab"]
    assert byte_tokens.merge_side_by_side(pieces, letters, byte_tokens.PairRanks(ranks)) == [byte_tokens.merge(x, ranks) for x in pieces]


@pytest.mark.parametrize("most_words", [1, 3])
def test_resampling_equals_brute_force(spark, docs, texts, most_words):
    target = spark.createDataFrame([(1, "aa bb, cc 7"), (2, None), (3, "Éa語 aa")], "item_id long, text string")

    def grams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + n]) for n in range(1, most_words + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 1000 for x in runs]

    every, wanted = Counter(), Counter()
    for _, text in texts:
        every.update(grams(text)[1])
    for row in target.collect():
        wanted.update(grams(row["text"])[1])
    size, wanted_size = every.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[k] + 1) * (size + 1000) / ((every[k] + 1) * (wanted_size + 1000)))) for k in range(1000)]
    rows = []
    for i, text in texts:
        n, found = grams(text)
        h = int(hashlib.sha256(f"5:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[k] for k in found)
        rows.append((n >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), i, len(found), weight))
    fit = sorted((-score, -1 if i is None else i, n, weight) for ok, score, i, n, weight in rows if ok)
    drawn = {k + 1: (None if i < 0 else i, n, weight, -score) for k, (score, i, n, weight) in enumerate(fit[: 30 * len(fit) // 100])}
    got = resampling.resample_documents(docs, target, percent=30, most_words=most_words, buckets=1000, seed=5).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter((i, n, weight, score) for _, score, i, n, weight in rows)
    assert {r["rank"]: tuple(r)[:4] for r in got if r["rank"]} == drawn


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    assert infilling.infill_documents(none).count() == byte_tokens.encode_documents(none).count() == resampling.resample_documents(none, none).count() == 0
    assert resampling.resample_documents(docs, none).where("rank is not null").count() > 0
