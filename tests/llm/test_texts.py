"""Corpus operators on small rows that are made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import fingerprints, language, license_scan, mixing, near_duplicates, packing, repeated_passages, toxicity
from ledgerlake.llm.components import components
from ledgerlake.llm.suffix_runs import PREFIX, decode, front_code, merge

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river carries small boats past old stone houses while children wave from narrow wooden bridges every warm summer evening".split()


def invented(seed: int, words: int) -> str:
    """Made-up text of random words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, shared = invented(1, 120), invented(2, 45)
    rows = [(k, invented(10 + k, 60 + k)) for k in range(12)]
    rows += [(20, base), (21, base), (22, base.replace(base.split()[60], "changed")), (23, f"{base} more words here"), (24, f"x {shared} y"), (25, f"{invented(3, 9)} {shared}")]
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, "one"), (34, "One"), (35, "two words"), (36, "é" * 500), (37, "ab\x00" * 200), (38, "日本語のテキスト。" * 40)]
    return rows + [(40, invented(4, 6000)), (20, base), (None, shared)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 3}", None) for i, t in texts], SCHEMA).repartition(3)


def test_merge_of_front_coded_runs_sorts_all_rows():
    pick = np.random.default_rng(5)
    runs, every = [], []
    for size in (0, 1, 40, 300):
        rows = np.unique(pick.integers(0, 2, (size, PREFIX), np.uint8), axis=0) if size else np.zeros((0, PREFIX), np.uint8)
        every += [r.tobytes() for r in rows]
        known, rest = front_code(rows)
        runs.append(decode(known.tobytes(), rest))
    runs.append(decode(bytes(1), every[0]))
    merged = list(merge(runs))
    assert [row for *_, row in merged] == sorted([*every, every[0]])
    assert [equal for _, equal, _ in merged] == [False, *(a[2] == b[2] for a, b in zip(merged, merged[1:]))]


def test_repeated_passages_equal_brute_force(docs, texts):
    least, starts = 200, Counter()
    every = [(i, (t or "").encode()) for i, t in texts]
    for _, data in every:
        starts.update(data[p : p + least] for p in range(len(data) - least + 1))
    want = Counter()
    for i, data in every:
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - least + 1):
            if starts[data[p : p + least]] > 1:
                gone[p : p + least] = True
        runs = int((gone[1:] > gone[:-1]).sum() + gone[0])
        want[i, len(data), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.passage_report(docs).collect())) == want


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(docs, texts, words, percent):
    sets: dict = {}
    for i, t in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.setdefault((i, t), {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set())
    group = {i: i for i, _ in sets if i is not None}
    for _ in range(len(sets)):
        for (i, _), a in sets.items():
            for (j, _), b in sets.items():
                if i is not None and j is not None and a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.group_near_duplicates(docs.where("doc_id is not null"), words, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group and len(got) == len(group)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for (i, _), s in sets.items() if i is not None}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 120)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_packing_keeps_every_token_and_meets_the_bound(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for i, t in texts:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = ids[k : k + 2048]
            want[i, k // 2048, k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    rows = packing.pack_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= packing.lower_bound(np.array([r["length"] for r in rows]), 2048) + 1


def test_packing_in_several_rounds(spark):
    pick = random.Random(3)
    sizes = [pick.randint(1, 100) for _ in range(3000)]
    rows = packing.pack(spark.createDataFrame([(k, 0, s) for k, s in enumerate(sizes)], "doc_id long, piece int, length long"), 100, group_size=400).collect()
    assert sorted(r["length"] for r in rows) == sorted(sizes)
    # Groups of a few hundred pieces, half of them large, can't all be filled: 2 % over the bound is what they may cost.
    assert len({r["sequence_id"] for r in rows}) <= packing.lower_bound(np.array(sizes), 100) * 1.02 + 1


def test_mixing_repeats_small_sources_and_drops_nothing(spark):
    rows = [(k, "w " * 20, None, "big" if k < 900 else "small" if k < 999 else None, 1) for k in range(1000)] + [(2000, None, None, "big", 0)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), most_repeats=2.0)
    times = Counter(r["doc_id"] for r in mixed.collect())
    assert set(times) == {r[0] for r in rows} and max(times.values()) <= 2
    assert all(times[k] == 1 for k in range(900)) and sum(times[k] for k in range(900, 999)) > 120
    tokens = np.array([900.0, 90, 10])
    flat = mixing.find_exponent(tokens, target_entropy=1.0)
    assert abs(mixing.entropy(mixing.weights_at(tokens, flat)) - 1.0) < 1e-6
    assert mixing.repetition(tokens, mixing.weights_at(tokens, mixing.find_exponent(tokens, 3.0))).max() <= 3.0 + 1e-6


def test_languages_are_told_apart(spark):
    pick = random.Random(8)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["ción", "que", "ado", "ez"], "cc": ["keit", "sch", "ung", "ü"]}
    rows = [(k, " ".join("".join(pick.choices(parts[lang], k=2)) for _ in range(60)), lang, "s", 0) for k in range(300) for lang in [sorted(parts)[k % 3]]]
    odd = [(900, None, "aa", "s", 0), (901, "", None, "s", 0), (902, "12 !? 3", "bb", "s", 0)]
    got = {r["doc_id"]: r for r in language.predict_languages(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert all(got[k]["lang_pred"] == lang for k, _, lang, *_ in rows)
    assert all(got[k]["lang_pred"] == "und" and got[k]["score"] == 0 for k, *_ in odd)
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in got.items())


def test_toxic_texts_score_higher(spark):
    # The insults are mild and placed at random in made-up text.
    rows = [(k, invented(k, 80) + (" you idiot " + invented(k, 5) if k % 4 == 0 else ""), None, "s", 0) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, "s", 0), (901, "", None, "s", 0)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_documents(docs, labels).collect()}
    assert all(r["predicted"] == int(r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([got[k]["predicted"] == int(k % 4 == 0) for k in range(400) if got[k]["held_out"]]) > 0.95
    assert got[900]["score"] == got[901]["score"]
    assert toxicity.score_documents(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_insults_in_long_texts_are_learned_and_found(spark):
    # Made-up long texts, half of them with a mild insult far from their start.
    rows = [(k, f"{invented(k, 1500)} {'you idiot é' if k % 2 else 'you there é'} {invented(k + 500, 300)}") for k in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_documents(docs, labels.union(labels)).collect()}
    assert np.mean([r["predicted"] == k % 2 for k, r in got.items() if r["held_out"]]) > 0.9


def test_cut_between_classes():
    raw, toxic = np.array([3.0, 2, 1, 0, -1]), np.array([1.0, 1, 0, 1, 0])
    assert toxicity.best_cut(raw, toxic, 1, 1) == -0.5
    assert toxicity.best_cut(raw, toxic, 1, 9) == 1.5


def test_fingerprints_follow_the_text(docs, texts):
    rows = fingerprints.fingerprint_documents(docs).collect()
    assert len(rows) == len(texts)
    ordered = sorted({(i, t or "") for i, t in texts if i is not None})
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] not in (None, 20)}
    for (i, t), (_, following) in zip(ordered, ordered[1:]):
        if i in by_id and i != 40:
            half = len(t) // 2
            assert by_id[i]["edited_sha256"] == hashlib.sha256((t[: len(t) - half] + following[:half]).encode()).hexdigest()
    assert len({r["fingerprint"] for r in rows if r["doc_id"] in (20, 21)}) == 1
    assert by_id[30]["fingerprint"] == by_id[31]["fingerprint"] == ""
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    assert by_id[5]["near_edited"] > by_id[5]["near_next"]


def test_language_with_only_long_texts_is_learned(spark):
    long = "1 " * 5000 + "der Fluss trägt kleine Boote an alten Häusern vorbei " * 300
    rows = [(1, "the river carries small boats past old houses " * 5, "en"), (2, long, "de")]
    parser = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    probe = spark.createDataFrame([("alte Boote an kleinen Häusern",), ("old boats past the small river",)], "text string")
    assert [r[0] for r in probe.select(language.identify(probe["text"], parser)["lang_pred"]).collect()] == ["de", "en"]


def test_license_lines(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "licensed under the apache license version 2.0"), (3, None), (4, ""), (5, "The licence of a driver was released under a stone."), (6, "...")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["line"], r["license"]) for r in got.collect()} == {(1, 2, "MIT"), (2, 1, "Apache-2.0")}


def test_license_windows_equal_a_brute_force_search(spark):
    templates = {"short": ["a b c d e f"], "other": ["c d e x y"]}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdefxyz") if rng.random() < 0.4 else "abcdefxyz"[j % 9] for j in range(rng.randint(1, 40)))) for i in range(60)]
    rows += [(100, "a b c d e f " * 3), (101, "a b c " + "a b c d e f"), (102, None)]

    def searched(text):
        grams = license_scan._bigrams_of(text or "")
        found = []
        for name, (template,) in templates.items():
            own = license_scan._bigrams_of(template)
            for start in (i for i, gram in enumerate(grams) if gram in own):
                for width in range(math.ceil(len(own) * 2 / 3), len(own) * 3 // 2 + 1):
                    window = set(grams[start : start + width])
                    shared = len(window & set(own))
                    found.append((-shared, -2 * shared / (len(window) + len(own)), name, start, start + width))
        kept = []
        for match in sorted(m for m in found if m[1] <= -0.8):
            if all(match[3] >= old[4] or old[3] >= match[4] for old in kept):
                kept.append(match)
        return [(name, round(-dice, 9)) for _, dice, name, *_ in kept]

    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()
    expected = sorted((i, *match) for i, text in rows for match in searched(text))
    assert len(expected) > 20
    assert sorted((r["doc_id"], r["license"], round(r["dice"], 9)) for r in got) == expected


def test_whole_wrapped_and_inner_licenses(spark):
    whole = {name: texts[-1] for name, texts in license_scan.LICENSES.items() if name in ("MIT", "BSD", "ISC", "Apache-2.0")}
    rows = [(k, f"{invented(k, 40)}\n{text}\n{invented(k + 50, 300)}") for k, text in enumerate(whole.values())]
    rows += [(10, "Copyright 2024 Example Ltd. All rights reserved."), (11, "x\n# Licensed under the Apache\n# License, Version 2.0.\ny"), (12, "Licensed under CC BY-SA 4.0. Some words between. All rights reserved.")]
    got = {(r["doc_id"], r["line"], r["license"]) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, name) for i, _, name in got if i < 10} == set(enumerate(whole))
    assert {r for r in got if r[0] >= 10} == {(10, 1, "All rights reserved"), (11, 2, "Apache-2.0"), (12, 1, "CC-BY-SA-4.0"), (12, 1, "All rights reserved")}


def test_empty_tables(spark):
    none, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        repeated_passages.passage_report(none), near_duplicates.group_near_duplicates(none), packing.pack_documents(none), mixing.mix_sources(none),
        language.predict_languages(none), toxicity.score_documents(none, labels), fingerprints.fingerprint_documents(none), license_scan.scan_licenses(none),
    ):
        assert result.count() == 0
