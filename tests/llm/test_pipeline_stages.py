"""Stages of the corpus pipeline, and text helpers they use, on small rows that are made up here."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import mixing, repeated_passages
from ledgerlake.llm.common import FREE_SHUFFLES, store_result, stored


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, None) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_one_near_duplicate_stays_and_nothing_else_goes(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(1, text), (2, text), (3, f"{text} more"), (None, text), (4, "another text"), (4, "another text"), (5, "first of two"), (5, "quite a different second one"), (6, None), (None, "no id")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, [(*r, None) for r in rows]), "").select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[5:]])


def test_copies_without_or_with_equal_ids_leave_one_text(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(80)) for x in ("stone", "river", "boat"))
    rows = [(None, a, "en"), (None, a, "en"), (None, a, "de"), (7, b, None), (7, f"{b} more", None), (None, c, None), (8, c, None)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), "")
    texts = [r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()]
    assert len(texts) == 3 and {t.removesuffix(" more") for t in texts} == {a, b, c}


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "x" * 9000, None), (3, "123 ...", None), (4, "", None), (5, None, None)]
    found = corpus_pipeline.identify_language(spark, documents(spark, rows), "")
    assert {(r["doc_id"], r["lang"]) for r in found.collect()} == {(1, "und"), (2, "und")}


def test_cut_bytes_become_text(spark):
    cases = [("aé".encode()[:-1] + b"b", "ab"), ("é�".encode(), "é�"), (b"\xa9ok", "ok"), (b"", ""), (None, None)]
    values = spark.createDataFrame([(k, v and bytearray(v)) if v else (k, v) for k, (v, _) in enumerate(cases)], "k int, kept binary")
    assert [r[0] for r in values.orderBy("k").select(repeated_passages.readable(F.col("kept"))).collect()] == [t for _, t in cases]


def test_words_are_runs_without_white_space(spark):
    texts = [" a bb  ccc\n", "", None, "x", " \t ", "日本 語 😀😀 y"]
    values = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    assert [r[0] for r in values.orderBy("k").select(mixing.words(F.col("text"))).collect()] == [len((t or "").split()) for t in texts]


def test_all_stages_from_documents_to_sequences(spark, tmp_path):
    first, other = (" ".join(f"{x}{k}" for k in range(80)) for x in ("stone", "river"))
    # Made-up rows: a near copy, and texts without letters or without anything.
    rows = [(1, first, "en"), (2, f"{first} more", None), (3, other, "en"), (4, "123", None), (5, None, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/some/documents.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    before = spark.conf.get(FREE_SHUFFLES)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()} == {1, 3}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert spark.conf.get(FREE_SHUFFLES) == before


def test_only_the_result_stays_stored(spark):
    on_the_way = []

    def build():
        on_the_way.append(stored(spark.range(5), "first"))
        return on_the_way[0].where("id > 2")

    assert store_result(spark, build, "result").count() == 2
    (path,) = {p.rsplit("/", 1)[0].removeprefix("file://") for p in on_the_way[0].inputFiles()}
    assert not os.path.exists(path)
