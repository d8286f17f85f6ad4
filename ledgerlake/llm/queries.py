"""Corpus jobs over a folder of tables, with the settings they run with in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    byte_tokens,
    fingerprints,
    hamming,
    infilling,
    language,
    license_scan,
    main_text,
    mixing,
    near_duplicates,
    packing,
    repeated_passages,
    resampling,
    toxicity,
)
from ledgerlake.llm.common import read_table


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice."""
    return repeated_passages.passage_report(read_table(spark, folder, "documents"), least=200)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles agree to 90 %."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), capacity=2048)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the rows that are not held out."""
    return language.predict_languages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """When each document is read, and in which pass, if no source may come more than four times as often as found."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), most_repeats=4.0)
    return mixed.select("doc_id", "source", "pass", "place")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without menus, adverts and the like."""
    return main_text.extract_pages(read_table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and texts that state a licence, and which one."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labelled rows that are not held out."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity digests of all documents, each compared with an edited copy and with the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, folder, "documents"))


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours, by binary code, of every vector whose id is divisible by 50."""
    return hamming.nearest_vectors(read_table(spark, folder, "embeddings"), k=10, every=50)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the fill-in-the-middle form of each document, and of the text restored from it."""
    cut = infilling.infill_documents(read_table(spark, folder, "documents"), seed=42, infill_percent=50, suffix_first_percent=80)
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256")]
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the bytes decoded from them."""
    tokens = byte_tokens.encode_documents(read_table(spark, folder, "documents"))
    digests = [F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    docs, target = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return resampling.resample_documents(docs, target, percent=10, most_words=1, buckets=10_000, least_words=20, seed=2024)
