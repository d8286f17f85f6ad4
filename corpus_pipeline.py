"""From raw documents to packed training sequences, in five stored stages.

The stages that shuffle texts turn on a Spark setting that frees shuffle files
early, so that they don't pile up from stage to stage; `run` puts it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import language, mixing, near_duplicates, packing, repeated_passages
from ledgerlake.llm.common import FREE_SHUFFLES, free_shuffles, read_table, store_result, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the predicted language; documents without any letter go.

    If no document has a language to learn from, all others stay as `und`.
    """
    parser = language.fit(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    return lettered.withColumn("lang", language.identify(F.col("text"), parser)["lang_pred"]).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies one row stays, the one with the smallest id; rows without an id come last.

    Rows are told apart by all their columns, so ids may be missing or repeated.
    """
    free_shuffles(spark)
    # The hash skips nulls, so it also needs to know where they are.
    row = F.xxhash64(*COLUMNS, *[F.col(c).isNull() for c in COLUMNS])
    rows = docs.select(*COLUMNS).withColumn("_row", row)
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    groups = store_result(spark, lambda: near_duplicates.group_near_duplicates(texts), "groups")
    members = rows.select("_row", "doc_id").distinct().join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    # Texts are only shuffled here, once for both the choice and the merging of equal rows.
    return rows.join(first.select("first._row"), "_row", "left_semi").dropDuplicates(["_row"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere; documents of which nothing is left go."""
    free_shuffles(spark)
    done = repeated_passages.remove_repeated_passages(docs.select(*COLUMNS))
    # A cut can split a character; what is left of it goes too.
    text = F.when(F.col("n_removed") > 0, repeated_passages.readable(F.col("kept"))).otherwise(F.col("text"))
    return done.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).where("n_chars > 0").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, none more than twice."""
    return mixing.mix_sources(docs.select(*COLUMNS), most_repeats=2.0).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    before = spark.conf.get(FREE_SHUFFLES)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return docs
