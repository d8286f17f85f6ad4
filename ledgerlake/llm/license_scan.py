"""Licences and licence notices in texts, by the Dice coefficient of word bigrams.

Each licence template is compared with windows of about its own size that start
where one of its bigrams occurs, whatever lines they span.  A text can only hold
such a window if it has most of the template's bigrams close together, so only
short stretches of few texts are searched.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.llm.license_texts import LICENSES

WIDTHS = 7  # window sizes tried for each longer template, from the smallest to the largest that can match


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    """Neighbouring word pairs in text order; a single word counts as one."""
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(F.size(words) > 1, pairs).otherwise(words)


def once(value: Column) -> Column:
    """The value as a generated row: expressions that use it several times then don't compute it again."""
    return F.explode(F.array(value))


def _bigrams_of(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])] or words


def _least(own: Sequence[str], low: float) -> int:
    """How many of a template's different bigrams a match has at least."""
    return math.ceil(low * len(own) - 1e-9)


def _widths(length: int, low: float) -> list[int]:
    """Every window size that can match a short template, a few sizes for a longer one."""
    sizes = range(max(1, math.ceil(length * low - 1e-9)), math.floor(length / low + 1e-9) + 1)
    if len(sizes) <= 2 * WIDTHS:
        return [*sizes]
    steps = [low ** (1 - 2 * k / (WIDTHS - 1)) for k in range(WIDTHS)]
    return sorted({max(1, math.ceil(length * s - 1e-9)) for s in steps} | {length})


def scan_licenses(docs: DataFrame, licenses: Mapping[str, Sequence[str]] = LICENSES, threshold: float = 0.8) -> DataFrame:
    """doc_id, line, license and dice of every licence or notice found; `line`, from 1, is where it starts.

    Of matches that overlap the one that shares most bigrams stays, then the
    closest, then the first by name.  Texts that are null, empty or without
    words match nothing; a repeated row gives repeated matches.
    """
    spark = docs.sparkSession
    low = threshold / (2 - threshold)  # the part of a template's bigrams that a match has at least
    templates = [(name, grams, sorted(set(grams))) for name, texts in sorted(licenses.items()) for grams in map(_bigrams_of, texts)]

    # Texts that have enough of a template's bigrams anywhere, with the numbers of these templates.
    every = sorted({gram for *_, own in templates for gram in own})
    words = docs.select("doc_id", "text", once(words_of(F.col("text"))).alias("words"))
    sets = words.select("doc_id", "text", once(F.array_distinct(F.filter(bigrams(F.col("words")), lambda gram: gram.isin(every)))).alias("grams"))

    def likely(k: int, own: list[str]) -> Column:
        least = _least(own, low)
        enough = (F.size("grams") >= least) & (F.size(F.array_intersect("grams", F.array(*map(F.lit, own)))) >= least)
        return F.when(enough, F.lit(k))

    found = sets.where(F.size("grams") > 0).select("doc_id", "text", once(F.array_compact(F.array(*[likely(k, own) for k, (*_, own) in enumerate(templates)]))).alias("likely"))
    texts = stored(found.where(F.size("likely") > 0).withColumn("row", F.monotonically_increasing_id()), "licensed")

    sizes = [(k, name, len(own), _least(own, low), _widths(len(grams), low)) for k, (name, grams, own) in enumerate(templates)]
    sizes = F.broadcast(spark.createDataFrame(sizes, "k int, license string, n int, least int, widths array<int>"))
    known = F.broadcast(spark.createDataFrame([(k, gram, 1) for k, (*_, own) in enumerate(templates) for gram in own], "k int, gram string, hit int"))

    # Only stretches where enough of a template's bigrams stand within its largest window are searched.
    lines = F.transform(F.split("text", r"\r\n|\n|\r"), lambda part, k: F.transform(words_of(part), lambda w: F.struct(w.alias("word"), (k + 1).alias("line"))))
    worded = texts.select("row", "likely", once(F.flatten(lines)).alias("words"))
    hits = worded.select("row", "likely", F.posexplode(bigrams(F.col("words.word"))).alias("at", "gram")).join(known, "gram").where(F.array_contains("likely", F.col("k")))
    places = hits.groupBy("row", "k").agg(F.sort_array(F.collect_list("at")).alias("at")).join(sizes, "k").withColumn("widest", F.array_max("widths"))
    starts = places.select("row", "k", "widest", once(F.filter("at", lambda x, i: F.get("at", i + F.col("least") - 1) - x < F.col("widest"))).alias("starts"))
    opens = F.filter("starts", lambda x, i: (i == 0) | (x - F.get("starts", i - 1) >= F.col("widest")))
    closes = F.filter("starts", lambda x, i: (i == F.size("starts") - 1) | (F.get("starts", i + 1) - x >= F.col("widest")))
    stretches = starts.select("row", "k", F.explode(F.zip_with(opens, closes, lambda a, b: F.struct(a.alias("from"), (b - a + F.col("widest")).alias("length")))).alias("s"))
    stretches = stretches.groupBy("row").agg(F.collect_list(F.struct("k", "s.from", "s.length")).alias("stretches"))

    # Every bigram of a stretch with its place, its line and the place where it occurred last.
    placed = worded.select("row", once(F.arrays_zip(bigrams(F.col("words.word")).alias("gram"), F.col("words.line").alias("line"))).alias("pairs"))
    cut = F.transform("stretches", lambda s: F.struct(s["k"].alias("k"), s["from"].alias("from"), F.slice("pairs", s["from"] + 1, s["length"]).alias("pairs")))
    pairs = placed.join(stretches, "row").select("row", F.inline(cut)).select("row", "k", "from", F.posexplode("pairs").alias("at", "pair"))
    pairs = pairs.select("row", "k", "from", (F.col("from") + F.col("at")).alias("at"), "pair.gram", "pair.line").where("gram is not null")
    pairs = pairs.withColumn("last", F.coalesce(F.lag("at").over(Window.partitionBy("row", "k", "from", "gram").orderBy("at")), F.lit(-1)))
    tried = pairs.join(known, ["k", "gram"], "left").fillna(0, ["hit"]).join(sizes, "k").withColumn("width", F.explode("widths"))

    # A bigram is new to the windows that start after its last place and reach it; sums of these changes
    # give the different bigrams of each window, and those it shares with the template.
    def change(at: Column, step: int, line: Column) -> Column:
        return F.struct(at.cast("int").alias("start"), F.lit(step).alias("all"), (F.col("hit") * step).alias("shared"), line.cast("int").alias("line"))

    nowhere = F.lit(None)
    changes = F.array(
        change(F.greatest(F.col("last") + 1, F.col("at") - F.col("width") + 1), 1, nowhere),
        change(F.col("at") + 1, -1, nowhere),
        change(F.col("at"), 0, F.when(F.col("hit") == 1, F.col("line"))),
    )
    upto = Window.partitionBy("row", "k", "from", "width").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    windows = tried.select("row", "k", "from", "license", "n", "width", F.inline(changes))
    windows = windows.withColumn("all", F.sum("all").over(upto)).withColumn("shared", F.sum("shared").over(upto)).where("line is not null")
    windows = windows.withColumn("dice", 2 * F.col("shared") / (F.col("all") + F.col("n"))).where(F.col("dice") >= threshold)

    # Matches are only compared within a run of overlapping ones.
    windows = windows.withColumn("end", F.col("start") + F.col("width"))
    before = Window.partitionBy("row").orderBy("start", "end", "k")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    windows = windows.withColumn("opens", F.when(F.col("start") < reached, 0).otherwise(1)).withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    match = F.struct((-F.col("shared")).alias("shared"), (-F.col("dice")).alias("dice"), "license", "start", "end", "line")
    ranked = windows.groupBy("row", "run").agg(F.sort_array(F.collect_list(match)).alias("matches"))

    def add(kept: Column, new: Column) -> Column:
        return F.when(F.exists(kept, lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])), kept).otherwise(F.concat(kept, F.array(new)))

    best = ranked.select("row", F.explode(F.aggregate("matches", F.slice("matches", 1, 1), add)).alias("best"))
    return texts.select("row", "doc_id").join(best, "row").select("doc_id", "best.line", "best.license", (-F.col("best.dice")).alias("dice"))
