"""Language identification by cross-parsing against suffix automata.

A text is cut into the longest phrases that also occur in a language's sample.
The fewer phrases it takes, the closer the text is to that language
(Ziv-Merhav cross-parsing).  A suffix automaton of the sample finds each
longest match in one step per byte.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import blocks, bound_batches, held_out, utf8

UNKNOWN = "und"

# Texts are parsed in blocks of this many bytes side by side; a block's end
# ends a phrase, for every language alike.
PARSE_BLOCK = 256


def sample_texts(labelled: DataFrame, rows: int, longest: int) -> DataFrame:
    """At most `rows` texts of each language, picked by the hash of their text.

    Of a text over `longest` characters, so many from its first letter on are
    taken, so that no single one fills the sample.
    """
    fit = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    excerpt = F.substring(F.regexp_replace("text", r"^\P{L}++", ""), 1, longest)
    part = F.when(F.length("text") <= longest, F.col("text")).otherwise(excerpt)
    pick = Window.partitionBy("lang").orderBy("_hash", "text")
    found = fit.select("lang", part.alias("text"), F.xxhash64("text").alias("_hash"))
    return found.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") <= rows).select("lang", "text")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of `text`."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] != length[p] + 1:
                split = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = split
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = split
                    p = link[p]
                q = split
            link[new] = q
        last = new
    return edges


class CrossParser:
    """Counts phrases of many texts against several languages at once.

    `classes` maps a byte to its column in the transition tables: 0 is padding,
    1 any run of bytes that are no letters, the last one a byte no sample has.
    A table entry holds the next state's offset and, in its two low bits, how
    many phrases end with that step.
    """

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        letters = np.zeros(256, bool)
        letters[ord("a") : ord("z") + 1] = True
        letters[128:] = True
        self.letters = letters
        seen = sorted({b for s in samples.values() for b in s if letters[b]})
        self.width = len(seen) + 3
        self.classes = np.where(letters, self.width - 1, 1).astype(np.uint8)
        self.classes[seen] = np.arange(2, len(seen) + 2)
        self.tables = [self._table(samples[x]) for x in self.languages]

    def _table(self, sample: bytes) -> np.ndarray:
        edges = suffix_automaton(self._fold(np.frombuffer(sample, np.uint8)).tobytes())
        root = np.full(self.width, 2, np.int64)  # a byte that no phrase can hold is one of its own
        root[0] = 0
        for c, to in edges[0].items():
            root[c] = to * self.width << 2
        table = np.tile(np.where(root & 3, root, root | 1), (len(edges), 1))
        table[:, 0] = 0
        table[0] = root
        for state, out in enumerate(edges):
            for c, to in out.items():
                table[state, c] = to * self.width << 2
        return table.ravel().astype(np.int32)

    def _fold(self, data: np.ndarray) -> np.ndarray:
        """Byte classes, with each run of bytes that are no letters as one."""
        kinds = self.classes[data]
        return kinds[self._kept(kinds)]

    @staticmethod
    def _kept(kinds: np.ndarray) -> np.ndarray:
        keep = np.ones(len(kinds), bool)
        keep[1:] = (kinds[1:] != 1) | (kinds[:-1] != 1)
        return keep

    def phrases(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and the parsed bytes of each text."""
        kinds = self.classes[data]
        keep = self._kept(kinds)
        ends = np.concatenate([[0], np.cumsum(keep)])[at]
        kinds, sizes = kinds[keep], np.diff(ends)
        rows = -(-sizes // PARSE_BLOCK)
        first = np.concatenate([[0], np.cumsum(rows)])
        # Each text starts on a fresh row of the grid; padding fills its last one.
        grid = np.zeros(int(first[-1]) * PARSE_BLOCK, np.uint8)
        grid[np.arange(len(kinds)) + np.repeat(first[:-1] * PARSE_BLOCK - ends[:-1], sizes)] = kinds
        steps = np.ascontiguousarray(grid.reshape(-1, PARSE_BLOCK).T)
        counts = np.zeros((len(sizes), len(self.tables)), np.int64)
        for k, table in enumerate(self.tables):
            state = np.zeros(steps.shape[1], np.int32)
            ended = np.zeros(steps.shape[1], np.int32)
            for step in steps:
                state = table.take((state >> 2) + step)
                ended += state & 3
            counts[:, k] = np.diff(np.concatenate([[0], np.cumsum(ended)])[first]) + rows
        return counts, sizes


def fit(labelled: DataFrame, rows: int = 400, longest: int = 8_000, sample_bytes: int = 40_000) -> CrossParser:
    """Build one automaton per value of `lang` from at most `sample_bytes` bytes of at most `rows` texts.

    The bound keeps the broadcast model at a few MB per language however large the corpus is.
    """
    bound_batches(labelled)
    found: dict[str, list[str]] = {}
    for lang, text in sample_texts(labelled, rows, longest).collect():
        found.setdefault(lang, []).append(text)
    joined = {k: " ".join(sorted(v, key=lambda t: (zlib.crc32(t.encode()), t))).lower().encode() for k, v in found.items()}
    return CrossParser({k: v[:sample_bytes] for k, v in joined.items()})


def identify(text: Column, parser: CrossParser) -> Column:
    """A struct of the language that needs the fewest phrases per byte, and a score from 0 to 1.

    The score is the runner-up's share of the phrases of the best two: 0.5 for
    a tie.  Ties go to the first language in sorted order.  Null, empty and
    letterless texts are `und` with score 0, as is everything if nothing was learned.
    """
    shared = SparkSession.active().sparkContext.broadcast(parser)

    @arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        own = shared.value
        languages = np.array([*own.languages, UNKNOWN], object)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        data, at = utf8(pc.utf8_lower(texts))
        pick = np.full(len(texts), len(own.languages))
        score = np.zeros(len(texts))
        if own.languages:
            for i, j in blocks(at, 1 << 18):
                counts, _ = own.phrases(data[at[i] : at[j]], at[i : j + 1] - at[i])
                pick[i:j] = counts.argmin(1)
                best = np.sort(counts, axis=1)
                rival = best[:, 1] if best.shape[1] > 1 else best[:, 0] * 9
                score[i:j] = rival / np.maximum(best[:, 0] + rival, 1)
            pick[~letters] = len(own.languages)
            score[~letters] = 0
        return pa.StructArray.from_arrays([pa.array(languages[pick], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return run(text)


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from the rows that are not held out."""
    parser = fit(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), parser).alias("_found"))
    return found.select("doc_id", "held_out", "_found.lang_pred", "_found.score")
