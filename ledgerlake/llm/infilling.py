"""Fill-in-the-middle texts: documents cut at two word borders, with the middle moved to the end.

The offsets of all word borders are held as a learned index: lines fitted to
them give each offset to within one byte's worth of error, and what is missing
is stored beside them.  A cut is then predicted from its number and corrected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import bound_batches, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


class RankIndex:
    """Maps ranks to rising offsets by line segments that are off by at most 127, and stored residuals."""

    def __init__(self, offsets: np.ndarray, longest: int = 4096):
        ranks = np.arange(len(offsets))
        self.first = ranks[::longest]
        while True:
            sizes = np.diff(self.first, append=len(offsets))
            self.start = offsets[self.first]
            self.rise = offsets[self.first + sizes - 1] - self.start
            self.run = np.maximum(sizes - 1, 1)
            off = offsets - self._predict(ranks, np.repeat(np.arange(len(sizes)), sizes))
            wide = np.maximum.reduceat(np.abs(off), self.first) > 127 if len(off) else np.zeros(0, bool)
            if not wide.any():
                break
            self.first = np.union1d(self.first, (self.first + sizes // 2)[wide])
        self.residuals = off.astype(np.int8)

    def _predict(self, ranks: np.ndarray, segment: np.ndarray) -> np.ndarray:
        return self.start[segment] + (ranks - self.first[segment]) * self.rise[segment] // self.run[segment]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks, np.searchsorted(self.first, ranks, side="right") - 1) + self.residuals[ranks]


def word_ends(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The offset behind each word of the texts `data[at[i]:at[i + 1]]`.

    White space belongs to the word that follows it; at a text's end it is a word of its own.
    """
    space = SPACE[data]
    ends = ~space & np.append(space[1:], True)
    ends[at[1:][np.diff(at) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def _characters(part: np.ndarray) -> int:
    return int(np.count_nonzero(part & 0xC0 != 0x80))


def infilled(text: Column, first: Column, second: Column, form: Column) -> Column:
    """Cut texts behind as many words as `first` and `second` say, modulo one more than there are.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain`.
    Returns a struct of n (words), form, prefix_chars, middle_chars and output.
    Texts that are null or empty or hold a marker are always plain; the last three fields are null for plain ones.
    """

    @arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def run(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        data, at = utf8(texts)
        offset = at[0]
        data, at = data[offset : at[-1]], at - offset
        ends = word_ends(data, at)
        before = np.searchsorted(ends, at, side="right")
        n = np.diff(before)
        index = RankIndex(ends)
        cuts = np.sort([first.to_numpy(zero_copy_only=False) % (n + 1), second.to_numpy(zero_copy_only=False) % (n + 1)], axis=0)
        marked = pc.fill_null(pc.match_substring_regex(texts, MARKER), False).to_numpy(zero_copy_only=False)
        forms = np.where((n == 0) | marked, "plain", forms.to_numpy(zero_copy_only=False))
        moved = np.flatnonzero(forms != "plain")
        # Behind no word is the text's start, which is no word end.
        places = np.tile(at[moved], (2, 1))
        inner = cuts[:, moved] > 0
        places[inner] = index[(before[moved] + cuts[:, moved] - 1)[inner]]

        output, sizes = [None] * len(n), np.zeros((2, len(n)), np.int64)
        p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
        for i, a, b in zip(moved.tolist(), *places.tolist()):
            prefix, middle, suffix = data[at[i] : a], data[a:b], data[b : at[i + 1]]
            sizes[:, i] = _characters(prefix), _characters(middle)
            parts = (p, prefix, s, suffix, m, middle) if forms[i] == "psm" else (s, suffix, p, prefix, m, middle)
            output[i] = b"".join(parts)
        plain = forms == "plain"
        columns = [pa.array(n), pa.array(forms.astype(object), pa.string()), pa.array(sizes[0], mask=plain), pa.array(sizes[1], mask=plain)]
        return pa.StructArray.from_arrays([*columns, pa.array(output, pa.binary()).cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return run(text, first, second, form)


def restored(output: str, form: str) -> Column:
    """The text that an infilled `output` was made from."""
    part = F.split(output, MARKER, -1)
    in_order = F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(in_order)


def infill_documents(docs: DataFrame, seed: int = 42, infill_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """doc_id, n (words), form, prefix_chars, middle_chars and output of every document.

    About `infill_percent` of the documents are cut, and of these
    `suffix_first_percent` start with the suffix.  The draws depend on the seed
    and the id alone, so repeated rows give equal results; rows without an id
    share one draw.  A null text counts as empty, which stays plain.  Other
    columns of `docs` are not read.
    """
    bound_batches(docs)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", "text", *[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)])
    moved = F.when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    form = F.when(F.col("draw2") % 100 < infill_percent, moved).otherwise("plain")
    cut = drawn.select("doc_id", "text", infilled(F.col("text"), F.col("draw0"), F.col("draw1"), form).alias("cut"))
    # Plain texts don't come back from Python; they are taken from the input.
    return cut.select("doc_id", "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars", F.coalesce("cut.output", "text", F.lit("")).alias("output"))
