"""Helpers shared by the corpus operators: reading, storing and walking over texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)  # tables stored while `store_result` works


def bound_batches(df: DataFrame, megabytes: int = 4) -> None:
    """Let the session hand texts to Python in small batches, so that long ones don't pile up in a worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", megabytes << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    What follows then starts from files that survive lost executors, and a
    table that is used twice is computed once.  Each call has its own folder.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what `build` returns, then delete the tables that `stored` wrote on the way to it."""
    outer = _written.set([])
    try:
        result = build()
        passed = [*_written.get()]
        kept = stored(result, name)
    finally:
        _written.reset(outer)
    for path in passed:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return kept


def free_shuffles(spark: SparkSession) -> None:
    """From now on let Spark delete shuffle files as soon as the query that wrote them ends."""
    spark.conf.set(FREE_SHUFFLES, "true")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the rows kept out of training: crc32 of the id as text is a multiple of `folds`."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its n+1 offsets, without copying; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def blocks(at: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most `most` bytes together; a longer row stands alone."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, side="right")) - 1)
        yield i, j
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    p = np.full(n, np.uint64(base))
    p[:1] = 1
    return np.multiply.accumulate(p)


def first_minimum(order: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` places, where its smallest value is; the first one on ties.

    Only the upper 40 bits of `order` count, and at most 2**24 places are apart.
    """
    here = np.arange(len(order))
    runs = len(order) - width + 1
    # Minima to both ends of fixed blocks give the minimum of any run of a block's length.
    grid = np.full(-(-len(order) // width) * width, np.uint64(2**64 - 1))
    grid[: len(order)] = order >> np.uint64(24) << np.uint64(24) | (here & 0xFFFFFF).astype(np.uint64)
    grid = grid.reshape(-1, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()[:runs]
    least = np.minimum(ahead, np.minimum.accumulate(grid, axis=1).ravel()[width - 1 : width - 1 + runs])
    return here[:runs] + (((least & np.uint64(0xFFFFFF)).astype(np.int64) - here[:runs]) & 0xFFFFFF)
