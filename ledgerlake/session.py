"""Session-level helpers: time zone, lake location, salt and size-checked broadcast."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings

# Largest row count a derived side table may have before a join stops
# broadcasting it and falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the lake relies on: UTC session zone and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; only a local session without one gets a fresh
    private folder, since a machine-local folder is useless to a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    folder = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: the configured one, else a folder under the checkpoint dir."""
    configured = spark.conf.get(settings.LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ledgerlake-lake"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, so concurrent jobs never overwrite each other."""
    return f"{lake_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def pii_salt(spark: SparkSession) -> str:
    """Masking salt from the session; only local sessions fall back to the development salt."""
    salt = spark.conf.get(settings.SALT_CONF, None)
    if salt is None and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {settings.SALT_CONF} before masking IDs on a cluster")
    return settings.DEV_SALT if salt is None else salt


_kept = threading.local()


def keep(df: DataFrame) -> DataFrame:
    """Persist a table that a plan reads more than once, remembered for `release_kept`."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not hasattr(_kept, "tables"):
        _kept.tables = []
    _kept.tables.append(kept)
    return kept


def release_kept() -> None:
    """Unpersist the tables this thread kept; plans that still need them recompute them."""
    for df in getattr(_kept, "tables", []):
        df.unpersist()
    _kept.tables = []


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a side table only after checking its row count.

    The table is kept (memory, spilling to disk) so that the count and the
    join that follows compute it once.  Past the bound the table is returned
    as is and the join shuffles instead.
    """
    kept = keep(df)
    n = kept.count()
    return F.broadcast(kept) if n <= max_rows else kept


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """The table, kept and marked for broadcast, if it has at most `max_rows` rows; else None.

    For callers whose plan without a broadcast should differ from a plain
    shuffle join (they fall back to another method instead).
    """
    kept = keep(df)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return None
