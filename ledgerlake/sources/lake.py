"""Table layout of a lake root: namespaces, full rebuilds and read-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session

NAMESPACES = ("bronze", "silver", "pii", "gold", "reference", "ops")


class Lake:
    """Parquet tables under `<root>/<namespace>/<table>`.

    `pii` is the restricted namespace (real customer IDs); grant it separately.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_written: dict[str, int] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> Lake:
        """A lake in a fresh folder under the session's lake root."""
        return cls(spark, session.new_run_folder(spark, job))

    def path(self, namespace: str, table: str) -> str:
        if namespace not in NAMESPACES:
            raise ValueError(f"unknown namespace {namespace!r}")
        return f"{self.root}/{namespace}/{table}"

    def materialize(
        self,
        df: DataFrame,
        namespace: str,
        table: str,
        partition_by: Sequence[str] = (),
        compression: str = "zstd",
    ) -> DataFrame:
        """Fully rebuild a table and return it as read back from storage.

        Reading back cuts the lineage: later steps start from the stored
        files, and a lost executor never recomputes the upstream plan.
        """
        path = self.path(namespace, table)
        observation = Observation(f"{namespace}.{table}")
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = df.write.mode("overwrite").option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # Rows written, observed during the write itself (no extra job).
        self.rows_written[f"{namespace}.{table}"] = observation.get.get("rows", 0)
        # The returned table reads storage only, so tables kept for this plan can go.
        session.release_kept()
        stored = self.spark.read.schema(df.schema).parquet(path)
        return stored.select(*df.columns)

    def replace_partitions(self, df: DataFrame, namespace: str, table: str, column: str) -> None:
        """Store rows by the values of `column`, in place of what was stored under these values.

        Other partitions stay as they are; the table is created if it is missing.
        The rows may come from the table itself, since files are swapped last.
        """
        # Rows of one value share few files, but a value with very many rows is still split.
        dealt = df.hint("rebalance", F.col(column))
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        writer.partitionBy(column).parquet(self.path(namespace, table))
        session.release_kept()

    def append(self, df: DataFrame, namespace: str, table: str) -> None:
        df.write.mode("append").option("compression", "zstd").parquet(self.path(namespace, table))

    def read(self, namespace: str, table: str, schema: str | None = None) -> DataFrame:
        """A stored table; `schema` is needed only for one that may have no file yet."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(namespace, table))

    def exists(self, namespace: str, table: str) -> bool:
        return path_exists(self.spark, self.path(namespace, table))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with any file exists at `path` (any file system Spark can read)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as exc:
        # Anything else, such as a table that can't be read, must not pass for a missing one.
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True
