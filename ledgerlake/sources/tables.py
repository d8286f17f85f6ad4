"""Readers for the landed tables of a lake folder.

Each reader returns a lazy Parquet scan; Catalyst prunes columns and pushes
filters into it, so a job reads only what its plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import prepare

RAW_TABLES = ("txn_raw", "fx_bronze", "fx_payloads", "txn_types", "run_log", "check_results")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table `<folder>/<name>.parquet` (in a UTC session)."""
    return prepare(spark).read.parquet(table_path(folder, name))


def txn_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction rows: the 11 export columns as text plus four lineage columns.

    A small landed table (fewer file splits than cores) is spread over all
    cores, since hashing and casting per row is CPU-bound.
    """
    return read_table(spark, folder, "txn_raw")


def fx_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded FX rate documents, one row per published day and load."""
    return read_table(spark, folder, "fx_bronze")


def fx_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed FX API responses that are not loaded yet."""
    return read_table(spark, folder, "fx_payloads")


def txn_types(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction-type lookup."""
    return read_table(spark, folder, "txn_types")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Operations log of the daily run: one row per step plus one per whole run."""
    return read_table(spark, folder, "run_log")


def check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test results of each transform step."""
    return read_table(spark, folder, "check_results")
