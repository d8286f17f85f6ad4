"""The build step of the nightly run: every table in dependency order, each checked before others build on it.

A table that fails a check stops its dependents, so nothing rests on wrong
data.  Readers only see published tables: a table that failed or was skipped
keeps the version that was published last.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import dimensions, fact, fx_rates, marts, privacy, quality, silver
from ledgerlake.plans.models import Models
from ledgerlake.sources.lake import Lake

PROJECT = "lake"
RESULTS_SCHEMA = "unique_id string, status string, failures bigint, message string, execution_time_s double"
Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Table:
    """How a table is built from the landed data and from the stored tables that it reads."""

    namespace: str
    build: Callable[[Models, Tables], DataFrame]
    reads: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


TABLES = {
    "transactions": Table("silver", lambda m, t: silver.silver_transactions(m.raw, m.salt, m.anchor)),
    "fx_rates": Table("silver", lambda m, t: fx_rates.silver_fx_rates(m.bronze_fx)),
    "customer_map": Table("pii", lambda m, t: privacy.customer_map(m.raw, m.salt)),
    "dim_txn_type": Table("gold", lambda m, t: dimensions.dim_txn_type(m.seed)),
    "dim_date": Table("gold", lambda m, t: dimensions.dim_date(t["transactions"]), ("transactions",)),
    "fact_transactions": Table("gold", lambda m, t: fact.fact_transactions(t["transactions"], t["fx_rates"]), ("transactions", "fx_rates"), ("event_date",)),
    "agg_daily_by_type": Table("gold", lambda m, t: marts.agg_daily_by_type(t["fact_transactions"]), ("fact_transactions",)),
    "agg_daily_fraud": Table("gold", lambda m, t: marts.agg_daily_fraud(t["fact_transactions"]), ("fact_transactions",)),
    "agg_rule_performance": Table("gold", lambda m, t: marts.agg_rule_performance(t["fact_transactions"]), ("fact_transactions",)),
    "rpt_suspicious_transactions": Table(
        "pii", lambda m, t: marts.rpt_suspicious_transactions(t["fact_transactions"], t["customer_map"]), ("fact_transactions", "customer_map")
    ),
}


@dataclass(frozen=True)
class Check:
    """Rows that count against a table.

    `rows` gets the stored tables and the names of those to judge.  If there can
    be several, the first column of its result names the table.
    """

    judges: tuple[str, ...]
    rows: Callable[[Models, Tables, list[str]], DataFrame]
    reads: tuple[str, ...] = ()
    only_warns: bool = False


UNIQUE_KEYS = {
    "transactions": "txn_id",
    "fact_transactions": "txn_id",
    "dim_date": "date_key",
    "dim_txn_type": "txn_type",
    "agg_daily_fraud": "event_date",
    "agg_rule_performance": "week_start",
    "rpt_suspicious_transactions": "txn_id",
}
AGGREGATES = ("agg_daily_by_type", "agg_daily_fraud", "agg_rule_performance")

CHECKS = {
    "check_silver_not_null": Check(("transactions",), lambda m, t, on: quality.check_silver_not_null(t["transactions"])),
    "check_unique_keys": Check((*UNIQUE_KEYS,), lambda m, t, on: quality.check_unique_keys({n: (t[n], UNIQUE_KEYS[n]) for n in on})),
    "check_accepted_values": Check(
        ("transactions", "fx_rates", "dim_txn_type", "fact_transactions"), lambda m, t, on: quality.check_table_values({n: t[n] for n in on})
    ),
    "check_amount_range": Check(("transactions",), lambda m, t, on: quality.check_amount_range(t["transactions"])),
    "check_flag_rule": Check(("transactions",), lambda m, t, on: quality.check_flag_rule(t["transactions"]), only_warns=True),
    "reconcile_row_count": Check(("transactions",), lambda m, t, on: quality.reconcile_row_count(m.raw, t["transactions"])),
    "check_fx_rate_floor": Check(("fx_rates",), lambda m, t, on: quality.check_fx_rate_floor(t["fx_rates"])),
    "check_fx_grain": Check(("fx_rates",), lambda m, t, on: quality.check_fx_grain(t["fx_rates"])),
    "check_fx_coverage": Check(("fx_rates",), lambda m, t, on: quality.check_fx_coverage(t["transactions"], t["fx_rates"]), ("transactions",)),
    "check_gold_not_null": Check((*quality.GOLD_REQUIRED,), lambda m, t, on: quality.check_gold_not_null({n: t[n] for n in on})),
    "check_fact_relationships": Check(
        ("fact_transactions",),
        lambda m, t, on: quality.check_fact_relationships(t["fact_transactions"], t["dim_date"], t["dim_txn_type"]),
        ("dim_date", "dim_txn_type"),
    ),
    "reconcile_fact_to_silver": Check(
        ("fact_transactions",), lambda m, t, on: quality.reconcile_fact_to_silver(t["transactions"], t["fact_transactions"]), ("transactions",)
    ),
    "reconcile_aggregates": Check(AGGREGATES, lambda m, t, on: quality.reconcile_aggregates(t["fact_transactions"], *(t[n] for n in AGGREGATES)), AGGREGATES),
}


@dataclass
class CheckedBuild:
    """What a build stored, how each table fared, and one result row per table and check."""

    stored: Tables = field(default_factory=dict)
    failed_checks: dict[str, list[str]] = field(default_factory=dict)
    skipped: set[str] = field(default_factory=set)
    results: list[tuple] = field(default_factory=list)

    def status(self, table: str) -> str:
        return "skipped" if table in self.skipped else "failed" if self.failed_checks.get(table) else "published"

    @property
    def published(self) -> list[str]:
        return [name for name in TABLES if self.status(name) == "published"]


def _levels() -> list[list[str]]:
    """The tables grouped so that each group only reads earlier groups."""
    levels: list[list[str]] = []
    left = dict(TABLES)
    while left:
        levels.append([name for name, table in left.items() if not set(table.reads) & left.keys()])
        left = {name: table for name, table in left.items() if name not in levels[-1]}
    return levels


def build_checked(m: Models, lake: Lake, threads: int = 4) -> CheckedBuild:
    """Store all tables in `lake`, level by level, and check each level before the next one is built.

    Tables of a level, and then their checks, are submitted as concurrent Spark
    jobs.  A table whose build or check breaks off counts as failed; a check
    that needs a table which could not be built is skipped.
    """
    run = CheckedBuild()

    def build(name: str) -> tuple:
        table, uid, t0 = TABLES[name], f"model.{PROJECT}.{name}", time.perf_counter()
        if any(run.status(x) != "published" for x in table.reads):
            run.skipped.add(name)
            return (uid, "skipped", None, None, 0.0)
        try:
            run.stored[name] = lake.materialize(table.build(m, run.stored), table.namespace, name, partition_by=table.partition_by)
        except Exception as exc:  # reported with the results; dependents are skipped
            run.failed_checks[name] = ["build"]
            return (uid, "error", None, f"{type(exc).__name__}: {exc}", time.perf_counter() - t0)
        return (uid, "success", None, f"OK {lake.rows_written[f'{table.namespace}.{name}']}", time.perf_counter() - t0)

    def check(name: str, level: list[str]) -> list[tuple]:
        rule, t0 = CHECKS[name], time.perf_counter()
        judged = [x for x in rule.judges if x in level]
        on = [x for x in judged if x in run.stored]
        verb, found, broken = "warn" if rule.only_warns else "fail", {}, None
        if not set(rule.reads) <= run.stored.keys():
            on = []
        if on:
            try:
                rows = rule.rows(m, run.stored, on)
                found = dict(rows.groupBy((F.col(rows.columns[0]) if len(rule.judges) > 1 else F.lit(on[0])).alias("name")).count().collect())
            except Exception as exc:  # a check that can't be run is no pass
                broken = f"{type(exc).__name__}: {exc}"
        results = []
        for table in judged:
            own = name if len(rule.judges) == 1 else f"{name}_{table}"
            uid = f"test.{PROJECT}.{own}.{uuid.uuid5(uuid.NAMESPACE_URL, own).hex[:10]}"
            n, seconds = found.get(table, 0), time.perf_counter() - t0
            if table not in on:
                results.append((uid, "skipped", None, None, 0.0))
                continue
            if (n or broken) and not rule.only_warns:
                run.failed_checks.setdefault(table, []).append(name)
            results.append((uid, "error", None, broken, seconds) if broken else (uid, verb if n else "pass", n, f"Got {n} results, configured to {verb} if != 0", seconds))
        return results

    with ThreadPoolExecutor(max_workers=threads) as pool:
        for level in _levels():
            run.results += pool.map(build, level)
            due = [name for name, rule in CHECKS.items() if set(rule.judges) & set(level)]
            for rows in pool.map(lambda name: check(name, level), due):
                run.results += rows
    return run


def transform_and_test(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    models: Models | None = None,
    threads: int = 4,
) -> DataFrame:
    """Rebuild and check all tables; one row per table and check, those skipped behind a failure included."""
    run = build_checked(models or Models(spark, folder), lake or Lake.for_run(spark, "transform_and_test"), threads)
    return spark.createDataFrame(run.results, RESULTS_SCHEMA)
