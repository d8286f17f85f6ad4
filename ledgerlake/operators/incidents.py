"""Repeated failures of the nightly run, grouped so that people are told once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.audit import HINTS, OTHER_HINT, WHOLE_RUN_STEP, distinct_log


def failure_incidents(run_log: DataFrame) -> DataFrame:
    """One row per series of runs of an environment that failed at the same step, with the success that ended the trouble.

    Runs follow each other by finish time, then run_id; killed runs, which have
    no whole-run row, are left out.  A success or a failure at another step
    ends an incident.  Each environment is one window of small rows, one per run.
    """
    log = distinct_log(run_log)
    failed = (F.col("step") != WHOLE_RUN_STEP) & (F.col("status") == "failed")
    steps = log.where(failed).groupBy("run_id").agg(F.min(F.struct("started_at", "step")).alias("first"))
    runs = log.where(F.col("step") == WHOLE_RUN_STEP).select("run_id", "env", "status", "finished_at")
    runs = runs.join(steps.select("run_id", F.col("first.step").alias("step")), "run_id", "left")

    order = Window.partitionBy("env").orderBy("finished_at", "run_id")
    latest_first = Window.partitionBy("env").orderBy(F.desc("finished_at"), F.desc("run_id"))
    success = F.when(F.col("status") == "success", F.col("finished_at"))
    repeats = (F.lag("status").over(order) == F.col("status")) & F.lag("step").over(order).eqNullSafe(F.col("step"))
    runs = (
        runs.withColumn("resolved_at", F.last(success, ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("opens", F.when(repeats, 0).otherwise(1))
        .withColumn("incident", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return runs.where(F.col("status") == "failed").groupBy("env", "incident", "step").agg(
        F.min(F.struct("finished_at", "run_id")).alias("first"),
        F.max("finished_at").alias("last_failed_at"),
        F.count("*").alias("failed_runs"),
        F.max("resolved_at").alias("resolved_at"),
    ).select(
        "env", "step", F.col("first.run_id").alias("first_run_id"), F.col("first.finished_at").alias("first_failed_at"),
        "last_failed_at", "failed_runs", "resolved_at",
    )


def _hint(step: Column) -> Column:
    hint = F.lit(OTHER_HINT)
    for name, text in HINTS.items():
        hint = F.when(step == name, F.lit(text)).otherwise(hint)
    return hint


def incident_alerts(incidents: DataFrame, raised: DataFrame) -> DataFrame:
    """A critical alert for each incident whose first run is not among the alerts `raised` before."""
    new = incidents.join(raised.where("severity = 'critical'").select(F.col("run_id").alias("first_run_id")), "first_run_id", "left_anti")
    return new.select(
        F.col("first_run_id").alias("run_id"),
        F.lit("critical").alias("severity"),
        "env",
        "step",
        F.concat(F.lit("Runs fail at "), F.coalesce("step", F.lit("an unknown step")), F.lit(" since "), F.date_format("first_failed_at", "yyyy-MM-dd HH:mm"), F.lit(" UTC.")).alias("message"),
        F.lit(None).cast("array<string>").alias("completed"),
        _hint(F.col("step")).alias("hint"),
    )
