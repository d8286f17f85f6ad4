"""Run-log views, check summaries, alerts and streaming on small runs built here."""

import datetime as dt
import os
import tempfile

from ledgerlake.operators import fx_rates, marts, silver
from ledgerlake.operators import fact as fact_ops
from ledgerlake.streaming import pipelines

T = dt.datetime(2025, 1, 10, 6, 0)


def step(run, name, status, start_min, end_min, message=None, error=None, env="prod"):
    start, end = T + dt.timedelta(minutes=start_min), T + dt.timedelta(minutes=end_min)
    return (run, "txn_daily", env, name, status, start, end, (end - start).total_seconds(), None, None, message, error)


def checks(spark):
    return spark.createDataFrame(
        [("r1", "dbt_build", "test.lake.flags_outside_known_rule.aa", "warn", 7, "Got 7 results", 1.0),
         ("r1", "dbt_build", "model.lake.fact", "success", None, "OK", 1.0),
         ("r2", "dbt_build", "test.lake.unique_x.bb", "fail", 3, None, 1.0),
         ("r2", "dbt_build", "test.lake.a_first.cc", "error", None, "Runtime Error", 1.0),
         ("r2", "dbt_build", "test.lake.flags_outside_known_rule.aa", "warn", 2, "Got 2 results", 1.0)],
        "run_id string, step string, unique_id string, status string, failures bigint, message string, execution_time_s double",
    )


RAW_SCHEMA = pipelines.RAW_SCHEMA


def _raw(step_, amount, fraud, flag, row, file):
    return (step_, "TRANSFER", amount, "C1", "0.0", "0.0", "C2", "0.0", "0.0", fraud, flag, row, file, "sha-" + file,
            dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc))


def test_streaming_daily_fraud_with_late_row_and_restart(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    source, target, ckpt = folder + "/in", folder + "/out", folder + "/ckpt"
    fx = fx_rates.silver_fx_rates(spark.createDataFrame(
        [("2025-01-01", "EUR", '{"USD": 1.1, "GBP": 0.8}', "u", dt.datetime(2025, 1, 1))],
        "rate_date string, base_currency string, rates_json string, _source_url string, _ingested_at timestamp"))
    first = [_raw("1", "10.00", "1", "0", 1, "a"), _raw("30", "5.00", "0", "1", 2, "a")]
    late = [_raw("2", "7.00", "1", "0", 1, "b")]  # arrives in a later file, for the first day
    spark.createDataFrame(first, RAW_SCHEMA).write.mode("append").parquet(source)
    pipelines.start_daily_fraud(spark, pipelines.raw_stream(spark, source), fx, target, ckpt, "s").awaitTermination()
    spark.createDataFrame(late, RAW_SCHEMA).write.mode("append").parquet(source)
    pipelines.start_daily_fraud(spark, pipelines.raw_stream(spark, source), fx, target, ckpt, "s").awaitTermination()
    streamed = {r["event_date"]: r for r in spark.read.parquet(target).collect()}
    batch_raw = spark.createDataFrame(first + late, RAW_SCHEMA)
    batch = {r["event_date"]: r for r in marts.agg_daily_fraud(fact_ops.fact_transactions(silver.silver_transactions(batch_raw, "s"), fx)).collect()}
    assert streamed == batch
    assert streamed[dt.date(2025, 1, 1)]["fraud_count"] == 2
    assert streamed[dt.date(2025, 1, 1)]["fraud_value_lost_usd"] is not None
    assert os.path.isdir(ckpt)


def test_suspicious_feed_keeps_repeated_rows(spark):
    rows = [_raw("1", "10.00", "1", "0", 1, "a"), _raw("1", "10.00", "1", "0", 1, "a"), _raw("3", "1.00", "0", "0", 2, "a")]
    feed = pipelines.suspicious_feed(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(feed) == 2 and {r["rule_outcome"] for r in feed} == {"missed"}
    assert feed[0]["sender_customer_id"] == "C1" and str(feed[0]["review_date"]) == "2025-01-02"
