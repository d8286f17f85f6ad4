"""Edge cases on small rows built here, including irregular ones (NULLs, ties, repeats)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions import exact_percent
from ledgerlake.operators import fact, fx_rates, marts, privacy, quality, ranking, silver

SALT = "test-salt"
RAW_SCHEMA = (
    ", ".join(f"{c} string" for c in settings.SOURCE_COLUMNS)
    + ", _source_row bigint, _source_file string, _source_sha256 string, _ingested_at timestamp"
)
T0 = dt.datetime(2025, 1, 2, 6, 0, tzinfo=dt.timezone.utc)


def raw_row(step="1", type_="PAYMENT", amount="10.00", orig="C1", ob="100.00", nb="90.00", dest="M1",
            odb="0.0", ndb="0.0", fraud="0", flag="0", row=1, sha="h1"):
    return (step, type_, amount, orig, ob, nb, dest, odb, ndb, fraud, flag, row, "f.csv", sha, T0)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def fx_df(spark, rows):
    """(rate_date text, rates_json, ingested_at) rows of a loaded rate table."""
    return spark.createDataFrame(
        [(d, "EUR", j, "url", t or T0) for d, j, t in rows],
        "rate_date string, base_currency string, rates_json string, _source_url string, _ingested_at timestamp",
    )


def test_step_to_event_time(spark):
    s = silver.silver_transactions(raw_df(spark, [raw_row(step="1"), raw_row(step="24", row=2), raw_row(step="25", row=3)]), SALT)
    got = {r["_source_row"]: (r["event_ts"], r["event_date"]) for r in s.collect()}
    assert got[1] == (dt.datetime(2025, 1, 1, 0), dt.date(2025, 1, 1))
    assert got[2] == (dt.datetime(2025, 1, 1, 23), dt.date(2025, 1, 1))
    assert got[3] == (dt.datetime(2025, 1, 2, 0), dt.date(2025, 1, 2))


def test_amount_text_and_flags(spark):
    s = silver.silver_transactions(
        raw_df(spark, [raw_row(amount="1.0E7", flag=""), raw_row(amount="181.5", fraud="1", flag="1", row=2)]), SALT
    )
    rows = {r["_source_row"]: r for r in s.collect()}
    assert rows[1]["amount_eur"] == Decimal("10000000.00") and rows[1]["is_flagged"] is False
    assert rows[2]["amount_eur"] == Decimal("181.50") and rows[2]["is_fraud"] and rows[2]["is_flagged"]


def test_empty_amount_is_a_cast_error(spark):
    s = silver.silver_transactions(raw_df(spark, [raw_row(amount="")]), SALT)
    with pytest.raises(Exception):
        s.collect()


def test_masking_and_receiver_types(spark):
    s = silver.silver_transactions(
        raw_df(spark, [raw_row(dest="M77"), raw_row(dest="", row=2), raw_row(dest="C5", row=3), raw_row(dest="X9", row=4)]),
        SALT,
    )
    rows = {r["_source_row"]: r for r in s.collect()}
    assert (rows[1]["receiver_key"], rows[1]["receiver_type"]) == ("M77", "merchant")
    import hashlib

    assert rows[1]["sender_key"] == hashlib.sha256((SALT + "C1").encode()).hexdigest()
    assert rows[2]["receiver_type"] == "customer" and rows[2]["receiver_key"] == hashlib.sha256(SALT.encode()).hexdigest()
    assert rows[3]["receiver_key"] == hashlib.sha256((SALT + "C5").encode()).hexdigest()
    assert rows[1]["txn_id"] == hashlib.sha256(b"h1:1").hexdigest()
    cmap = {r["customer_id"] for r in privacy.customer_map(raw_df(spark, [raw_row(dest="M77"), raw_row(dest="X9", row=2), raw_row(orig="C2", dest="C5", row=3)]), SALT).collect()}
    assert cmap == {"C1", "C2", "C5"}


def test_balance_mismatch_cash_in_adds(spark):
    rows = [raw_row(type_="CASH_IN", amount="5.00", ob="10.00", nb="15.00"), raw_row(type_="CASH_IN", amount="5.00", ob="10.00", nb="5.00", row=2),
            raw_row(type_="TRANSFER", amount="5.00", ob="10.00", nb="5.00", row=3)]
    got = {r["_source_row"]: r["balance_mismatch"] for r in silver.silver_transactions(raw_df(spark, rows), SALT).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_weekend_fill_leading_gap_and_missing_key(spark):
    # Friday and Monday published; Saturday and Sunday take Friday's rate.  USD is absent on Tuesday.
    fx = fx_rates.silver_fx_rates(
        fx_df(spark, [("2025-01-03", '{"GBP": 0.8, "USD": 1.03}', None), ("2025-01-06", '{"GBP": 0.81, "USD": 1.06}', None),
                      ("2025-01-07", '{"GBP": 0.82}', None)])
    )
    usd = {r["rate_date"]: (r["rate"], r["is_filled"]) for r in fx.where("quote_currency = 'USD'").collect()}
    assert usd[dt.date(2025, 1, 4)] == (Decimal("1.03000000"), True)
    assert usd[dt.date(2025, 1, 5)] == (Decimal("1.03000000"), True)
    assert usd[dt.date(2025, 1, 6)] == (Decimal("1.06000000"), False)
    assert usd[dt.date(2025, 1, 7)] == (Decimal("1.06000000"), True)
    assert max(usd) == dt.date(2025, 1, 7)
    lead = fx_rates.silver_fx_rates(fx_df(spark, [("2025-01-01", '{"GBP": 0.8}', None), ("2025-01-02", '{"USD": 1.1}', None)]))
    first = lead.where("quote_currency = 'USD' AND rate_date = '2025-01-01'").first()
    assert first["rate"] is None and first["is_filled"] is True


def test_date_loaded_twice_keeps_both_copies_and_latest_carries(spark):
    later = T0 + dt.timedelta(days=1)
    fx = fx_rates.silver_fx_rates(
        fx_df(spark, [("2025-01-09", '{"USD": 1.0084}', None), ("2025-01-09", '{"USD": 1.0095}', later),
                      ("2025-01-11", '{"USD": 1.02}', None)])
    ).where("quote_currency = 'USD'")
    nine = sorted(r["rate"] for r in fx.where("rate_date = '2025-01-09'").collect())
    assert nine == [Decimal("1.00840000"), Decimal("1.00950000")]
    assert fx.where("rate_date = '2025-01-10'").first()["rate"] == Decimal("1.00950000")
    assert quality.check_fx_grain(fx).count() == 1


def test_usd_rounding_and_missing_rate(spark):
    s = silver.silver_transactions(
        raw_df(spark, [raw_row(amount="0.50"), raw_row(amount="-0.50", row=2), raw_row(step="49", row=3)]), SALT
    )
    fx = fx_rates.silver_fx_rates(fx_df(spark, [("2025-01-01", '{"USD": 1.01, "GBP": 0.8}', None)]))
    f = {r["txn_id"][:6]: r for r in fact.fact_transactions(s, fx).collect()}
    by_amount = {r["amount_eur"]: r["amount_usd"] for r in f.values()}
    assert by_amount[Decimal("0.50")] == Decimal("0.51")
    assert by_amount[Decimal("-0.50")] == Decimal("-0.51")
    late = [r for r in f.values() if r["event_date"] == dt.date(2025, 1, 3)][0]
    assert late["eur_usd_rate"] is None and late["amount_usd"] is None
    assert quality.check_fx_coverage(s, fx).count() == 2


def test_rule_outcomes(spark):
    rows = [raw_row(fraud="1", flag="1"), raw_row(fraud="1", flag="0", row=2), raw_row(fraud="0", flag="1", row=3), raw_row(row=4)]
    s = silver.silver_transactions(raw_df(spark, rows), SALT)
    fx = fx_rates.silver_fx_rates(fx_df(spark, [("2025-01-01", '{"USD": 1.0}', None)]))
    got = sorted(r["rule_outcome"] for r in fact.fact_transactions(s, fx).collect())
    assert got == ["caught", "clean", "false_alarm", "missed"]


def test_exact_percent_ties_and_zero(spark):
    df = spark.createDataFrame(
        [(1, 8, Decimal("1.00"), Decimal("0.00")), (1, 3, Decimal("-1.00"), Decimal("3.00")), (5, 0, Decimal("1.00"), Decimal("0.00")),
         (123449999, 1000000000, Decimal("0.00"), Decimal("0.00"))],
        "n long, d long, a decimal(28,2), b decimal(28,2)",
    )
    got = df.select(
        exact_percent("n", "d", 2).alias("p2"), exact_percent("a", "b", 4).alias("v"), exact_percent("n", "d", 4).alias("p4")
    ).collect()
    assert got[0]["p2"] == 12.5 and got[0]["v"] is None
    assert got[1]["p2"] == 33.33 and got[1]["v"] == -33.3333
    assert got[2]["p2"] is None
    assert got[3]["p4"] == 12.345  # 12.3449999 rounds once, not via 12.345000 -> 12.3450


def test_value_rate_null_when_all_amounts_zero_and_week_without_flags(spark):
    rows = [raw_row(amount="0.00", type_="TRANSFER", fraud="1"), raw_row(amount="0.00", type_="TRANSFER", row=2)]
    s = silver.silver_transactions(raw_df(spark, rows), SALT)
    fx = fx_rates.silver_fx_rates(fx_df(spark, [("2025-01-01", '{"USD": 1.0}', None)]))
    f = fact.fact_transactions(s, fx)
    a = marts.agg_daily_by_type(f).first()
    assert a["fraud_rate_count_pct"] == 50.0 and a["fraud_rate_value_pct"] is None
    w = marts.agg_rule_performance(f).first()
    assert w["catch_rate_pct"] == 0.0 and w["precision_pct"] is None


def test_amount_bounds_and_flag_rule(spark):
    rows = [raw_row(amount="10000000.00"), raw_row(amount="10000000.01", row=2), raw_row(type_="TRANSFER", amount="92000000.00", row=3),
            raw_row(amount="-1.00", row=4), raw_row(type_="TRANSFER", amount="200000.00", flag="1", row=5),
            raw_row(type_="TRANSFER", amount="200000.01", flag="1", row=6)]
    s = silver.silver_transactions(raw_df(spark, rows), SALT)
    bad = sorted((r["amount_eur"], r["rule"]) for r in quality.check_amount_range(s).collect())
    assert bad == [(Decimal("-1.00"), "min"), (Decimal("10000000.01"), "max")]
    warned = [r["amount_eur"] for r in quality.check_flag_rule(s).collect()]
    assert warned == [Decimal("200000.00")]


def test_review_rank_ties_by_txn_id_with_a_hot_day(spark):
    # One day holds most rows; equal amounts are ordered by txn_id; repeated rows take consecutive ranks.
    rows = [(dt.date(2025, 1, 1), Decimal(i % 7), f"t{i:04d}") for i in range(500)]
    rows += [(dt.date(2025, 1, 2), Decimal("5"), "a"), (dt.date(2025, 1, 2), Decimal("5"), "a"), (dt.date(2025, 1, 2), Decimal("9"), "b")]
    rows += [(None, Decimal("1"), "n")]
    df = spark.createDataFrame(rows, "event_date date, amount_eur decimal(18,2), txn_id string")
    order = [F.col("amount_eur").desc_nulls_last(), F.col("txn_id").asc()]
    got = ranking.rank_within_groups(df, "event_date", order, "r", partitions=7)
    brute = df.withColumn("r", F.row_number().over(Window.partitionBy("event_date").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_suspicious_report_unmasks_and_keeps_merchants(spark):
    rows = [raw_row(orig="C1", dest="M9", fraud="1", amount="5.00"), raw_row(orig="C2", dest="C1", flag="1", amount="7.00", row=2),
            raw_row(orig="C3", dest="C4", row=3)]
    raw = raw_df(spark, rows)
    s = silver.silver_transactions(raw, SALT)
    fx = fx_rates.silver_fx_rates(fx_df(spark, [("2025-01-01", '{"USD": 1.0}', None)]))
    rep = marts.rpt_suspicious_transactions(fact.fact_transactions(s, fx), privacy.customer_map(raw, SALT))
    got = sorted((r["review_rank"], r["sender_customer_id"], r["receiver_id"], r["review_date"]) for r in rep.collect())
    assert got == [(1, "C2", "C1", dt.date(2025, 1, 2)), (2, "C1", "M9", dt.date(2025, 1, 2))]


def _write(path, text):
    with open(path, "w", newline="\n") as f:
        f.write(text)


HEADER = ",".join(settings.SOURCE_COLUMNS)


def test_profile_source_equals_the_separate_profiles(spark):
    from ledgerlake.operators import profiling

    rows = [raw_row(), raw_row(row=2), raw_row(type_="TRANSFER", amount="300000.00", flag="1", fraud="1", ob="300000.00", nb="300000.00", row=3),
            raw_row(type_="TRANSFER", amount="250000.00", flag="", row=4), raw_row(type_="", amount="0.0", orig="", dest="C1", row=5),
            raw_row(step="", type_="CASH_IN", amount="-5.00", ob="0.0", nb="0.0", dest="M2", odb="1.0", row=6)]
    t = profiling.typed_source(raw_df(spark, rows))
    combined = sorted((r["profile"], r["row"]) for r in profiling.profile_source(t).collect())
    separate = sorted(
        (name, r["row"])
        for name, fn in profiling.PROFILES.items()
        for r in fn(t).select(F.to_json(F.struct("*")).alias("row")).collect()
    )
    assert combined == separate


def test_failed_build_skips_only_its_dependents(spark):
    from ledgerlake.plans.nightly import transform_and_test

    folder = tempfile.mkdtemp(prefix="ledgerlake-landed-")
    # An empty amount cannot be cast: the silver build fails on purpose.
    raw_df(spark, [raw_row(), raw_row(amount="", row=2)]).write.parquet(folder + "/txn_raw.parquet")
    fx_df(spark, [("2025-01-01", '{"USD": 1.0, "GBP": 0.8}', None)]).write.parquet(folder + "/fx_bronze.parquet")
    spark.createDataFrame(
        [("PAYMENT", "out", "false", "Purchase")], "txn_type string, direction string, can_be_fraud string, description string"
    ).write.parquet(folder + "/txn_types.parquet")
    status = {r["unique_id"]: r["status"] for r in transform_and_test(spark, folder).collect()}
    models = {k.split(".")[2]: v for k, v in status.items() if k.startswith("model.")}
    assert models["transactions"] == "error"
    assert {models[n] for n in ("dim_date", "fact_transactions", "agg_daily_by_type", "agg_daily_fraud",
                                "agg_rule_performance", "rpt_suspicious_transactions")} == {"skipped"}
    assert {models[n] for n in ("fx_rates", "customer_map", "dim_txn_type")} == {"success"}
    tests = {k.split(".")[2]: v for k, v in status.items() if k.startswith("test.")}
    assert tests["check_fx_rate_floor"] == "pass" and tests["check_silver_not_null"] == "skipped"


def test_repeated_groups_matches_brute_force_on_both_paths(spark):
    rows = [(i % 5, None if i % 7 == 0 else f"v{i % 3}") for i in range(60)] + [(None, None), (None, None), (9, "x")]
    df = spark.createDataFrame(rows, "a int, b string")
    brute = sorted(map(tuple, df.groupBy("a", "b").count().where("count > 1").collect()), key=str)
    for bound in (None, 0):
        got = sorted(map(tuple, quality.repeated_groups(df, ["a", "b"], bound).collect()), key=str)
        assert got == brute
