"""Profiles, ranks and CSV files on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import profiling
from ledgerlake.operators.ranking import rank_within_groups
from ledgerlake.sources.files import export_csv, sample_extract

ROWS = [
    ("1", "TRANSFER", "300000.0", "C1", "300000.0", "0.0", "C2", "0.0", "0.0", "1", "1"),
    ("1", "TRANSFER", "300000.0", "C1", "300000.0", "0.0", "C2", "0.0", "0.0", "1", "1"),
    ("2", "TRANSFER", "100.5", "C1", "200.0", "99.5", "C3", "0.0", "100.5", "0", "0"),
    ("25", "PAYMENT", "0.0", "C3", "10.0", "5.0", "M9", "0.0", "0.0", "0", "0"),
    ("26", "PAYMENT", "-5.0", "C4", "10.0", "15.0", "M9", "1.0", "0.0", "0", ""),
    ("26", "CASH_IN", "10.0", "C5", "10.0", "20.0", "C1", "30.0", "20.0", "0", "1"),
]
EXPECTED = {
    "profile_size_range": [(6, 1, 26, 4)],
    "profile_null_counts": [(0, 0, 0, 0, 0, 0)],
    "profile_duplicate_rows": [(1,)],
    "profile_type_breakdown": [("TRANSFER", 3, 600100.5, 2, 66.6667), ("PAYMENT", 2, -5, 0, 0), ("CASH_IN", 1, 10, 0, 0)],
    "profile_amount_range": [(-5, 300000, 100017.58, 1, 1)],
    "profile_daily_volume": [(2, 3, 3, dt.date(2025, 1, 1), dt.date(2025, 1, 1))],
    "profile_sender_repeats": [(6, 4, 2, 3)],
    "profile_account_prefixes": [("receiver", "C", 4), ("receiver", "M", 2), ("sender", "C", 6)],
    "profile_account_overlap": [(2,)],
    "profile_flag_rule": [(3, 2, 2, 0)],
    "profile_flagged_details": [("TRANSFER", 300000, 300000, 2, 2, 300000, 300000, 0), ("CASH_IN", 10, 10, 1, 0, 10, 10, 0)],
    "profile_confusion_matrix": [(2, 0, 1, 100)],
    "profile_balance_consistency": [("CASH_IN", 1, 0, 0, 0), ("PAYMENT", 2, 1, 0, 0), ("TRANSFER", 3, 0, 0, 0)],
    "profile_merchant_balances": [(2, 1)],
}


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in settings.SOURCE_COLUMNS))


@pytest.mark.parametrize("name", EXPECTED)
def test_profile_of_known_rows(spark, name):
    found = getattr(profiling, name)(profiling.typed_source(raw_rows(spark, ROWS))).collect()
    plain = [tuple(float(v) if isinstance(v, (Decimal, int)) else v for v in r) for r in found]
    assert sorted(plain, key=str) == sorted([tuple(float(v) if isinstance(v, int) else v for v in r) for r in EXPECTED[name]], key=str)


def test_ranks_do_not_depend_on_shared_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
        ranked = rank_within_groups(rows, "g", [F.col("v").desc()], "rank")
        each = ranked.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("d"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
        assert all(r["n"] == r["d"] == r["hi"] and r["lo"] == 1 for r in each.collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_csv_files_keep_text_untouched(spark, tmp_path):
    odd = ("1", " TRANSFER", "1.0", "C1 ", "", "0.0", "C2", "a,b", 'say "x"', "1", "")
    assert [tuple(r) for r in sample_extract(raw_rows(spark, [odd]), str(tmp_path / "sample")).collect()] == [odd]
    report = spark.createDataFrame([(" x ", 1), ("", 2), (None, 3)], "txn_type string, n long")
    assert sorted(map(tuple, export_csv(report, str(tmp_path / "report")).collect()), key=lambda r: r[1]) == [(" x ", 1), ("", 2), (None, 3)]
