"""Incidents, settlement breaks and delivery profiles on small rows that are made up here."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import profiling, settlement
from ledgerlake.settings import SOURCE_COLUMNS


def at(minute):
    return dt.datetime(2025, 1, 10, 6, minute)


def run(name, minute, failed_step=None, env="prod"):
    status = "failed" if failed_step else "success"
    rows = [(name, "txn_daily", env, "pipeline", status, at(minute), at(minute), 0.0, None, None, None, None)]
    if failed_step and failed_step != "?":
        rows.append((name, "txn_daily", env, failed_step, status, at(minute), at(minute), 0.0, None, None, None, "made up"))
    return rows


def test_every_kind_of_settlement_break(spark):
    def side(rows):
        return spark.createDataFrame([(k, v and Decimal(v)) for k, v in rows], "reference string, amount decimal(18,2)")

    ledger = side([("same", "5.00"), ("open", "7.00"), ("twice", "2.00"), ("more", "3.00"), ("none", None), ("zero", "0.00")])
    lines = side([("same", "5.00"), ("twice", "2.00"), ("twice", "2.00"), ("more", "3.01"), ("none", None), ("zero", "0.00"), ("new", "1.00")])
    got = {r["reference"]: tuple(r)[1:] for r in settlement.settlement_breaks(ledger, lines).collect()}
    assert got == {
        "open": ("not_settled", Decimal("7.00"), None),
        "twice": ("settled_twice", Decimal("2.00"), Decimal("4.00")),
        "more": ("amount_differs", Decimal("3.00"), Decimal("3.01")),
        "new": ("not_in_ledger", None, Decimal("1.00")),
    }


def test_damaged_repeated_and_empty_deliveries(spark, tmp_path):
    header, row = ",".join(SOURCE_COLUMNS), "3,PAYMENT,1.0E7,C1,0.0,0.0,,0.0,0.0,1,"
    # Damaged on purpose: an amount that is no number, and a row that ends early.
    files = {"good.csv": [row, row, row.replace("3,", "5,", 1)], "bad.csv": [row.replace("1.0E7", "n/a"), "3,PAYMENT"], "empty.csv": []}
    for name, rows in files.items():
        (tmp_path / name).write_text("\n".join([header, *rows]) + "\n")
    listed = spark.createDataFrame([(name,) for name in files], "source_file string")
    got = {r[0]: tuple(r)[1:] for r in profiling.profile_deliveries(profiling.read_typed_csv(spark, str(tmp_path)), listed).collect()}
    assert got == {
        "good.csv": (3, 0, 3, 5, 1, Decimal("30000000.00"), 3),
        "bad.csv": (2, 2, None, None, 0, None, 0),
        "empty.csv": (0, 0, None, None, 0, None, 0),
    }
