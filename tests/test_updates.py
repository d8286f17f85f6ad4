"""Updates of stored tables on small rows built here: landed days, revised rates and late fraud labels."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from test_edge_cases import RAW_SCHEMA

from ledgerlake.operators.resends import resent_transactions
from ledgerlake.plans import fraud_labels
from ledgerlake.sources.lake import Lake

TABLES = (("silver", "transactions"), ("silver", "fx_rates"), ("pii", "customer_map"), ("gold", "dim_date"), ("gold", "fact_transactions"), ("gold", "agg_daily_by_type"),
          ("gold", "agg_daily_fraud"), ("gold", "agg_rule_performance"), ("pii", "rpt_suspicious_transactions"))
OLD, NEW = (dt.datetime(2025, 2, d, 6, 0, tzinfo=dt.timezone.utc) for d in (1, 2))
RATES = [("2025-01-01", '{"USD": 1.5, "GBP": 0.8}', None), ("2025-01-03", '{"USD": 2.0, "GBP": 0.8}', None), ("2025-01-10", '{"USD": 1.0, "GBP": 0.8}', None)]


def day(d):
    return dt.date(2025, 1, d)


def row(d, amount, number, file="a", fraud="0", flag="0", sender="C1", receiver="C2"):
    """A transfer on a day of January."""
    loaded = OLD if file == "a" else NEW
    return (str(24 * d - 12), "TRANSFER", amount, sender, "100.0", "90.0", receiver, "0.0", "0.0", fraud, flag, number, f"{file}.csv", file, loaded)


OLDER = [row(1, "10.00", 1), row(1, "10.00", 1), row(2, "20.01", 2, fraud="1"), row(8, "5.00", 3, flag="1")]
LATER = [row(2, "30.00", 1, "b", fraud="1", flag="1", sender="C7"), row(9, "1.00", 2, "b", receiver="M5"), row(12, "2.00", 3, "b")]


def content(lake):
    return {t: sorted(map(repr, (r.asDict() for r in lake.read(*t).collect()))) for t in TABLES}


def files(lake, table, partition):
    return sorted(glob.glob(f"{lake.path('gold', table).removeprefix('file:')}/{partition}/part-*"))


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3]], [[3, 2], [1, 0], [3, 3, 0]]])
def test_late_labels_may_repeat_and_come_in_any_order(spark, batches):
    lake = Lake.for_run(spark, "labels")
    silver = spark.createDataFrame([("a", True, day(1)), ("a", True, day(1)), ("b", False, day(1)), ("c", False, day(1)), ("d", True, day(5))], "txn_id string, is_flagged boolean, event_date date")
    fraud_labels.add_transactions(lake, silver)
    labels = [("a", day(1), day(20)), ("b", day(1), day(9)), ("b", day(1), day(30)), ("unknown", day(5), day(9))]
    for batch in batches:
        fraud_labels.apply_labels(lake, spark.createDataFrame([labels[k] for k in batch], "txn_id string, event_date date, confirmed_on date"))

    def known(as_of, latest_days=60):
        return {tuple(r) for r in fraud_labels.daily_fraud_known(lake, as_of, latest_days).collect()}

    assert known(day(8)) == {(day(1), 3, 0, 0, 0, None, True), (day(5), 1, 0, 0, 0, None, True)}
    assert known(day(9), 8) == {(day(1), 3, 1, 0, 1, 0.0, False), (day(5), 1, 0, 0, 0, None, True)}
    assert known(day(20)) == {(day(1), 3, 2, 1, 1, 50.0, True), (day(5), 1, 0, 0, 0, None, True)}


def test_labels_without_rows_change_nothing(spark):
    lake = Lake.for_run(spark, "labels")
    fraud_labels.add_transactions(lake, spark.createDataFrame([], "txn_id string, is_flagged boolean, event_date date"))
    fraud_labels.apply_labels(lake, spark.createDataFrame([], "txn_id string, event_date date, confirmed_on date"))
    assert fraud_labels.daily_fraud_known(lake, day(1)).count() == 0


def test_only_rows_of_later_files_count_as_resent(spark):
    rows = [row(1, "10.00", 1), row(1, "10.00", 2), row(1, "10.00", 2), row(2, "5.00", 3)]
    again = [row(1, "10.00", 1, "b"), row(1, "10.00", 7, "c"), row(2, "5.0", 8, "c"), row(3, "1.00", 9, "c"), row(3, "1.00", 1, "d")]
    found = resent_transactions(spark.createDataFrame(rows + again, RAW_SCHEMA)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (day(1), "a.csv", "b.csv", Decimal("10.00")), (day(1), "a.csv", "c.csv", Decimal("10.00")), (day(3), "c.csv", "d.csv", Decimal("1.00"))
    ]


def test_search_for_resent_rows_shuffles_only_repeated_ones_whole(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = resent_transactions(spark.createDataFrame([*OLDER, row(2, "20.01", 9, "b", fraud="1")], RAW_SCHEMA))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [r["resent_file"] for r in found.collect()] == ["b.csv"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The rows are matched with the repeated hashes where they are, and kept for both sides of the last join.
    assert "InMemoryTableScan" in plan and "BroadcastHashJoin" in plan and "LeftSemi" in plan
