"""Property tests: exact rounding, distributed ranking and reconciliation on generated rows."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake import settings as lake_settings
from ledgerlake.functions import exact_percent
from ledgerlake.operators import fact, fx_rates, marts, quality, ranking, silver


def half_away(x: Fraction, places: int) -> float:
    scaled = abs(x) * 10**places
    q = int(scaled)
    if scaled - q >= Fraction(1, 2):
        q += 1
    return (q if x >= 0 else -q) / 10**places


cents = st.integers(min_value=-(10**15), max_value=10**15)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40), st.sampled_from([2, 4]))
def test_exact_percent_is_the_exact_ratio_rounded_once(spark, pairs, places):
    df = spark.createDataFrame(
        [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs], "n decimal(28,2), d decimal(28,2)"
    )
    got = [r[0] for r in df.select(exact_percent("n", "d", places)).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
        else:
            assert g == half_away(Fraction(100 * n, d), places), (n, d, g)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 0, 1, 2, None]), st.integers(0, 5), st.sampled_from(["a", "b", "c"])),
        min_size=1,
        max_size=120,
    ),
    st.integers(1, 9),
)
def test_distributed_rank_equals_a_window(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, amount int, id string")
    order = [F.col("amount").desc(), F.col("id").asc()]
    got = ranking.rank_within_groups(df, "g", order, "r", partitions=parts)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


RAW_SCHEMA = (
    ", ".join(f"{c} string" for c in lake_settings.SOURCE_COLUMNS)
    + ", _source_row bigint, _source_file string, _source_sha256 string, _ingested_at timestamp"
)
T0 = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)

raw_rows = st.lists(
    st.tuples(
        st.integers(1, 100),
        st.sampled_from(["PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT", "transfer"]),
        st.integers(-1000, 10**9),
        st.sampled_from(["0", "1"]),
        st.sampled_from(["0", "1", ""]),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(raw_rows)
def test_aggregates_always_reconcile_to_the_fact(spark, rows):
    raw = spark.createDataFrame(
        [
            (str(step), t, f"{c / 100:.2f}", f"C{i % 7}", "0.0", "0.0", f"M{i % 3}" if i % 2 else f"C{i}", "0.0", "0.0",
             fraud, flag, i + 1, "f.csv", "h", T0)
            for i, (step, t, c, fraud, flag) in enumerate(rows)
        ],
        RAW_SCHEMA,
    )
    fx = fx_rates.silver_fx_rates(
        spark.createDataFrame(
            [("2025-01-01", "EUR", '{"USD": 1.0437, "GBP": 0.83}', "u", T0), ("2025-01-03", "EUR", '{"USD": 1.02}', "u", T0)],
            "rate_date string, base_currency string, rates_json string, _source_url string, _ingested_at timestamp",
        )
    )
    s = silver.silver_transactions(raw, "salt")
    f = fact.fact_transactions(s, fx)
    assert quality.reconcile_aggregates(
        f, marts.agg_daily_by_type(f), marts.agg_daily_fraud(f), marts.agg_rule_performance(f)
    ).count() == 0
    assert quality.reconcile_fact_to_silver(s, f).count() == 0
    assert quality.reconcile_row_count(raw, s).count() == 0
