"""Data checks and reconciliations.

Every check returns the violating rows, so an empty result is a pass.  The
checks aggregate before they join: violations are grouped per value with
partial aggregation, and only those small results meet the dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions import null_safe_differs
from ledgerlake.session import broadcast_if_small


def _as_text(c: Column) -> Column:
    """Key value as text; dates as YYYY-MM-DD."""
    return c.cast("string")


# Generic checks -------------------------------------------------------------


def check_not_null(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """(key, column_name) for each row and required column that is NULL; repeated rows once."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.select(F.col(key), F.explode(flags).alias("column_name"))
        .where(F.col("column_name").isNotNull())
        .distinct()
    )


def repeated_groups(df: DataFrame, columns: list[str], max_broadcast_rows: int | None = None) -> DataFrame:
    """(columns..., n) for each combination of values that occurs more than once (NULLs equal).

    A first pass counts 64-bit hashes of the combination, so the full shuffle
    moves eight bytes per row instead of the values; only rows whose hash
    repeats are then grouped by their exact values.  When so many hashes
    repeat that their set is too large to broadcast, the rows are grouped
    exactly in one pass instead.
    """
    h = F.xxhash64(*[F.col(c) for c in columns])
    repeated = (
        df.select(h.alias("_h")).groupBy("_h").count().where(F.col("count") > 1).select("_h")
    )
    small = broadcast_if_small(repeated) if max_broadcast_rows is None else broadcast_if_small(repeated, max_broadcast_rows)
    rows = df.join(small, h == small["_h"], "left_semi") if small is not None else df
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_unique(df: DataFrame, column: str, hashed: bool = True) -> DataFrame:
    """(value, n) for each non-NULL value that occurs more than once.

    `hashed` uses the hash-first pass of `repeated_groups`; small tables (one
    row per day or type) are counted directly in one pass.
    """
    keyed = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    if not hashed:
        return keyed.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeated_groups(keyed, ["value"])


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """(value, n) for each non-NULL value outside the list; exact, case-sensitive comparison."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_between(
    df: DataFrame,
    column: str,
    lo=None,
    hi=None,
    where: Column | None = None,
) -> DataFrame:
    """Rows below `lo` or above `hi` (each optional), within an optional row filter.

    Bounds themselves pass, and so do NULL values.
    """
    c = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    cond = F.coalesce(bad, F.lit(False))
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    return df.where(cond)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """(value, n) for non-NULL child keys with no parent row.

    The child is first reduced to its distinct keys with counts, so the
    anti-join sees one row per key instead of one per child row.
    """
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(field).alias("_key")).distinct()
    return keys.join(parents, "_key", "left_anti").withColumnRenamed("_key", "value")


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations that occur more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


# Lake checks ----------------------------------------------------------------

SILVER_REQUIRED = (
    "txn_id",
    "event_ts",
    "event_date",
    "txn_type",
    "amount_eur",
    "sender_key",
    "is_fraud",
    "is_flagged",
)


def check_silver_not_null(silver: DataFrame) -> DataFrame:
    """(txn_id, column_name) where a required silver column is NULL."""
    return check_not_null(silver, SILVER_REQUIRED, "txn_id")


# Tables with one row per transaction; the others have one row per day, week or type.
TRANSACTION_GRAIN = frozenset({"transactions", "fact_transactions", "rpt_suspicious_transactions"})


def check_unique_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_value, n) over every table whose key must be unique.

    `tables` maps a table name to (table, key column).
    """
    parts = [
        check_unique(df, key, hashed=name in TRANSACTION_GRAIN).select(
            F.lit(name).alias("table_name"), _as_text(F.col("value")).alias("key_value"), "n"
        )
        for name, (df, key) in tables.items()
    ]
    return _union_all(parts)


# Accepted values: table, column, list.
ACCEPTED_VALUES = (
    ("transactions", "txn_type", settings.TXN_TYPES),
    ("transactions", "receiver_type", ("customer", "merchant")),
    ("fx_rates", "quote_currency", settings.QUOTE_CURRENCIES),
    ("dim_txn_type", "direction", ("in", "out")),
    ("fact_transactions", "rule_outcome", settings.RULE_OUTCOMES),
)


def check_table_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, n) for values outside the accepted lists of the given tables."""
    parts = [
        check_accepted_values(tables[table], column, values).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"
        )
        for table, column, values in ACCEPTED_VALUES
        if table in tables
    ]
    return _union_all(parts)


def check_model_values(
    silver: DataFrame, fx: DataFrame, dim_txn_type: DataFrame, fact: DataFrame
) -> DataFrame:
    """(table_name, column_name, value, n) for values outside the accepted lists."""
    return check_table_values(
        {"transactions": silver, "fx_rates": fx, "dim_txn_type": dim_txn_type, "fact_transactions": fact}
    )


# Columns of gold and restricted tables that reports rely on.
GOLD_REQUIRED = {
    "dim_date": ("date_key",),
    "dim_txn_type": ("txn_type",),
    "fact_transactions": ("txn_id", "event_date", "eur_usd_rate", "amount_usd"),
    "agg_daily_fraud": ("event_date",),
    "agg_rule_performance": ("week_start",),
    "rpt_suspicious_transactions": ("txn_id", "sender_customer_id"),
}


def check_gold_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n) for each required column that is NULL in n rows, one pass a table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in GOLD_REQUIRED[name]])
        parts.append(counts.unpivot([], [*GOLD_REQUIRED[name]], "column_name", "n").select(F.lit(name).alias("table_name"), "column_name", "n"))
    return _union_all(parts).where("n > 0")


def check_amount_range(
    silver: DataFrame,
    lo: str = settings.AMOUNT_MIN,
    hi: str = settings.AMOUNT_MAX,
    exempt_type: str = settings.AMOUNT_MAX_EXEMPT_TYPE,
) -> DataFrame:
    """Silver rows below the minimum ('min') or above the maximum for a non-exempt type ('max')."""
    low = check_between(silver, "amount_eur", lo=F.lit(lo).cast(settings.MONEY)).withColumn(
        "rule", F.lit("min")
    )
    high = check_between(
        silver,
        "amount_eur",
        hi=F.lit(hi).cast(settings.MONEY),
        where=F.coalesce(F.col("txn_type") != F.lit(exempt_type), F.lit(True)),
    ).withColumn("rule", F.lit("max"))
    return low.unionByName(high).select("txn_id", "txn_type", "amount_eur", "rule")


def check_fx_rate_floor(fx: DataFrame, floor: str = "0.000001") -> DataFrame:
    """Silver FX rows with a rate below the floor, a NULL rate, or a NULL date or fill flag."""
    rules = F.array(
        F.when(F.col("rate") < F.lit(floor).cast(settings.RATE), F.lit("min")),
        F.when(F.col("rate").isNull(), F.lit("rate_null")),
        F.when(F.col("rate_date").isNull() | F.col("is_filled").isNull(), F.lit("not_null")),
    )
    return (
        fx.select("rate_date", "quote_currency", "rate", F.explode(rules).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def check_fact_relationships(fact: DataFrame, dim_date: DataFrame, dim_txn_type: DataFrame) -> DataFrame:
    """(column_name, value, n) for fact dates or types with no dimension row."""
    dates = check_relationships(fact, "event_date", dim_date, "date_key").select(
        F.lit("event_date").alias("column_name"), _as_text(F.col("value")).alias("value"), "n"
    )
    types = check_relationships(fact, "txn_type", dim_txn_type, "txn_type").select(
        F.lit("txn_type").alias("column_name"), _as_text(F.col("value")).alias("value"), "n"
    )
    return dates.unionByName(types)


def check_fx_grain(fx: DataFrame) -> DataFrame:
    """(rate_date, quote_currency, n) pairs that repeat in the silver FX table."""
    return check_grain(fx, ["rate_date", "quote_currency"])


def reconcile_row_count(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Both row counts, when they differ.

    The two counts are one-row aggregates combined with a union and one more
    aggregate, so no join is needed.
    """
    counts = bronze.select(F.lit(1).alias("b"), F.lit(0).alias("s")).unionByName(
        silver.select(F.lit(0).alias("b"), F.lit(1).alias("s"))
    )
    totals = counts.agg(
        F.sum("b").cast("long").alias("bronze_rows"), F.sum("s").cast("long").alias("silver_rows")
    ).select(F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"), F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"))
    return totals.where(F.col("bronze_rows") != F.col("silver_rows"))


def reconcile_fact_to_silver(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and EUR totals of silver and fact, when either differs (NULL equals only NULL)."""
    both = silver.select(
        F.lit(1).alias("s_n"), F.col("amount_eur").alias("s_eur"), F.lit(0).alias("f_n"), F.lit(None).cast(settings.MONEY).alias("f_eur")
    ).unionByName(
        fact.select(
            F.lit(0).alias("s_n"), F.lit(None).cast(settings.MONEY).alias("s_eur"), F.lit(1).alias("f_n"), F.col("amount_eur").alias("f_eur")
        )
    )
    totals = both.agg(
        F.coalesce(F.sum("s_n"), F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce(F.sum("f_n"), F.lit(0)).cast("long").alias("fact_rows"),
        F.sum("s_eur").cast(settings.MONEY_TOTAL).alias("silver_eur"),
        F.sum("f_eur").cast(settings.MONEY_TOTAL).alias("fact_eur"),
    )
    differs = (F.col("silver_rows") != F.col("fact_rows")) | null_safe_differs(
        F.col("silver_eur"), F.col("fact_eur")
    )
    return totals.where(differs)


def reconcile_aggregates(
    fact: DataFrame, by_type: DataFrame, daily_fraud: DataFrame, rule_performance: DataFrame
) -> DataFrame:
    """(report, fact_rows, report_rows) for each aggregate whose totals disagree with the fact.

    All four inputs feed one global aggregate through a union, so the fact is
    scanned once and no join is needed; counts over no rows are 0, money sums
    compare null-safely.
    """
    parts = [
        fact.select(
            F.lit(1).cast("long").alias("f_rows"),
            F.col("amount_eur").cast(settings.MONEY_TOTAL).alias("f_eur"),
            F.col("amount_usd").cast(settings.MONEY_TOTAL).alias("f_usd"),
            F.col("is_fraud").cast("long").alias("f_fraud"),
        ),
        by_type.select(
            F.col("txn_count").cast("long").alias("a1_rows"),
            F.col("txn_value_eur").cast(settings.MONEY_TOTAL).alias("a1_eur"),
            F.col("txn_value_usd").cast(settings.MONEY_TOTAL).alias("a1_usd"),
            F.col("fraud_count").cast("long").alias("a1_fraud"),
        ),
        daily_fraud.select(
            F.col("txn_count").cast("long").alias("a2_rows"),
            F.col("fraud_count").cast("long").alias("a2_fraud"),
        ),
        rule_performance.select(
            F.col("txn_count").cast("long").alias("a3_rows"),
            (F.col("caught") + F.col("missed")).cast("long").alias("a3_fraud"),
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    counts = ("f_rows", "f_fraud", "a1_rows", "a1_fraud", "a2_rows", "a2_fraud", "a3_rows", "a3_fraud")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]
    sums += [F.sum(c).cast(settings.MONEY_TOTAL).alias(c) for c in ("f_eur", "f_usd", "a1_eur", "a1_usd")]
    t = stacked.agg(*sums)

    def differs(*pairs):
        bad = F.lit(False)
        for a, b in pairs:
            bad = bad | null_safe_differs(F.col(a), F.col(b))
        return bad

    reports = F.array(
        F.struct(
            F.lit("agg_daily_by_type").alias("report"),
            differs(("f_rows", "a1_rows"), ("f_eur", "a1_eur"), ("f_usd", "a1_usd"), ("f_fraud", "a1_fraud")).alias("bad"),
            F.col("a1_rows").alias("report_rows"),
        ),
        F.struct(
            F.lit("agg_daily_fraud").alias("report"),
            differs(("f_rows", "a2_rows"), ("f_fraud", "a2_fraud")).alias("bad"),
            F.col("a2_rows").alias("report_rows"),
        ),
        F.struct(
            F.lit("agg_rule_performance").alias("report"),
            differs(("f_rows", "a3_rows"), ("f_fraud", "a3_fraud")).alias("bad"),
            F.col("a3_rows").alias("report_rows"),
        ),
    )
    return (
        t.select(F.col("f_rows").alias("fact_rows"), F.explode(reports).alias("r"))
        .where(F.col("r.bad"))
        .select(F.col("r.report").alias("report"), "fact_rows", F.col("r.report_rows").alias("report_rows"))
    )


def check_fx_coverage(
    silver: DataFrame, fx: DataFrame, currencies: Sequence[str] = settings.QUOTE_CURRENCIES
) -> DataFrame:
    """(event_date, quote_currency) pairs with no non-NULL rate of that day."""
    days = silver.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    needed = days.select("event_date", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("quote_currency"))
    have = fx.where(F.col("rate").isNotNull()).select(
        F.col("rate_date").alias("event_date"), "quote_currency"
    )
    return needed.join(have, ["event_date", "quote_currency"], "left_anti")


def check_flag_rule(
    silver: DataFrame,
    min_amount: str = settings.FLAG_RULE_MIN_AMOUNT,
    rule_type: str = settings.FLAG_RULE_TYPE,
) -> DataFrame:
    """Warning: flagged rows that are not a TRANSFER strictly above the threshold."""
    outside = (F.col("txn_type") != F.lit(rule_type)) | (
        F.col("amount_eur") <= F.lit(min_amount).cast(settings.MONEY)
    )
    return silver.where(F.col("is_flagged") & F.coalesce(outside, F.lit(False))).select(
        "txn_id", "txn_type", "amount_eur"
    )


def check_load_completeness(manifests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Manifests of files that loaded no data rows ('empty') or a different row count ('incomplete')."""
    loaded = bronze.groupBy(F.col("_source_sha256").alias("source_sha256")).agg(
        F.count(F.lit(1)).alias("loaded")
    )
    joined = manifests.select("source_sha256", "source_file", F.col("total_rows").alias("expected")).join(
        loaded, "source_sha256", "left"
    )
    result = joined.select(
        "source_sha256",
        "source_file",
        F.col("expected").cast("long").alias("expected"),
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
    ).withColumn(
        "reason",
        F.when(F.col("expected") == 0, F.lit("empty")).when(
            F.col("loaded") != F.col("expected"), F.lit("incomplete")
        ),
    )
    return result.where(F.col("reason").isNotNull())


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
