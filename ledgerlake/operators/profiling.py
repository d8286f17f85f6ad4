"""Profiling of a raw transaction source.

Each profile is a one-pass aggregate (or a two-level one) over the typed
source; per-key counts use partial aggregation, so a hot sender, type or day
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions import exact_percent
from ledgerlake.operators.quality import repeated_groups

TYPED_SCHEMA = (
    "step int, type string, amount decimal(18,2), nameOrig string, "
    "oldbalanceOrg decimal(18,2), newbalanceOrig decimal(18,2), nameDest string, "
    "oldbalanceDest decimal(18,2), newbalanceDest decimal(18,2), isFraud int, isFlaggedFraud int"
)

_INT_COLUMNS = ("step", "isFraud", "isFlaggedFraud")


def typed_source(raw: DataFrame) -> DataFrame:
    """The 11 export columns typed as a profiler reads the CSV: empty text is NULL.

    step and the labels become int, money decimal(18,2), other text unchanged.
    """
    cols = []
    for c in settings.SOURCE_COLUMNS:
        v = F.nullif(F.col(c), F.lit(""))
        if c in _INT_COLUMNS:
            v = v.cast("int")
        elif c in settings.MONEY_SOURCE_COLUMNS:
            v = v.cast(settings.MONEY)
        cols.append(v.alias(c))
    return raw.select(*cols)


def read_typed_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Export CSV files in the typed profiling schema (empty fields are NULL), with `_file` and `_unreadable`.

    `_unreadable` holds the line of a row whose values don't fit the types or the
    number of columns, and is NULL for all others.  Another header fails the read.
    """
    read = spark.read.schema(f"{TYPED_SCHEMA}, _unreadable string").option("header", True).option("enforceSchema", False)
    typed = read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_unreadable").csv(paths)
    return typed.select("*", F.col("_metadata.file_name").alias("_file"))


def profile_deliveries(rows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per delivered file: its rows, how many can't be read, and figures over the readable ones.

    `rows` comes from `read_typed_csv`; `files` has the `source_file` of every
    delivery, so that files without data rows are listed too.
    """
    readable = F.col("_unreadable").isNull()
    # Equal rows meet first, so that one big file is counted by many tasks.
    columns = [F.when(readable, F.col(c)).alias(c) for c in settings.SOURCE_COLUMNS]
    equal = rows.groupBy(F.col("_file").alias("source_file"), readable.alias("readable"), *columns).agg(F.count("*").alias("n"), F.sum(F.when(readable, F.col("amount"))).alias("value"))
    counted = equal.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~F.col("readable"), F.col("n"))).alias("unreadable_rows"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.sum(F.when(F.col("readable"), F.col("n") - 1)).alias("duplicate_rows"),
        F.sum("value").cast("decimal(28,2)").alias("value_eur"),
        F.sum(F.when(F.col("isFraud") == 1, F.col("n"))).alias("fraud_rows"),
    )
    return files.select("source_file").distinct().join(counted, "source_file", "left").fillna(0, ["rows", "unreadable_rows", "duplicate_rows", "fraud_rows"])


def profile_size_range(t: DataFrame) -> DataFrame:
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count_distinct("step").alias("distinct_steps"),
    )


NULL_PROFILE_COLUMNS = ("step", "type", "amount", "nameOrig", "nameDest", "isFraud")


def profile_null_counts(t: DataFrame, columns=NULL_PROFILE_COLUMNS) -> DataFrame:
    return t.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def profile_duplicate_rows(t: DataFrame) -> DataFrame:
    """Rows minus distinct whole rows (NULLs compare equal, as in GROUP BY).

    Only rows whose whole-row hash repeats are grouped by their values.
    """
    per_row = repeated_groups(t, list(t.columns))
    return per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def profile_type_breakdown(t: DataFrame) -> DataFrame:
    agg = t.groupBy("type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast(settings.MONEY_TOTAL).alias("tx_value"),
        F.sum("isFraud").cast("long").alias("fraud_count"),
    )
    return agg.select(
        "type",
        "tx_count",
        "tx_value",
        "fraud_count",
        exact_percent("fraud_count", "tx_count", 4).alias("fraud_rate_pct"),
    ).orderBy(F.col("tx_count").desc(), F.col("type").asc_nulls_first())


def exact_mean(total: Column, n: Column, places: int = 2) -> Column:
    """total / n rounded half away from zero to `places`, from exact integers; NULL when n is 0."""
    scale = 10**places
    s = (total * F.lit(scale)).cast("decimal(38,0)")
    d = n.cast("decimal(38,0)")
    top = F.lit(2).cast("decimal(38,0)") * F.abs(s) + d
    bottom = F.lit(2).cast("decimal(38,0)") * d
    q0 = F.floor(top / bottom).cast("decimal(38,0)")
    q = F.when(q0 * bottom > top, q0 - F.lit(1)).otherwise(q0)
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(d == 0, F.lit(None)).otherwise(
        (signed.cast(f"decimal(38,{places})") / F.lit(scale)).cast(f"decimal(38,{places})")
    )


def profile_amount_range(t: DataFrame) -> DataFrame:
    agg = t.agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
    )
    return agg.select(
        "min_amount",
        "max_amount",
        exact_mean(F.col("_sum"), F.col("_n"), 2).alias("avg_amount"),
        "zero_amounts",
        "negative_amounts",
    )


def _day_of_step(step: Column) -> Column:
    return F.date_add(F.lit("2025-01-01").cast("date"), F.floor((step - F.lit(1)) / F.lit(24)).cast("int"))


def profile_daily_volume(t: DataFrame) -> DataFrame:
    """Days, fewest and most rows per day, and the earliest quietest and busiest day."""
    per_day = (
        t.where(F.col("step").isNotNull())
        .groupBy(_day_of_step(F.col("step")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.agg(
        F.count(F.lit(1)).alias("days"),
        F.min("n").alias("min_rows_per_day"),
        F.max("n").alias("max_rows_per_day"),
        F.min_by("day", F.struct("n", "day")).alias("quietest_day"),
        F.min_by("day", F.struct((-F.col("n")).alias("m"), "day")).alias("busiest_day"),
    )


def profile_sender_repeats(t: DataFrame) -> DataFrame:
    per_sender = (
        t.where(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per_sender.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_senders"),
        F.max("n").alias("max_tx_by_one_sender"),
    )
    return agg.select(
        "rows",
        "distinct_senders",
        (F.col("rows") - F.col("distinct_senders")).alias("repeat_sender_rows"),
        "max_tx_by_one_sender",
    )


def profile_account_prefixes(t: DataFrame) -> DataFrame:
    """Rows per (side, first character of the ID); one scan feeds both sides."""
    sides = F.array(
        F.struct(F.lit("sender").alias("side"), F.substring("nameOrig", 1, 1).alias("prefix")),
        F.struct(F.lit("receiver").alias("side"), F.substring("nameDest", 1, 1).alias("prefix")),
    )
    return (
        t.select(F.explode(sides).alias("s"))
        .groupBy(F.col("s.side").alias("side"), F.col("s.prefix").alias("prefix"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def profile_account_overlap(t: DataFrame) -> DataFrame:
    """IDs seen both as sender and as receiver: one shuffle of (id, side bit), no join."""
    sides = F.array(
        F.struct(F.col("nameOrig").alias("id"), F.lit(1).alias("bit")),
        F.struct(F.col("nameDest").alias("id"), F.lit(2).alias("bit")),
    )
    per_id = (
        t.select(F.explode(sides).alias("s"))
        .where(F.col("s.id").isNotNull())
        .groupBy(F.col("s.id").alias("id"))
        .agg(F.bit_or(F.col("s.bit")).alias("bits"))
    )
    return per_id.agg(F.count_if(F.col("bits") == 3).alias("ids_seen_as_sender_and_receiver"))


def _rule(min_amount: str = settings.FLAG_RULE_MIN_AMOUNT) -> Column:
    return (F.col("type") == F.lit(settings.FLAG_RULE_TYPE)) & (
        F.col("amount") > F.lit(min_amount).cast(settings.MONEY)
    )


def profile_flag_rule(t: DataFrame) -> DataFrame:
    flagged = F.col("isFlaggedFraud") == 1
    return t.agg(
        F.count_if(flagged).alias("flagged_rows"),
        F.count_if(flagged & _rule()).alias("flagged_matching_rule"),
        F.count_if(_rule()).alias("rows_matching_rule"),
        F.count_if(_rule() & (F.col("isFlaggedFraud") == 0)).alias("matching_rule_but_not_flagged"),
    )


def profile_flagged_details(t: DataFrame) -> DataFrame:
    return (
        t.where(F.col("isFlaggedFraud") == 1)
        .groupBy("type")
        .agg(
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.count(F.lit(1)).alias("n"),
            F.sum("isFraud").cast("long").alias("really_fraud"),
            F.min("oldbalanceOrg").alias("min_old_bal"),
            F.max("oldbalanceOrg").alias("max_old_bal"),
            F.count_if(F.col("oldbalanceOrg") == F.col("newbalanceOrig")).alias("balance_unchanged"),
        )
    )


def profile_confusion_matrix(t: DataFrame) -> DataFrame:
    flag, fraud = F.col("isFlaggedFraud"), F.col("isFraud")
    agg = t.agg(
        F.count_if((flag == 1) & (fraud == 1)).alias("caught"),
        F.count_if((flag == 0) & (fraud == 1)).alias("missed"),
        F.count_if((flag == 1) & (fraud == 0)).alias("false_alarms"),
        F.count_if(fraud == 1).alias("_fraud"),
    )
    return agg.select(
        "caught",
        "missed",
        "false_alarms",
        exact_percent("caught", "_fraud", 2).alias("catch_rate_pct"),
    )


def profile_balance_consistency(t: DataFrame) -> DataFrame:
    old, new, amount = F.col("oldbalanceOrg"), F.col("newbalanceOrig"), F.col("amount")
    return (
        t.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("type").isin(*settings.DEBIT_TYPES) & ((old - amount) != new)).alias(
                "debit_mismatch"
            ),
            F.count_if((F.col("type") == F.lit(settings.CREDIT_TYPE)) & ((old + amount) != new)).alias(
                "credit_mismatch"
            ),
            F.count_if((old == 0) & (new == 0)).alias("both_balances_zero"),
        )
        .orderBy(F.col("type").asc_nulls_first())
    )


def profile_merchant_balances(t: DataFrame) -> DataFrame:
    merchants = t.where(F.col("nameDest").startswith("M"))
    return merchants.agg(
        F.count(F.lit(1)).alias("merchant_rows"),
        F.count_if((F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0)).alias("zero_balances"),
    )


PROFILES = {
    "size_range": profile_size_range,
    "null_counts": profile_null_counts,
    "duplicate_rows": profile_duplicate_rows,
    "type_breakdown": profile_type_breakdown,
    "amount_range": profile_amount_range,
    "daily_volume": profile_daily_volume,
    "sender_repeats": profile_sender_repeats,
    "account_prefixes": profile_account_prefixes,
    "account_overlap": profile_account_overlap,
    "flag_rule": profile_flag_rule,
    "flagged_details": profile_flagged_details,
    "confusion_matrix": profile_confusion_matrix,
    "balance_consistency": profile_balance_consistency,
    "merchant_balances": profile_merchant_balances,
}


def _whole_source_profiles(t: DataFrame) -> DataFrame:
    """The six whole-source profiles from one aggregate, as (profile, row) pairs."""
    flag, fraud, amount = F.col("isFlaggedFraud"), F.col("isFraud"), F.col("amount")
    merchant = F.col("nameDest").startswith("M")
    a = t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count_distinct("step").alias("distinct_steps"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NULL_PROFILE_COLUMNS],
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
        F.count_if(amount == 0).alias("zero_amounts"),
        F.count_if(amount < 0).alias("negative_amounts"),
        F.count_if(flag == 1).alias("flagged_rows"),
        F.count_if((flag == 1) & _rule()).alias("flagged_matching_rule"),
        F.count_if(_rule()).alias("rows_matching_rule"),
        F.count_if(_rule() & (flag == 0)).alias("matching_rule_but_not_flagged"),
        F.count_if((flag == 1) & (fraud == 1)).alias("caught"),
        F.count_if((flag == 0) & (fraud == 1)).alias("missed"),
        F.count_if((flag == 1) & (fraud == 0)).alias("false_alarms"),
        F.count_if(fraud == 1).alias("_fraud"),
        F.count_if(merchant).alias("merchant_rows"),
        F.count_if(merchant & (F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0)).alias("zero_balances"),
    )
    sections = {
        "size_range": [F.col(c) for c in ("rows", "first_step", "last_step", "distinct_steps")],
        "null_counts": [F.col(f"null_{c}").alias(c) for c in NULL_PROFILE_COLUMNS],
        "amount_range": [
            F.col("min_amount"),
            F.col("max_amount"),
            exact_mean(F.col("_sum"), F.col("_n"), 2).alias("avg_amount"),
            F.col("zero_amounts"),
            F.col("negative_amounts"),
        ],
        "flag_rule": [
            F.col(c)
            for c in ("flagged_rows", "flagged_matching_rule", "rows_matching_rule", "matching_rule_but_not_flagged")
        ],
        "confusion_matrix": [
            F.col("caught"),
            F.col("missed"),
            F.col("false_alarms"),
            exact_percent("caught", "_fraud", 2).alias("catch_rate_pct"),
        ],
        "merchant_balances": [F.col("merchant_rows"), F.col("zero_balances")],
    }
    rows = F.array(
        *[F.struct(F.lit(name).alias("profile"), F.to_json(F.struct(*cols)).alias("row")) for name, cols in sections.items()]
    )
    return a.select(F.explode(rows).alias("p")).select("p.profile", "p.row")


def _per_type_profiles(t: DataFrame) -> DataFrame:
    """Type breakdown, balance consistency and flagged details from one group-by on type."""
    old, new, amount = F.col("oldbalanceOrg"), F.col("newbalanceOrig"), F.col("amount")
    flagged = F.col("isFlaggedFraud") == 1
    g = t.groupBy("type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast(settings.MONEY_TOTAL).alias("tx_value"),
        F.sum("isFraud").cast("long").alias("fraud_count"),
        F.count_if(F.col("type").isin(*settings.DEBIT_TYPES) & ((old - amount) != new)).alias("debit_mismatch"),
        F.count_if((F.col("type") == F.lit(settings.CREDIT_TYPE)) & ((old + amount) != new)).alias("credit_mismatch"),
        F.count_if((old == 0) & (new == 0)).alias("both_balances_zero"),
        F.min(F.when(flagged, amount)).alias("f_min_amount"),
        F.max(F.when(flagged, amount)).alias("f_max_amount"),
        F.count_if(flagged).alias("f_n"),
        F.sum(F.when(flagged, F.col("isFraud"))).cast("long").alias("f_really_fraud"),
        F.min(F.when(flagged, old)).alias("f_min_old_bal"),
        F.max(F.when(flagged, old)).alias("f_max_old_bal"),
        F.count_if(flagged & (old == new)).alias("f_balance_unchanged"),
    )
    breakdown = F.struct(
        "type", "tx_count", "tx_value", "fraud_count",
        exact_percent("fraud_count", "tx_count", 4).alias("fraud_rate_pct"),
    )
    balances = F.struct(
        "type", F.col("tx_count").alias("rows"), "debit_mismatch", "credit_mismatch", "both_balances_zero"
    )
    details = F.struct(
        "type",
        F.col("f_min_amount").alias("min_amount"),
        F.col("f_max_amount").alias("max_amount"),
        F.col("f_n").alias("n"),
        F.col("f_really_fraud").alias("really_fraud"),
        F.col("f_min_old_bal").alias("min_old_bal"),
        F.col("f_max_old_bal").alias("max_old_bal"),
        F.col("f_balance_unchanged").alias("balance_unchanged"),
    )
    rows = F.array(
        F.struct(F.lit("type_breakdown").alias("profile"), F.to_json(breakdown).alias("row")),
        F.struct(F.lit("balance_consistency").alias("profile"), F.to_json(balances).alias("row")),
        F.struct(F.lit("flagged_details").alias("profile"), F.when(F.col("f_n") > 0, F.to_json(details)).alias("row")),
    )
    return g.select(F.explode(rows).alias("p")).where(F.col("p.row").isNotNull()).select("p.profile", "p.row")


PER_KEY_PROFILES = {
    "duplicate_rows": profile_duplicate_rows,
    "daily_volume": profile_daily_volume,
    "sender_repeats": profile_sender_repeats,
    "account_prefixes": profile_account_prefixes,
    "account_overlap": profile_account_overlap,
}


def profile_source(t: DataFrame) -> DataFrame:
    """Every profile of one source as (profile, row) pairs, each row as JSON text.

    Profiles that share a grain share a pass: the six whole-source profiles
    are one aggregate, the three per-type profiles one group-by; the
    remaining five each group by their own key.
    """
    out = _whole_source_profiles(t).unionByName(_per_type_profiles(t))
    for name, fn in PER_KEY_PROFILES.items():
        out = out.unionByName(fn(t).select(F.lit(name).alias("profile"), F.to_json(F.struct("*")).alias("row")))
    return out
