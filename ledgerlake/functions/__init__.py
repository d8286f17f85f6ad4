"""Column-level building blocks shared by the table builds.

All of them return native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from ledgerlake.functions.columns import (
    day_name,
    event_date_from_step,
    event_ts_from_step,
    exact_percent,
    iso_day_of_week,
    mask_id,
    money,
    month_name,
    null_safe_differs,
    sha256_hex,
    surrogate_txn_id,
    week_start,
)

__all__ = [
    "day_name",
    "event_date_from_step",
    "event_ts_from_step",
    "exact_percent",
    "iso_day_of_week",
    "mask_id",
    "money",
    "month_name",
    "null_safe_differs",
    "sha256_hex",
    "surrogate_txn_id",
    "week_start",
]
