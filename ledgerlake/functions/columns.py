"""Scalar expressions: money, hashing, event time, calendar and exact percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake import settings


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Strict cast of export text to decimal(18,2); bad text raises under ANSI mode."""
    return _col(c).cast(settings.MONEY)


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of a string."""
    return F.sha2(_col(c), 256)


def mask_id(c: Column | str, salt: str) -> Column:
    """Pseudonymise an account ID: SHA-256 hex of the salt followed directly by the ID.

    `concat` (not `concat_ws`) keeps a NULL ID NULL instead of hashing the salt alone.
    """
    return F.sha2(F.concat(F.lit(salt), _col(c)), 256)


def surrogate_txn_id(sha: Column | str = "_source_sha256", row: Column | str = "_source_row") -> Column:
    """Stable transaction key: SHA-256 hex of '<file hash>:<row number>'."""
    return F.sha2(F.concat(_col(sha), F.lit(":"), _col(row).cast("string")), 256)


def event_ts_from_step(step: Column | str, anchor: str = settings.TIME_ANCHOR) -> Column:
    """Hour `step` of the export as a zone-less timestamp: anchor + (step - 1) hours."""
    return F.timestamp_add("HOUR", _col(step) - F.lit(1), F.lit(anchor).cast("timestamp_ntz"))


def event_date_from_step(step: Column | str, anchor: str = settings.TIME_ANCHOR) -> Column:
    """Calendar day of hour `step` (floors for steps below 1)."""
    return F.to_date(event_ts_from_step(step, anchor))


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English day name, e.g. 'Wednesday'."""
    return F.date_format(_col(d), "EEEE")


def iso_day_of_week(d: Column | str) -> Column:
    """ISO weekday: 1 is Monday, 7 is Sunday."""
    return F.weekday(_col(d)) + F.lit(1)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating NULL as equal only to NULL."""
    return ~a.eqNullSafe(b)


_WIDE_INT = "decimal(38,0)"


def exact_percent(num: Column | str, den: Column | str, places: int) -> Column:
    """100 * num / den rounded half away from zero to `places` decimals, as a double.

    Inputs are counts or money sums with at most two decimals.  Both are scaled
    to whole cents and the quotient is rounded in integers, so the result is
    the exact ratio rounded once (no intermediate decimal rounding, no binary
    floating point before the final conversion).  NULL when den is 0 or NULL.
    """
    n = (_col(num) * F.lit(100)).cast(_WIDE_INT)
    d = (_col(den) * F.lit(100)).cast(_WIDE_INT)
    an, ad = F.abs(n), F.abs(d)
    scale = F.lit(10 ** (places + 2)).cast(_WIDE_INT)
    top = F.lit(2).cast(_WIDE_INT) * an * scale + ad
    bottom = F.lit(2).cast(_WIDE_INT) * ad
    q0 = F.floor(top / bottom).cast(_WIDE_INT)
    # The decimal quotient above is rounded to six places; step back where that
    # rounding carried it across an integer.
    q = F.when(q0 * bottom > top, q0 - F.lit(1)).otherwise(q0)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    # q / 10^places is exact as a decimal; its text parses to the nearest
    # double, so the result is rounded once even beyond 2^53.
    exact = (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(exact.cast("string").cast("double"))
