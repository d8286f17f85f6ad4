"""Helpers shared by the tests: data folders and Spark-vs-DuckDB result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("txn_raw", "fx_bronze", "fx_payloads", "txn_types", "run_log", "check_results")


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def _norm_dec(v):
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9)) if v == v else None
    return _norm(v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return list(df.columns), out


def canon(rows, cols_order=None) -> Counter:
    return Counter(tuple(_norm_dec(v) for v in r) for r in rows)


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows (or in order)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        s = [tuple(_norm_dec(v) for v in r) for r in s_rows]
        d = [tuple(_norm_dec(v) for v in r) for r in d_rows]
        assert s == d, _diff(Counter(s), Counter(d))
        return
    s, d = canon(s_rows), canon(d_rows)
    assert s == d, _diff(s, d)


def _diff(s: Counter, d: Counter) -> str:
    only_s = list((s - d).items())[:5]
    only_d = list((d - s).items())[:5]
    return f"spark-only {sum((s - d).values())}: {only_s}\nduckdb-only {sum((d - s).values())}: {only_d}"
