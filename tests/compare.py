"""Helpers that compare a Spark result with a DuckDB result of the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "counsel_application", "counsel_application_changes", "counsel_status_log", "counsel_vehicle", "customers",
    "users", "manager", "ad_point_transactions", "common_code", "comparison_request", "comparison_request_vehicle",
    "comparison_estimate", "center_judgement", "member_grade_rule",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(x) for x in r) for r in rows]


def duck_rows(con, sql) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(spark_df, con, sql, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    if ordered:
        if srows != drows:
            for i, (a, b) in enumerate(zip(srows, drows)):
                if a != b:
                    return f"row {i} differs: {a} vs {b} (spark {len(srows)} rows, sql {len(drows)})"
            return f"row counts differ: {len(srows)} vs {len(drows)}"
        return None
    sc, dc = Counter(srows), Counter(drows)
    if sc == dc:
        return None
    only_s = list((sc - dc).elements())[:3]
    only_d = list((dc - sc).elements())[:3]
    return f"spark {len(srows)} rows, sql {len(drows)}; only spark: {only_s}; only sql: {only_d}"
