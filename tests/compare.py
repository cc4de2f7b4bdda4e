"""Compare a Spark result with a DuckDB query of the expected result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["audit_log", "flow_log", "login_events", "iam_users", "builtin_policies", "account_policies",
               "buckets", "security_groups", "iam_groups", "iam_roles", "bucket_policies", "iam_user_history",
               "bucket_history", "security_group_history", "iam_group_history"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of(df.toPandas(), columns)


def duck_rows(con, sql: str, columns: list[str]):
    return rows_of(con.sql(sql).df(), columns)


def assert_same(spark_df, con, sql: str, columns=None):
    columns = columns or spark_df.columns
    got = spark_rows(spark_df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
