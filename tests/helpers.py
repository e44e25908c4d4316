"""Comparison of Spark results with DuckDB results as canonical row multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["request_log", "fallback_log", "endpoint_prices", "default_budgets", "budget_configs",
          "budget_changes", "budget_warnings", "usage_snapshots", "audit_log",
          "session_registrations", "otel_metrics", "user_directory", "request_loads", "fallback_loads"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str):
    return sorted((tuple(canon(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    cols = df.columns
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the specification SQL"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark {dict(zip(cols, g))}\n sql   {dict(zip(cols, w))}"
