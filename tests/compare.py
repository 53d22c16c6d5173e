"""Order-insensitive comparison of a Spark result with a SQL result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("products", "shoppers", "profile_updates", "purchases", "log_lines", "sensor_readings",
          "host_metrics", "job_runs", "trips", "routes", "posts", "follows", "stored_files", "directory_quotas",
          "ip_ranges", "delivery_notes")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, atol) for x, y in zip(a, b))
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= max(atol, 1e-6 * max(1.0, abs(fa), abs(fb)))
    return a == b


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(_norm(v) for v in tuple(r)) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, atol: float = 0.0):
    got = sorted(spark_rows(df), key=_sort_key)
    want = sorted(duckdb_rows(sql, data_dir), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, atol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
