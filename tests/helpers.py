"""Helpers for comparing Spark results with DuckDB SQL and with plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDED = ["energy_consumption_raw", "devices_raw", "device_registry", "locations_raw", "location_catalog",
          "river_flow", "market_data", "feed_messages", "market_api_responses", "dq_test_summary", "job_runs",
          "query_log"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(got, expected, rel=1e-9):
    """Order-insensitive comparison with a float tolerance; NaN equals NaN."""
    a = sorted([tuple(norm(v) for v in r) for r in got], key=_key)
    b = sorted([tuple(norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i} width"
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, (int, float)) and isinstance(w, (int, float)) and not isinstance(u, bool) \
                    and not isinstance(w, bool):
                assert math.isclose(float(u), float(w), rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {u} != {w}"
            else:
                assert u == w, f"row {i} col {j}: {u!r} != {w!r}"


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str):
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    assert_same_rows(df.collect(), rel.fetchall())


def plan_text(df) -> str:
    """The physical plan as text (the final plan when AQE has run); set
    ``spark.sql.maxMetadataStringLength`` high to see whole scan filters."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]
