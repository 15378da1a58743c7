"""Helpers that run a SQL statement in DuckDB over the same Parquet tables and
compare its rows with a Spark result, order-insensitively, with a float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["connections", "eval_connections", "schema_lines", "run_log_lines", "run_metrics", "predictions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _raw(x):
    if x is None or (not isinstance(x, (list, tuple, dict)) and pd.isna(x)):
        return None
    return x.item() if hasattr(x, "item") and not isinstance(x, pd.Timestamp) else x


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        raw = tuple(_raw(x) for x in rec)
        key = tuple((True, "", 0) if v is None else (False, str(type(v)), v) for v in (_norm(x) for x in raw))
        out.append((key, raw))
    return [r for _, r in sorted(out, key=lambda kv: kv[0])]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return pd.Timestamp(a).value == pd.Timestamp(b).value
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g, w = _rows(got), _rows(want)
    for a, b in zip(g, w):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
