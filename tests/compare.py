"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quotes", "pageviews", "stock_points", "article_points", "quiet_points", "quote_feed", "view_feed")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> list[str]:
    """Differences between two results, as readable messages (empty when equal)."""
    problems = []
    cols = list(spark_df.columns)
    if list(duck_df.columns) != cols:
        return [f"columns differ: spark {cols} duckdb {list(duck_df.columns)}"]
    a = sorted(rows_of(spark_df, cols), key=_sort_key)
    b = sorted(rows_of(duck_df, cols), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
        sa, sb = set(map(_sort_key, a)), set(map(_sort_key, b))
        problems.append(f"only spark: {[r for r in a if _sort_key(r) not in sb][:3]}")
        problems.append(f"only duckdb: {[r for r in b if _sort_key(r) not in sa][:3]}")
        return problems
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs: spark {str(ra)[:300]} duckdb {str(rb)[:300]}")
            if len(problems) > 5:
                break
    return problems
