"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

import math
import os
import re

import duckdb
import pandas as pd

TABLES = ["movie_ratings", "movie_catalog", "rating_lines", "movie_lines"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if hasattr(v, "isoformat"):
        return str(v)[:10] if len(str(v)) >= 10 else str(v)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _dedup_names(got: list[str], want: list[str]) -> list[str]:
    """Undo DuckDB's renaming of names that differ from an earlier one only in case (``RMSE`` -> ``RMSE_1``)."""
    out = []
    for g, w in zip(got, want):
        out.append(g if w != g and re.fullmatch(re.escape(g) + r"_[0-9]+", w) else w)
    return out + want[len(got):]


def assert_same(spark_df, sql: str, folder: str, digits: int = 6):
    got = spark_df.toPandas()
    want = duck(sql, folder)
    want.columns = _dedup_names(list(got.columns), list(want.columns))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, diffs[:5]
