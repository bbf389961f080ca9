"""Joins with a size-checked broadcast.

A lookup table is broadcast only when its row count is known (it was written
by the workspace, so the count is exact) and its estimated size fits the
session's broadcast threshold.  Otherwise the join is left to Spark's
shuffle join, where adaptive execution can still switch to a broadcast at
run time and split skewed partitions (one movie holds a tenth of all ratings).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fallback broadcast budget when the session sets none.
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
# Tables that every rating looks up are broadcast up to so many times the budget of others.
BROADCAST_TIMES = 8


def _type_bytes(dt: T.DataType) -> int:
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType)):
        return 8
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, T.BooleanType):
        return 1
    if isinstance(dt, T.ArrayType):
        return 16 + 8 * 64
    return 48


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """A rough in-memory size of ``rows`` rows of ``df``'s schema."""
    width = 16 + sum(_type_bytes(f.dataType) for f in df.schema.fields)
    return rows * width


def broadcast_budget(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if raw is None:
        return DEFAULT_BROADCAST_BYTES
    raw = str(raw).strip().lower()
    mult = 1
    for suffix, m in (("kb", 1024), ("mb", 1024**2), ("gb", 1024**3), ("k", 1024), ("m", 1024**2), ("g", 1024**3), ("b", 1)):
        if raw.endswith(suffix):
            raw, mult = raw[: -len(suffix)], m
            break
    try:
        return int(float(raw) * mult)
    except ValueError:
        return DEFAULT_BROADCAST_BYTES


def fits_broadcast(table: DataFrame, rows: int | None, times: int = 1) -> bool:
    """True when ``table`` has a known row count whose estimated size fits ``times`` the budget."""
    if rows is None:
        return False
    budget = times * broadcast_budget(table)
    return budget > 0 and estimated_bytes(table, rows) <= budget


def maybe_broadcast(table: DataFrame, rows: int | None) -> DataFrame:
    return F.broadcast(table) if fits_broadcast(table, rows) else table


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    null_safe: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a many-to-one lookup ``table`` on same-named ``keys``.

    With ``null_safe`` a null key matches a null key.  The table's key columns
    are dropped from the result, so the output has ``df``'s columns plus the
    table's value columns.
    """
    if not null_safe:
        return df.join(maybe_broadcast(table, rows), keys, how)
    renamed = table
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__lk_{k}")
    cond: Column | None = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = c if cond is None else cond & c
    out = df.join(maybe_broadcast(renamed, rows), cond, how)
    return out.drop(*[f"__lk_{k}" for k in keys])


def lookup_all(df: DataFrame, tables: list[tuple[DataFrame, str, bool, int | None]]) -> DataFrame:
    """Left join lookup tables, each given with its key, whether that may be null, and its row count.

    Tables to broadcast come last, so that rows are not shuffled with what those add.  They may be
    ``BROADCAST_TIMES`` as large as usual, as each one saves a shuffle of all rows.
    """
    sized = [(fits_broadcast(table, rows, BROADCAST_TIMES), table, key, null_safe) for table, key, null_safe, rows in tables]
    for fits, table, key, null_safe in sorted(sized, key=lambda t: t[0]):
        df = lookup(df, F.broadcast(table) if fits else table, [key], "left", null_safe=null_safe)
    return df


def semi_join(df: DataFrame, keys_df: DataFrame, key: str, anti: bool = False) -> DataFrame:
    """Keep (or with ``anti`` drop) rows of ``df`` whose ``key`` occurs in ``keys_df``.

    The key list is deduplicated first (partial aggregation before the
    shuffle); adaptive execution broadcasts it when it turns out small.
    """
    distinct = keys_df.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(distinct, key, "left_anti" if anti else "left_semi")
