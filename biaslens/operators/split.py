"""Exact, repeatable stratified holdout splits.

A holdout draws ``ceil(n * p)`` rows from each rating stratum.  Strata come from
the exact quartiles of the rating.  Inside a stratum, rows are ordered by the
MD5 of ``seed:userId:movieId:timestamp``, then by those columns and the rating,
and the first rows are drawn.  The draw depends only on the data and the seed, so it
does not change with partitioning and can be recomputed anywhere.

At scale a window over each stratum would put the whole table into at most four
tasks.  Instead the draw finds, per stratum, the row at the cut and labels every
row by comparing it with that row:

1. Count rows per (rating value, hash prefix) with partial aggregation; this
   small table gives the quartiles, the stratum sizes and a histogram of each
   stratum over ``16 ** prefix_hex`` hash buckets.  By default the number of
   buckets is about the square root of the row count, so the histogram and
   the rows of one bucket are both about ``sqrt(n)`` rows.
2. A running count over the histogram finds the bucket holding the cut.
3. Only rows in that bucket (about ``n / 16 ** prefix_hex`` per stratum) are
   grouped by their full ordering key and ranked to find the key at the cut.
   Repeated copies of a row share a key and collapse into one counted group.
4. When the cut falls inside a group of copies, the copies are told apart by the
   persistent row id: first by the partition part of the id, then by rank inside
   one input partition, so no task ever holds more than one input partition.

The first ``PREFIX_HEX`` hex digits of the hash decide for nearly every row.  A table that
keeps them as a column (``hash_prefix``) is hashed once; the full hash is then computed
only for rows that agree with the cut in these digits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biaslens.operators.joins import lookup

KEY_COLS = ("userId", "movieId", "timestamp")
# Rows with equal keys are further ordered by these columns, then by row id.
TIE_COLS = ("rating",)
QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
ROW_ID = "rid"
# Hex digits of the hash that a table may keep as an integer.
PREFIX_HEX = 7
# monotonically_increasing_id keeps the partition index above this bit.
PARTITION_SHIFT = 33
MAX_LONG = 2**63 - 1


def with_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Add a unique row id.  Write the result before relying on the id being stable."""
    return df.withColumn(name, F.monotonically_increasing_id())


def hash_key(seed: str, key_cols=KEY_COLS) -> Column:
    parts = [F.lit(seed)] + [F.col(c).cast("string") for c in key_cols]
    return F.md5(F.concat_ws(":", *parts))


def hash_prefix(seed: str, key_cols=KEY_COLS) -> Column:
    """The first ``PREFIX_HEX`` hex digits of a row's hash as an integer."""
    return F.conv(F.substring(hash_key(seed, key_cols), 1, PREFIX_HEX), 16, 10).cast("int")


def cut_points_from_counts(value_counts: DataFrame, value_col: str, count_col: str) -> list[float]:
    """Exact linearly interpolated quartile cut points, deduplicated, without the ends."""
    row = value_counts.agg(
        F.percentile(F.col(value_col), F.array(*[F.lit(q) for q in QUANTILES]), F.col(count_col)).alias("q")
    ).first()
    qs = row["q"] if row is not None else None
    if not qs:
        return []
    distinct = sorted(set(float(q) for q in qs if q is not None))
    return distinct[1:-1]


def stratum_of(value: Column, cuts: list[float]) -> Column:
    """Number of cut points strictly below ``value``."""
    expr = F.lit(0)
    for c in cuts:
        expr = expr + F.when(value > F.lit(c), 1).otherwise(0)
    return expr.cast("int")


@dataclass
class DrawPlan:
    """What a stratified draw decided: cut points, stratum sizes and per-stratum thresholds."""

    cuts: list[float]
    sizes: dict[int, int]
    quotas: dict[int, int]
    thresholds: dict[int, tuple | None]


def _key_le(cols: list[Column], vals: tuple) -> Column:
    """Lexicographic ``cols <= vals``, as one struct comparison so each column is computed once."""
    row = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])
    bound = F.struct(*[F.lit(v).alias(f"k{i}") for i, v in enumerate(vals)])
    return row <= bound


def _find_cut(counts: DataFrame, group: str, order: list[str], need: dict[int, int], count_col: str = "cnt") -> dict:
    """Per stratum, the row of ``counts`` (ordered by ``order``) whose running count reaches ``need``.

    Returns ``{stratum: (row, remaining)}`` where ``remaining`` is the rank within that row's group.
    """
    if not need:
        return {}
    need_expr = F.lit(None).cast("long")
    for s, k in need.items():
        need_expr = F.when(F.col(group) == s, F.lit(k)).otherwise(need_expr)
    w = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counts.where(F.col(group).isin(list(need)))
        .withColumn("_after", F.sum(count_col).over(w))
        .withColumn("_need", need_expr)
        .where((F.col("_after") - F.col(count_col) < F.col("_need")) & (F.col("_need") <= F.col("_after")))
    )
    out = {}
    for r in ranked.collect():
        before = r["_after"] - r[count_col]
        out[r[group]] = (r, r["_need"] - before)
    return out


def bucket_digits(rows: int) -> int:
    """Hex digits of the hash prefix that give about ``sqrt(rows)`` buckets (1 to 7)."""
    return max(1, min(PREFIX_HEX, round(math.log(max(rows, 1)) / (2 * math.log(16)))))


def plan_draw(df: DataFrame, p: float, seed: str, value_col: str = "rating", key_cols=KEY_COLS,
              row_id: str = ROW_ID, prefix_hex: int | None = None, counts_store=None, tie_cols=TIE_COLS,
              rows: int | None = None, prefix: Column | None = None) -> DrawPlan:
    """Decide a stratified draw of fraction ``p``; see the module docstring for the method.

    ``counts_store`` may write the (value, bucket) count table so it is computed once.
    ``rows`` (the row count of ``df``, counted when not given) sizes the hash buckets
    unless ``prefix_hex`` fixes them; the draw is the same for any bucket size.
    ``prefix`` is the column that keeps ``hash_prefix``, if the table has one.
    """
    if prefix_hex is None:
        prefix_hex = bucket_digits(df.count() if rows is None else rows)
    h = hash_key(seed, key_cols)
    order_cols = list(dict.fromkeys(list(key_cols) + list(tie_cols)))
    prefix = hash_prefix(seed, key_cols) if prefix is None else prefix
    bucket = F.shiftright(prefix, 4 * (PREFIX_HEX - prefix_hex)).cast("long")
    counts = df.groupBy(F.col(value_col).alias("v"), bucket.alias("b")).agg(F.count(F.lit(1)).alias("cnt"))
    if counts_store is not None:
        counts = counts_store(counts)
    per_value = counts.groupBy("v").agg(F.sum("cnt").alias("n"))
    cuts = cut_points_from_counts(per_value, "v", "n")
    stratum = stratum_of(F.col("v"), cuts)
    sizes = {r["s"]: r["n"] for r in per_value.groupBy(stratum.alias("s")).agg(F.sum("n").alias("n")).collect()}
    quotas = {s: min(n, int(math.ceil(n * p))) for s, n in sizes.items()}
    thresholds: dict[int, tuple | None] = {}
    partial = {}
    for s, n in sizes.items():
        k = quotas[s]
        if k <= 0:
            thresholds[s] = None
        elif k >= n:
            thresholds[s] = ("all",)
        else:
            partial[s] = k
    if partial:
        by_bucket = counts.groupBy(stratum.alias("s"), "b").agg(F.sum("cnt").alias("cnt"))
        level1 = _find_cut(by_bucket, "s", ["b"], partial)
        keyed = df.select(
            stratum_of(F.col(value_col), cuts).alias("s"),
            bucket.alias("b"),
            h.alias("h"),
            *[F.col(c) for c in order_cols],
            F.col(row_id).alias("rid"),
        )
        region = None
        for s, (row, _) in level1.items():
            c = (F.col("s") == s) & (F.col("b") == row["b"])
            region = c if region is None else region | c
        edge = keyed.where(region)
        by_key = edge.groupBy("s", "h", *order_cols).agg(F.count(F.lit(1)).alias("cnt"))
        level2 = _find_cut(by_key, "s", ["h", *order_cols], {s: rem for s, (_, rem) in level1.items()})
        for s, (row, rem) in level2.items():
            key = (row["h"],) + tuple(row[c] for c in order_cols)
            if row["cnt"] == rem:
                thresholds[s] = key + (MAX_LONG,)
                continue
            # The cut falls inside a group of copies: order the copies by row id.
            cond = (F.col("s") == s) & (F.col("h") == key[0])
            for c, v in zip(order_cols, key[1:]):
                cond = cond & (F.col(c) == v)
            copies = edge.where(cond).withColumn("part", F.shiftright(F.col("rid"), PARTITION_SHIFT))
            by_part = copies.groupBy("s", "part").agg(F.count(F.lit(1)).alias("cnt"))
            (prow, prem), = _find_cut(by_part, "s", ["part"], {s: rem}).values()
            in_part = copies.where(F.col("part") == prow["part"]).select("s", "rid", F.lit(1).alias("cnt"))
            (rrow, _), = _find_cut(in_part, "s", ["rid"], {s: prem}).values()
            thresholds[s] = key + (rrow["rid"],)
    return DrawPlan(cuts, sizes, quotas, thresholds)


def drawn_flag(plan: DrawPlan, seed: str, value_col: str = "rating", key_cols=KEY_COLS, row_id: str = ROW_ID,
               tie_cols=TIE_COLS, prefix: Column | None = None) -> Column:
    """Boolean column: is the row drawn under ``plan``; ``prefix`` as for ``plan_draw``."""
    stratum = stratum_of(F.col(value_col), plan.cuts)
    order_cols = list(dict.fromkeys(list(key_cols) + list(tie_cols)))
    cols = [hash_key(seed, key_cols)] + [F.col(c) for c in order_cols] + [F.col(row_id)]
    expr = F.lit(False)
    for s, t in plan.thresholds.items():
        if t is None:
            this = F.lit(False)
        elif t == ("all",):
            this = F.lit(True)
        else:
            this = _key_le(cols, t)
            if prefix is not None:
                cut = F.lit(int(t[0][:PREFIX_HEX], 16))
                this = F.when(prefix < cut, True).when(prefix > cut, False).otherwise(this)
        expr = F.when(stratum == s, this).otherwise(expr)
    return expr


def _cold_keys(d: DataFrame, store=None) -> tuple[DataFrame, DataFrame, int | None]:
    """Movies and users whose rows are all drawn, from one scan and one grouping-sets aggregate.

    They are few compared with those that keep a row, so looking them up rarely shuffles the rows.
    With ``store(df, name) -> (df, rows)`` the key table is written once, so
    both lookups read it instead of recomputing it, and its exact row count
    (an upper bound for either side) decides whether a lookup is broadcast.
    """
    keys = (
        d.groupingSets([["movieId"], ["userId"]], "movieId", "userId")
        .agg(F.grouping_id().alias("_g"), F.min("_drawn").alias("_cold"))
        .where(F.col("_cold"))
    )
    rows = None
    if store is not None:
        keys, rows = store(keys, "cold_keys")
    # grouping_id is 1 for the movieId set (userId aggregated away) and 2 for the userId set.
    movies = keys.where(F.col("_g") == 1).select("movieId", F.lit(True).alias("_m_cold"))
    users = keys.where(F.col("_g") == 2).select("userId", F.lit(True).alias("_u_cold"))
    return movies, users, rows


def _label(df: DataFrame, drawn: Column, kept_label: str, held_label: str, cold_label: str,
           with_returned: bool, store=None) -> DataFrame:
    d = df.withColumn("_drawn", drawn)
    movies, users, rows = _cold_keys(d, store)
    drawn_rows = lookup(lookup(d.where(F.col("_drawn")), movies, ["movieId"], "left", rows=rows),
                        users, ["userId"], "left", rows=rows)
    ok = F.col("_m_cold").isNull() & F.col("_u_cold").isNull() & F.col("movieId").isNotNull() & F.col("userId").isNotNull()
    held_cols = [F.when(ok, F.lit(held_label)).otherwise(F.lit(cold_label)).alias("set")]
    kept_cols = [F.lit(kept_label).alias("set")]
    if with_returned:
        held_cols.append((~ok).alias("returned"))
        kept_cols.append(F.lit(False).alias("returned"))
    held = drawn_rows.select(*df.columns, *held_cols)
    kept = d.where(~F.col("_drawn")).select(*df.columns, *kept_cols)
    return kept.unionByName(held)


def label_return_cold(df: DataFrame, drawn: Column, store=None) -> DataFrame:
    """Validation holdout that returns cold rows.

    Drawn rows go to ``validation`` only if their movie and their user each occur
    among undrawn rows; other drawn rows return to ``development`` (``returned``).
    ``store`` optionally writes the small table of cold movies and users.
    """
    return _label(df, drawn, "development", "validation", "development", with_returned=True, store=store)


def label_drop_cold(df: DataFrame, drawn: Column, store=None) -> DataFrame:
    """Test holdout that drops cold rows: drawn rows whose movie or user is not in train are ``dropped``."""
    return _label(df, drawn, "train", "test", "dropped", with_returned=False, store=store)
