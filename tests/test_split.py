"""The stratified draw against a brute-force ranking, for several hash bucket sizes."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from biaslens.operators import split as sp


def _brute_drawn(pdf: pd.DataFrame, p: float, seed: str) -> set:
    qs = np.percentile(pdf["rating"], [0, 25, 50, 75, 100])
    cuts = sorted(set(float(q) for q in qs))[1:-1]
    d = pdf.copy()
    d["s"] = [sum(r > c for c in cuts) for r in d["rating"]]
    d["h"] = [hashlib.md5(f"{seed}:{u}:{m}:{t}".encode()).hexdigest()
              for u, m, t in zip(d["userId"], d["movieId"], d["timestamp"])]
    out = set()
    for _, g in d.groupby("s"):
        k = min(len(g), math.ceil(len(g) * p))
        g = g.sort_values(["h", "userId", "movieId", "timestamp", "rating", "rid"])
        out.update(g["rid"].head(k).tolist())
    return out


def _table() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    n = 2000
    base = pd.DataFrame({
        "userId": rng.integers(1, 60, n),
        "movieId": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8], n),
        "rating": rng.choice([0.5, 1.0, 3.0, 3.5, 4.0, 4.0, 5.0], n),
        "timestamp": rng.integers(1_000_000, 1_000_050, n),
    })
    # Exact copies: one row repeated 300 times, so a cut can fall inside the copies.
    copies = pd.DataFrame({"userId": [7] * 300, "movieId": [1] * 300, "rating": [4.0] * 300,
                           "timestamp": [1_000_001] * 300})
    out = pd.concat([base, copies], ignore_index=True)
    # Row ids as monotonically_increasing_id makes them: partition index in the high bits.
    part = np.arange(len(out)) % 5
    out["rid"] = (part.astype(np.int64) << sp.PARTITION_SHIFT) + np.arange(len(out))
    return out


@pytest.mark.parametrize("p", [0.1, 0.2, 0.5])
def test_draw_equals_brute_force_for_any_bucket_size(spark, p):
    pdf = _table()
    df = spark.createDataFrame(pdf)
    want = _brute_drawn(pdf, p, "s1")
    for digits in (1, 2, 4):
        plan = sp.plan_draw(df, p, "s1", prefix_hex=digits)
        got = {r["rid"] for r in df.where(sp.drawn_flag(plan, "s1")).select("rid").collect()}
        assert got == want, digits


def test_bucket_digits_grow_with_the_square_root_of_rows():
    assert sp.bucket_digits(0) == 1
    assert sp.bucket_digits(1_600_000) == 3
    assert sp.bucket_digits(10**12) == 5
    assert sp.bucket_digits(10**20) == 7


def test_only_movies_and_users_without_undrawn_rows_are_looked_up(spark):
    rows = [(1, 1, False), (1, 2, True), (2, 1, True), (3, 1, False), (3, 1, True)]
    df = spark.createDataFrame(rows, "userId long, movieId long, d boolean")
    written = []

    def store(keys, name):
        written.extend((r["movieId"], r["userId"]) for r in keys.collect())
        return keys, len(written)

    got = {(r["userId"], r["movieId"], r["d"]): r["set"] for r in sp.label_drop_cold(df, df["d"], store).collect()}
    assert sorted(written, key=str) == [(2, None), (None, 2)]
    assert got == {(1, 1, False): "train", (1, 2, True): "dropped", (2, 1, True): "dropped", (3, 1, False): "train", (3, 1, True): "test"}
