"""Queries whose result SQL cannot state exactly: checked by brute force or by their error bounds."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from folders import data_folder

from biaslens.operators.recommend import top_unrated
from biaslens.plans import explore, models, recommend, splits


def _store(spark):
    root = tempfile.mkdtemp(prefix="biaslens-store-")

    def store(df, name):
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    return store


def _brute_top(movies: pd.DataFrame, users: pd.DataFrame, rated: pd.DataFrame, k: int, mu: float) -> set:
    seen = set(map(tuple, rated[["userId", "movieId"]].drop_duplicates().to_numpy().tolist()))
    out = set()
    for u, b in users[["userId", "b"]].itertuples(index=False):
        cand = [(m, s) for m, s in movies[["movieId", "s"]].itertuples(index=False) if (u, m) not in seen]
        cand.sort(key=lambda x: (-x[1], x[0]))
        for r, (m, s) in enumerate(cand[:k], start=1):
            out.add((int(u), r, int(m), round(mu + b + s, 9)))
    return out


def test_top_unrated_equals_brute_force_on_small_input(spark):
    rng = np.random.default_rng(7)
    movies = pd.DataFrame({"movieId": np.arange(1, 41), "s": rng.choice([-0.5, 0.0, 0.25, 0.3], 40)})
    users = pd.DataFrame({"userId": np.arange(1, 16), "b": rng.normal(0, 0.3, 15)})
    pairs = [(u, m) for u in range(1, 16) for m in range(1, 41) if rng.random() < (0.9 if u == 1 else 0.3)]
    # User 2 rated every movie; user 3 rated none; repeated pairs count once.
    pairs += [(2, m) for m in range(1, 41)] + [(4, 5), (4, 5)]
    pairs = [p for p in pairs if p[0] != 3]
    rated = pd.DataFrame(pairs, columns=["userId", "movieId"])
    got = top_unrated(
        spark.createDataFrame(movies), spark.createDataFrame(users), spark.createDataFrame(rated),
        5, 3.5, _store(spark),
    ).toPandas()
    got_set = {(int(u), int(r), int(m), round(p, 9)) for u, r, m, p in got.itertuples(index=False)}
    assert got_set == _brute_top(movies, users, rated, 5, 3.5)
    assert not (got["userId"] == 2).any()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_top_predicted_unrated_equals_brute_force(spark, folder_name):
    folder = data_folder(folder_name)
    k = recommend.DEFAULT_K
    eff = models.final_model_effects(spark, folder).toPandas()
    listings = explore_listings(spark, folder)
    movie = eff[eff.effect == "movie"][["id", "value"]].rename(columns={"id": "movieId", "value": "b_i"})
    age = eff[eff.effect == "age"][["id", "value"]].rename(columns={"id": "Age", "value": "b_a"})
    movie = movie.merge(listings[["movieId", "Age"]], on="movieId", how="left")
    movie = movie.merge(age, on="Age", how="left")
    movie["s"] = movie["b_i"] + movie["b_a"]
    movie = movie[movie["s"].notna()]
    users = eff[eff.effect == "user"][["id", "value"]].rename(columns={"id": "userId", "value": "b"})
    rated = splits.rated_movies(spark, folder).select("userId", "movieId").toPandas()
    want = _brute_top(movie, users, rated, k, models.FINAL_MU)
    got = recommend.top_predicted_unrated(spark, folder).toPandas()
    got_set = {(int(u), int(r), int(m), round(p, 9)) for u, r, m, p in got[["userId", "rank", "movieId", "pred"]].itertuples(index=False)}
    assert got_set == want


def explore_listings(spark, folder):
    from biaslens.plans.job import RatingsJob

    ages = RatingsJob.for_folder(spark, folder).listings.df.select("movieId", "Age").toPandas()
    # Age is null for titles without a year; keep it as a nullable value so null ages join like the job's.
    ages["Age"] = ages["Age"].astype("Float64")
    return ages


def _development(spark, folder) -> pd.DataFrame:
    split = splits.holdout_return_cold(spark, folder)
    return split.where("set = 'development'").select("userId", "movieId", "rating").toPandas()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_approx_quartiles_within_rank_tolerance(spark, folder_name):
    folder = data_folder(folder_name)
    r = np.sort(_development(spark, folder)["rating"].to_numpy())
    n = len(r)
    got = {row["p"]: row["value"] for row in explore.approx_rating_quartiles(spark, folder).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75]
    for p, v in got.items():
        assert v in set(r)
        assert (r <= v).sum() >= (p - 0.01) * n
        assert (r >= v).sum() >= (1 - p - 0.01) * n


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, folder_name):
    folder = data_folder(folder_name)
    dev = _development(spark, folder)
    row = explore.approx_distinct_counts(spark, folder).first()
    assert abs(row["n_users"] - dev["userId"].nunique()) <= 0.05 * dev["userId"].nunique()
    assert abs(row["n_movies"] - dev["movieId"].nunique()) <= 0.05 * dev["movieId"].nunique()


def test_leaderboard_can_be_written(spark, sf_small, tmp_path):
    models.leaderboard(spark, sf_small).write.parquet(f"{tmp_path}/board")
    board = pq.read_table(f"{tmp_path}/board").to_pydict()
    assert list(board) == ["position", "method", "rmse", "RMSE"]
    assert board["position"] == list(range(1, 9)) and all(len(text) == 7 for text in board["RMSE"])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
