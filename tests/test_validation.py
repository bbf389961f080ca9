"""Validation reports against separate fits in pandas, and refresh jobs against plain loops."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from folders import data_folder
from oracle import assert_same
from pyspark.sql import functions as F

from biaslens.operators import effects as fx
from biaslens.operators.growing import growing_scores
from biaslens.operators.joins import broadcast_budget
from biaslens.plans import recommend, refresh, splits
from biaslens.plans.job import FINAL_MU, RatingsJob


def _rows(spark, folder, label="development"):
    job = RatingsJob.for_folder(spark, folder)
    rows = (job.development if label == "development" else job.validation).select("userId", "movieId", "rating", "timestamp", "Age").toPandas()
    rows["Age"] = rows.Age.astype("float64").fillna(-1)
    return rows


def _errors(train, test, keys, lam):
    """Squared errors of the additive model fitted on ``train``, over test rows with a known movie and user."""
    mu = train.rating.mean()
    left, pred = train.rating - mu, pd.Series(mu, test.index)
    for key in keys:
        groups = left.groupby(train[key])
        effect = groups.sum() / (groups.count() + lam)
        left = left - train[key].map(effect)
        known = test[key].map(effect)
        pred = pred + (known.fillna(0) if key == "Age" else known)
    scored = pred.notna()
    return ((test.rating - pred) ** 2)[scored], ((test.rating - mu) ** 2)[scored]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_latest_ratings_match_sql(spark, name):
    folder = data_folder(name)
    assert_same(refresh.latest_ratings(spark, folder), refresh.LATEST_RATINGS_SQL, folder)


def test_latest_ratings_ignore_order_and_repeats(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 5.0, 20), (1, 2, 1.0, 5)]
    schema = "userId long, movieId long, rating double, timestamp long"
    want = {(1, 1, 5.0, 20, 3, 4.0), (1, 2, 1.0, 5, 1, None)}
    for order in (rows, rows[::-1], rows + rows[:2]):
        assert {tuple(r) for r in refresh.current_ratings(spark.createDataFrame(order, schema)).collect()} == want


def test_growing_fits_do_not_shuffle_rows_for_small_tables(spark):
    rows = spark.range(1000).selectExpr("id div 10 userId", "id % 10 movieId", "id % 5 + 1.0D rating", "cast(id % 4 as int) slice")
    plans, limit = [], "spark.sql.autoBroadcastJoinThreshold"

    def store(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df, df.count()

    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        scores = growing_scores(rows, rows, 4, [fx.USER, fx.MOVIE], 1.0, store)
        plans.append(scores._jdf.queryExecution().executedPlan().toString())
        assert [r.n_train for r in scores.orderBy("step").collect()] == [250, 500, 750, 1000]
    finally:
        spark.conf.set(limit, before)
    assert len(plans) == 3 and not any("SortMergeJoin" in plan for plan in plans)


def test_latest_ratings_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(refresh, "TASK_RATINGS", 50)
    rows = spark.range(2000).selectExpr("id div 10 userId", "id % 10 movieId", "3.0D rating", "id timestamp")
    per_task = refresh.current_ratings(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 30 and sum(r["count"] for r in per_task) == 2000


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recommendation_quality_equals_a_plain_ranking(spark, name):
    folder = data_folder(name)
    scores = {r.movieId: round(r.s, 9) for r in recommend._movie_scores(RatingsJob.for_folder(spark, folder)).collect()}
    order = sorted(scores, key=lambda m: (-scores[m], m))
    seen, liked = defaultdict(set), defaultdict(set)
    for r in splits.holdout_return_cold(spark, folder).select("userId", "movieId", "rating", "set").collect():
        if r.set == "development":
            seen[r.userId].add(r.movieId)
        elif r.rating >= 4:
            liked[r.userId].add(r.movieId)
    want = {}
    for user in liked:
        relevant = (liked[user] & scores.keys()) - seen[user]
        if relevant:
            top = [m for m in order if m not in seen[user]][:10]
            ranks = [i for i, m in enumerate(top, start=1) if m in relevant]
            best = sum(1 / math.log2(i + 1) for i in range(1, min(10, len(relevant)) + 1))
            want[user] = (len(relevant), len(ranks), len(ranks) / 10, len(ranks) / len(relevant), sum(1 / math.log2(i + 1) for i in ranks) / best)
    got = {r.userId: tuple(r)[1:] for r in recommend.recommendation_quality(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(np.allclose(got[u], want[u]) for u in want)


def _joined_columns(df):
    """The columns that rows bring into each join."""
    found, plans = [], [df._jdf.queryExecution().optimizedPlan()]
    while plans:
        plan = plans.pop()
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Join":
            found.append({children[0].output().apply(i).name() for i in range(children[0].output().size())})
        plans += children
    return found


def _fit_grid(spark, n_points, movie_rows):
    """The tables that a fit stores, by name, when it is told that there are many users and ``movie_rows`` movies."""
    rows = spark.createDataFrame([(u, m, 1.0 + (u * m) % 5, 10 + m) for u in range(6) for m in range(5)], "userId long, movieId long, rating double, Age int")
    tables = {}

    def store(df, name):
        tables[name] = df
        return df, {"effect_movie": movie_rows, "effect_age": 5}.get(name, 10**9)

    fx.fit(rows, [fx.MOVIE, fx.USER, fx.AGE], [i / 10 for i in range(n_points)], [1.0] * n_points, store)
    return tables


def test_rows_are_shuffled_without_values_of_grid_points(spark):
    cells = _fit_grid(spark, 30, 5)["cells_after_user"]
    assert min(map(len, _joined_columns(cells))) <= 6


def test_movie_effects_somewhat_above_the_broadcast_limit_shuffle_no_rows(spark):
    budget = broadcast_budget(spark.range(1))
    assert budget > 0 and "cells_after_movie" not in _fit_grid(spark, 1, budget // 16)
