"""Features, merged films and the dense core against SQL, plain loops and their own laws."""

import math
from collections import Counter

import pytest
from folders import data_folder
from oracle import assert_same
from biaslens.plans import cleaning, refresh

FOLDERS = ["sf0.001", "odd"]


def _store(spark, folder):
    def store(df, part):
        path = f"{folder}/{part}"
        df.write.parquet(path)
        written = spark.read.schema(df.schema).parquet(path)
        return written, written.count()

    return store


@pytest.mark.parametrize("name", FOLDERS)
def test_split_movies_match_sql(spark, name):
    folder = data_folder(name)
    assert_same(cleaning.merge_split_movies(spark, folder), cleaning.MERGE_SPLIT_MOVIES_SQL, folder)


def test_films_are_linked_through_others(spark, tmp_path):
    chain = [(i, f"Part {j}  (1999)") for i in range(1, 30) for j in (i * 7 % 31, (i + 1) * 7 % 31)]
    others = [(50, "Alone (2001)"), (60, "THE Twin\t(2001)"), (61, " the twin (2001)\r\n"), (62, None), (63, "No Year"), (64, "no year"), (65, "(2001)"), (66, "(2001)")]
    titles = spark.createDataFrame((chain + others)[::-1] + others, "movieId long, title string")
    found = {r.movieId: r.film_id for r in cleaning.film_ids(titles, _store(spark, tmp_path)).collect()}
    assert found == dict.fromkeys(range(1, 30), 1) | {60: 60, 61: 60}
    assert cleaning.film_ids(titles.limit(0), _store(spark, tmp_path / "none")).count() == 0


def _core(pairs, min_user, min_movie):
    while True:
        users, movies = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        kept = {(u, m) for u, m in pairs if users[u] >= min_user and movies[m] >= min_movie}
        if kept == pairs:
            return kept
        pairs = kept


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("limits", [(20, 20), (3, 8)])
def test_dense_core_equals_a_plain_loop(spark, tmp_path, name, limits):
    folder = data_folder(name)
    latest = {(r.userId, r.movieId): tuple(r)[:4] for r in refresh.latest_ratings(spark, folder).collect()}
    got = cleaning.dense_core(spark, folder, *limits)
    assert sorted(tuple(r) for r in got.collect()) == sorted(latest[p] for p in _core(set(latest), *limits))
    assert cleaning.core_ratings(got, *limits, _store(spark, tmp_path)).count() == got.count()


def test_a_core_can_fall_apart_step_by_step(spark, tmp_path):
    # A path of users and movies: every removal leaves one more end with a single rating.
    path = [(i, i) for i in range(12)] + [(i, i + 1) for i in range(12)]
    square = [(u, m) for u in (90, 91) for m in (90, 91)]
    rows = spark.createDataFrame(path + square, "userId long, movieId long")
    assert sorted(tuple(r) for r in cleaning.core_ratings(rows, 2, 2, _store(spark, tmp_path)).select("userId", "movieId").collect()) == square
