"""Additive models on nine ratings whose effects and scores were worked out by hand as fractions."""

from fractions import Fraction as Q

import pytest

from biaslens.operators import effects as fx

MOVIES = {1: ("Comedy|Drama", 25), 2: ("Drama", 25), 3: ("Comedy|Drama", 20)}
TRAIN = [(1, 1, 5.0), (1, 2, 4.0), (2, 1, 4.0), (2, 3, 2.0), (3, 1, 3.5), (3, 2, 2.5)]
TEST = [(1, 3, 3.0), (2, 2, 3.5), (3, 3, 1.5)]

MOVIE_0, USER_0 = {1: Q(2, 3), 2: Q(-1, 4), 3: Q(-3, 2)}, {1: Q(19, 24), 2: Q(-1, 12), 3: Q(-17, 24)}
MOVIE_1, USER_1 = {1: Q(1, 2), 2: Q(-1, 6), 3: Q(-3, 4)}, {1: Q(5, 9), 2: Q(-1, 4), 3: Q(-4, 9)}
AGE = {25: Q(13, 216), 20: Q(-1, 4)}
GENRE = {"Comedy|Drama": Q(1, 24), "Drama": Q(-43, 324)}

CASES = [
    ([], 0, [], 1.190238071),
    ([fx.MOVIE], 0, [MOVIE_0], 0.661437828),
    ([fx.MOVIE, fx.USER], 0, [MOVIE_0, USER_0], 0.256850583),
    ([fx.MOVIE, fx.USER], 1, [MOVIE_1, USER_1], 0.552538102),
    ([fx.MOVIE, fx.USER, fx.AGE_MEAN], 1, [MOVIE_1, USER_1, {25: Q(13, 1080), 20: Q(-1, 4)}], 0.398101131),
    ([fx.MOVIE, fx.USER, fx.AGE, fx.GENRE_UNUSED], 1, [MOVIE_1, USER_1, AGE, GENRE], 0.382451497),
    ([fx.MOVIE, fx.USER, fx.AGE, fx.GENRE], 1, [MOVIE_1, USER_1, AGE, GENRE], 0.449236674),
]


def _table(spark, rows):
    return spark.createDataFrame([(u, m, r, *MOVIES[m]) for u, m, r in rows], "userId long, movieId long, rating double, genres string, Age int")


@pytest.mark.parametrize("effects,lam,values,rmse", CASES, ids=["mean", "movie", "movie-user", "shrunk", "age", "genre", "genre-added"])
def test_effects_and_scores(spark, effects, lam, values, rmse):
    model = fx.fit(_table(spark, TRAIN), effects, [3.5], [lam])
    for table, want in zip(model.tables, values, strict=True):
        got = {r[0]: r.v0 for r in table.df.select(table.effect.key, "v0").collect()}
        assert got == pytest.approx({k: float(v) for k, v in want.items()}, abs=1e-12)
    assert fx.score(model, _table(spark, TEST)).first().rmse0 == pytest.approx(rmse, abs=1e-9)


def test_a_sweep_writes_no_column_per_grid_point(spark):
    steps = [float(i) for i in range(4)]
    pairs = [(a, b) for a in steps for b in steps]
    written = {}

    def store(df, name):
        written[name] = len(df.columns)
        return df, df.count()

    model = fx.fit(_table(spark, TRAIN), [fx.MOVIE, fx.USER], [3.5] * len(pairs), pairs, store)
    # The key, the count, and one sum; for users one sum per movie penalty.
    assert written["effect_movie"] == 3 and written["effect_user"] == 2 + len(steps)
    for g in (0, 6, 15):
        alone = fx.fit(_table(spark, TRAIN), [fx.MOVIE, fx.USER], [3.5], [pairs[g]])
        for many, one in zip(model.tables, alone.tables, strict=True):
            found = {r[0]: r[f"v{g}"] for r in many.df.collect()}
            assert found == pytest.approx({r[0]: r["v0"] for r in one.df.collect()})
