import pytest

from biaslens.plans import models, splits
from biaslens.plans.job import SPLITS_SQL
from oracle import assert_same

CASES = [
    ("model_mean", models.model_mean, models.MODEL_MEAN_SQL),
    ("model_movie", models.model_movie, models.MODEL_MOVIE_SQL),
    ("model_movie_user", models.model_movie_user, models.MODEL_MOVIE_USER_SQL),
    ("model_regularized", models.model_regularized, models.MODEL_REGULARIZED_SQL),
    ("model_age", models.model_age, models.MODEL_AGE_SQL),
    ("model_genre", models.model_genre, models.MODEL_GENRE_SQL),
    ("model_genre_with_genre_effect", models.model_genre_with_genre_effect, models.MODEL_GENRE_WITH_GENRE_EFFECT_SQL),
    ("sweep_lambda", models.sweep_lambda, models.SWEEP_LAMBDA_SQL),
    ("sweep_intercept_age", models.sweep_intercept_age, models.SWEEP_INTERCEPT_AGE_SQL),
    ("sweep_intercept_genre", models.sweep_intercept_genre, models.SWEEP_INTERCEPT_GENRE_SQL),
    ("final_validation", models.final_validation, models.FINAL_VALIDATION_SQL),
    ("final_model_effects", models.final_model_effects, models.FINAL_MODEL_EFFECTS_SQL),
    ("predict_ratings", models.predict_ratings, models.PREDICT_RATINGS_SQL),
    ("model_residuals_by_stratum", models.model_residuals_by_stratum, models.MODEL_RESIDUALS_BY_STRATUM_SQL),
    ("user_genre_residuals", models.user_genre_residuals, models.USER_GENRE_RESIDUALS_SQL),
    ("movie_age_residuals", models.movie_age_residuals, models.MOVIE_AGE_RESIDUALS_SQL),
    ("sweep_penalty_pairs", models.sweep_penalty_pairs, models.SWEEP_PENALTY_PAIRS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, folder_name, name, query, sql):
    from folders import data_folder

    folder = data_folder(folder_name)
    assert_same(query(spark, folder), sql, folder)


def test_splits_match_sql(spark, sf_small):
    assert_same(
        splits.holdout_return_cold(spark, sf_small),
        SPLITS_SQL + 'SELECT userId, movieId, rating, "timestamp", title, genres, "set", returned FROM outer_split',
        sf_small,
    )
    assert_same(
        splits.holdout_drop_cold(spark, sf_small),
        SPLITS_SQL + 'SELECT userId, movieId, rating, "timestamp", title, genres, "set" FROM inner_split',
        sf_small,
    )


def test_equal_penalty_pairs_match_the_shared_penalty_sweep(spark, sf_small):
    pairs = models.sweep_penalty_pairs(spark, sf_small).where("lam_movie = lam_user").toPandas()
    shared = models.sweep_lambda(spark, sf_small).toPandas().set_index("lam")["rmse"]
    assert len(pairs) == len(models.PENALTY_STEPS)
    for lam, rmse in zip(pairs["lam_movie"], pairs["rmse"]):
        assert abs(shared[lam] - rmse) < 1e-9
