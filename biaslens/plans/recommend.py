"""Recommendations from the final model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.operators.joins import lookup
from biaslens.operators.recommend import top_unrated
from biaslens.plans.job import RatingsJob

DEFAULT_K = 10


def _movie_scores(job: RatingsJob) -> DataFrame:
    """``movieId`` and ``s``, the sum of the final model's movie and age effects."""
    eff = {t.effect.name: t for t in job.final_model().tables}
    movie = eff["movie"].df.select("movieId", F.col("v0").alias("b_i"))
    ages = job.listings.df.select("movieId", "Age")
    movie = lookup(movie, ages, ["movieId"], "left", rows=job.listings.rows)
    age = eff["age"].df.select("Age", F.col("v0").alias("b_a"))
    movie = lookup(movie, age, ["Age"], "left", null_safe=True, rows=eff["age"].rows)
    return movie.select("movieId", (F.col("b_i") + F.col("b_a")).alias("s")).where(F.col("s").isNotNull())


def top_predicted_unrated(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """For each user with a fitted effect, the ``k`` unrated movies with the highest predicted rating.

    Predictions come from the final model (intercept plus movie, user and age
    effects).  Movies the user rated anywhere in the valid ratings are excluded;
    ties are broken by the smaller movieId.  The result is written.
    """
    job = RatingsJob.for_folder(spark, folder)
    model = job.final_model()
    eff = {t.effect.name: t for t in model.tables}
    movie_scores = _movie_scores(job)
    users = eff["user"].df.select("userId", F.col("v0").alias("b"))
    rated = job.rated.df.select("userId", "movieId")

    def store(df: DataFrame, name: str) -> DataFrame:
        return job.ws.table(f"recommend_{name}", (job.tag, k), lambda: df).df

    top = top_unrated(movie_scores, users, rated, k, model.mus[0], store, user_rows=eff["user"].rows)
    titles = job.listings.df.select("movieId", "title")
    out = lookup(top, titles, ["movieId"], "left", rows=job.listings.rows).select(
        "userId", "rank", "movieId", "title", "pred"
    )
    return job.ws.table("recommendations", (job.tag, k), lambda: out).df


# Stars from which a rating shows that the user likes the movie.
LIKED = 4.0


def _quality(scores: DataFrame, seen: DataFrame, later: DataFrame, k: int, store) -> DataFrame:
    """Ranking measures per user; see ``recommendation_quality``."""
    seen = seen.select("userId", "movieId").distinct()
    liked = later.where(F.col("rating") >= LIKED).select("userId", "movieId").distinct()
    relevant = liked.join(scores.select("movieId"), "movieId", "left_semi").join(seen, ["userId", "movieId"], "left_anti")
    relevant = store(relevant.select("userId", "movieId"), "relevant")
    users = relevant.select("userId").distinct()
    top = top_unrated(scores, users.withColumn("b", F.lit(0.0)), seen.join(users, "userId", "left_semi"), k, 0.0, store)
    found = relevant.join(top.select("userId", "movieId", "rank"), ["userId", "movieId"], "left")
    per = found.groupBy("userId").agg(
        F.count("*").alias("n_relevant"), F.count("rank").alias("hits"), F.coalesce(F.sum(1 / F.log2(F.col("rank") + 1)), F.lit(0.0)).alias("gain")
    )
    best = F.array(*[F.lit(sum(1 / math.log2(r + 1) for r in range(1, n + 1))) for n in range(1, k + 1)])
    return per.select(
        "userId", "n_relevant", "hits", (F.col("hits") / k).alias("precision"), (F.col("hits") / F.col("n_relevant")).alias("recall"),
        (F.col("gain") / F.get(best, F.least("n_relevant", F.lit(k)).cast("int") - 1)).alias("ndcg"),
    )


def recommendation_quality(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """How well the final model's ``k`` recommendations reach the movies that a user likes later.

    Candidates are the movies that the user has no development rating of.  A user has a row if
    validation ratings of 4 stars or more name a candidate.  ``ndcg`` weighs hits by their rank.
    """
    job = RatingsJob.for_folder(spark, folder)
    scores = _movie_scores(job).withColumn("s", F.round("s", 9))

    def store(df: DataFrame, name: str) -> DataFrame:
        return job.ws.table(f"quality_{name}", (job.tag, k), lambda: df).df

    return _quality(scores, job.development, job.validation, k, store)
