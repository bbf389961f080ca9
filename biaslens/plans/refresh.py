"""Keeping the published tables current between two fits: present ratings, new keys, delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biaslens.functions.columns import movie_age, release_year
from biaslens.operators import catalog as cat
from biaslens.operators import effects as fx
from biaslens.operators.joins import lookup
from biaslens.operators.recommend import global_rank
from biaslens.plans import drops
from biaslens.plans.job import FINAL_LAMBDA, FINAL_MU, RatingsJob
from biaslens.plans.models import effects_table, final_model_effects
from biaslens.sources import tables
from biaslens.workspace import Workspace, input_version


# Ratings that one task compares, on average.
TASK_RATINGS = 1_000_000


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie, and the one before it.

    The latest is that with the greatest time, the higher rating on ties; exact repeats count
    once.  The rows are shuffled once, by user and movie, so a movie that many rate is spread.
    The number of tasks grows with the ratings, so that the memory of one does not.
    """
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // TASK_RATINGS))
    distinct = ratings.select("userId", "movieId", "rating", "timestamp").repartition(tasks, "userId", "movieId").distinct()
    newest = Window.partitionBy("userId", "movieId").orderBy(F.desc("timestamp"), F.desc("rating"))
    ranked = distinct.withColumn("place", F.row_number().over(newest))
    first, second = F.col("place") == 1, F.col("place") == 2
    return ranked.groupBy("userId", "movieId").agg(
        F.max(F.when(first, F.col("rating"))).alias("rating"), F.max(F.when(first, F.col("timestamp"))).alias("timestamp"),
        F.count("*").alias("n_ratings"), F.max(F.when(second, F.col("rating"))).alias("previous_rating"),
    )


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current rating of each movie among the valid ratings; written."""
    version = f"{folder.rstrip('/')}:{input_version(spark, folder, 'movie_ratings')}"
    ratings = cat.valid_ratings(tables.ratings(spark, folder))
    return Workspace.of(spark).table("current_ratings", (version,), lambda: current_ratings(ratings)).df


def fold_in(ratings: DataFrame, effects: DataFrame, mu: float, lam: float) -> DataFrame:
    """Effects for the movies and then the users of ``ratings`` that have none in ``effects``.

    ``effects`` has ``effect`` ('movie' or 'user'), ``id`` and ``value``; those values do not
    change.  A new effect is the shrunk mean of what ``mu`` and, for users, the movie effects
    leave over.
    """
    known = {name: effects.where(F.col("effect") == name).select("id", "value") for name in ("movie", "user")}
    shrunk = (F.sum("left") / (F.count("*") + F.lit(float(lam)))).alias("value")

    def new(rows: DataFrame, key: str, name: str) -> DataFrame:
        sums = rows.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("n"), shrunk)
        return sums.join(known[name], "id", "left_anti").select(F.lit(name).alias("effect"), "id", "n", "value")

    rows = ratings.select("userId", "movieId", (F.col("rating") - F.lit(float(mu))).alias("left"))
    movies = new(rows, "movieId", "movie")
    movie_effects = known["movie"].union(movies.select("id", "value")).toDF("movieId", "effect")
    rows = rows.join(movie_effects, "movieId").select("userId", (F.col("left") - F.col("effect")).alias("left"))
    return movies.union(new(rows, "userId", "user"))


def fold_in_dropped_ratings(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Effects for movies and users first seen in the drops, while the final model's stay as they are.

    The published and the new effects are written as one table (``extended_effects``).
    """
    ws, version = Workspace.of(spark), drops._tag(folder)
    published = final_model_effects(spark, folder, mu, lam)
    dropped = drops.append_rating_drops(spark, folder).where("line_id is not null")
    new = ws.table("folded_in_effects", (version, mu, lam), lambda: fold_in(dropped, published, mu, lam)).df
    ws.table("extended_effects", (version, mu, lam), lambda: published.unionByName(new, allowMissingColumns=True))
    return new


# One in so many of the new ratings, the newest ones, decides between the models.
HELD_BACK = 5


def _known_part_score(model: fx.Model, rows: DataFrame) -> DataFrame:
    """Score all ``rows``, an effect that the model lacks counting as 0: ``n_held``, ``n_cold`` and ``rmse``."""
    rows = rows.select("userId", "movieId", "Age", (F.col("rating") - F.lit(model.mus[0])).alias("left"), F.lit(False).alias("cold"))
    for t in model.tables:
        if t.effect.added:
            known = lookup(rows, t.df.select(t.effect.key, "v0"), [t.effect.key], null_safe=t.effect.null_safe, rows=t.rows)
            cold = F.col("cold") if t.effect.null_safe else F.col("cold") | F.col("v0").isNull()
            rows = known.select("userId", "movieId", "Age", (F.col("left") - F.coalesce("v0", F.lit(0.0))).alias("left"), cold.alias("cold"))
    return rows.agg(F.count("*").alias("n_held"), F.count_if("cold").alias("n_cold"), F.sqrt(F.avg(F.col("left") ** 2)).alias("rmse"))


def replace_model_check(spark: SparkSession, folder: str, mu: float = FINAL_MU, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Whether a model refitted with the dropped ratings beats the published one on the newest of them.

    The newest fifth of the new ratings is held back from both models.  The refitted model is
    chosen only if its error is lower; the effects of the chosen one are written (``chosen_effects``).
    """
    job = RatingsJob.for_folder(spark, folder)
    key = (drops._tag(folder), mu, lam)
    store = job.store("replacement", key)
    year = release_year("title")
    listings, n_movies = store(drops.upsert_movie_catalog(spark, folder).select("movieId", "genres", movie_age(year).alias("Age")), "listings")
    new = drops.append_rating_drops(spark, folder).where("line_id is not null").drop("line_id")
    order = [F.asc(c) for c in ("timestamp", "userId", "movieId", "rating")]
    placed = global_rank(lookup(new, listings, ["movieId"], rows=n_movies), order, lambda df, part: store(df, part)[0], "new_ratings", "place")
    placed, n = store(placed, "placed")
    trained = n - -(-n // HELD_BACK)
    held = placed.where(F.col("place") > trained)
    published = job.final_model(mu, lam)
    columns = ["userId", "movieId", "Age", "genres", "rating"]
    rows = job.development.select(*columns).union(placed.where(F.col("place") <= trained).select(*columns))
    refitted = fx.fit(rows, [t.effect for t in published.tables], [mu], [lam], store)
    old, better = (_known_part_score(model, held).first() for model in (published, refitted))
    replace = old.rmse is not None and better.rmse < old.rmse
    job.ws.table("chosen_effects", key, lambda: effects_table(refitted if replace else published))
    n_old = job.development.count()
    return spark.createDataFrame(
        [("published", n_old, *old, not replace), ("refitted", n_old + trained, *better, replace)],
        "model string, n_train long, n_held long, n_cold long, rmse double, chosen boolean",
    )


def drop_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per dropped file the numbers of valid, invalid and repeated lines."""
    kinds = (
        ("ratings", drops.parse_rating_lines(spark, folder), tables.rating_lines(spark, folder)),
        ("movies", drops.parse_movie_lines(spark, folder), tables.movie_lines(spark, folder)),
    )
    audits = []
    for kind, parsed, raw in kinds:
        lines = raw.select("line_id", "source", "line").join(parsed.select("line_id", "valid"), "line_id")
        # Equal lines are counted before they meet in one row per file.
        texts = lines.groupBy("source", "line").agg(F.count("*").alias("n"), F.count_if("valid").alias("valid"))
        audits.append(texts.groupBy("source").agg(
            F.sum("n").alias("n_lines"), F.sum("valid").alias("n_valid"), (F.sum("n") - F.sum("valid")).alias("n_invalid"),
            (F.sum("n") - F.count("*")).alias("n_repeats"),
        ).select(F.lit(kind).alias("kind"), "source", "n_lines", "n_valid", "n_invalid", "n_repeats"))
    return audits[0].union(audits[1])


# The same in SQL.
LATEST_RATINGS_SQL = """
WITH once AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM movie_ratings
              WHERE rating BETWEEN 0.5 AND 5 AND floor(rating * 2) = rating * 2 AND "timestamp" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER w AS place, lead(rating) OVER w AS previous_rating,
                  count(*) OVER (PARTITION BY userId, movieId) AS n_ratings
           FROM once WINDOW w AS (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC))
SELECT userId, movieId, rating, "timestamp", n_ratings, previous_rating FROM ranked WHERE place = 1
"""
