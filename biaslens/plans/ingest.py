"""Data-quality and feature reports on the ratings table and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.functions.columns import epoch_to_utc_date, movie_age, release_year, split_genres
from biaslens.operators import catalog as cat
from biaslens.plans.job import RATED_COLUMNS, RATED_SQL, RatingsJob
from biaslens.sources import tables


def validate_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that fail validation, with the first failing reason; written as a quarantine table."""
    job = RatingsJob.for_folder(spark, folder)
    bad = cat.invalid_ratings(job.ratings_in)
    return job.ws.table("quarantined_ratings", (job.tag,), lambda: bad).df


def canonical_movie_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One listing per movie with release year, age and the number of catalogue rows."""
    return RatingsJob.for_folder(spark, folder).listings.df


def movie_release_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Release year and age of every catalogue row, repeats kept."""
    return cat.release_ages(tables.catalog(spark, folder))


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Movies listed more than once, with how their listings differ."""
    return cat.duplicate_listings(tables.catalog(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings of movies that no catalogue row lists, per movie."""
    valid = cat.valid_ratings(tables.ratings(spark, folder))
    return cat.orphan_ratings(valid, tables.catalog(spark, folder))


def add_features(rated: DataFrame, as_of_year: int = 2020) -> DataFrame:
    """Release year, age, UTC rating date and rating year for each rated row."""
    year = release_year("title")
    date = epoch_to_utc_date("timestamp")
    return rated.select(
        "userId",
        "movieId",
        "rating",
        date.alias("rating_date"),
        "title",
        "genres",
        year.alias("year"),
        movie_age(year, as_of_year).alias("Age"),
        F.year(date).cast("int").alias("year_rating"),
    )


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated row with its features; written as the feature table."""
    job = RatingsJob.for_folder(spark, folder)
    feats = add_features(job.rated.df.select(*RATED_COLUMNS))
    return job.ws.table("rating_features", (job.tag,), lambda: feats).df


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rated row and single genre; a null genre list gives one row with a null genre."""
    rated = RatingsJob.for_folder(spark, folder).rated.df
    return rated.select(
        "userId", "movieId", "rating", "timestamp", F.explode_outer(split_genres(F.col("genres"))).alias("genre")
    )


# -- the same reports in SQL, for checking against an independent engine ---------

_VALID = "rating >= 0.5 AND rating <= 5 AND floor(rating * 2) = rating * 2"
_YEAR = ("CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}') "
         "THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END")

RATED_MOVIES_SQL = "WITH " + RATED_SQL + ' SELECT userId, movieId, rating, "timestamp", title, genres FROM rated'

VALIDATE_MOVIE_RATINGS_SQL = f"""
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT ({_VALID}) THEN 'rating_out_of_range'
            ELSE 'null_timestamp' END AS reason
FROM movie_ratings WHERE rating IS NULL OR NOT ({_VALID}) OR "timestamp" IS NULL"""

CANONICAL_MOVIE_LISTINGS_SQL = f"""
WITH ranked AS (
  SELECT movieId, title, genres,
         row_number() OVER (PARTITION BY movieId ORDER BY title ASC NULLS LAST, genres ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY movieId) AS n_listings
  FROM movie_catalog)
SELECT movieId, title, genres, {_YEAR} AS year, 2020 - {_YEAR} AS Age, n_listings FROM ranked WHERE rn = 1"""

MOVIE_RELEASE_AGES_SQL = f"SELECT movieId, title, {_YEAR} AS year, 2020 - {_YEAR} AS Age FROM movie_catalog"

DUPLICATE_LISTINGS_SQL = r"""
SELECT movieId, count(*) AS n_rows, count(DISTINCT title) AS n_titles, count(DISTINCT genres) AS n_genres,
       count(DISTINCT regexp_replace(lower(title), '^\s+|\s+$', '', 'g')) <= 1 AS same_ignoring_case_blanks
FROM movie_catalog GROUP BY movieId HAVING count(*) >= 2"""

ORPHAN_RATINGS_SQL = f"""
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users
FROM movie_ratings
WHERE {_VALID} AND "timestamp" IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movie_catalog)
GROUP BY movieId"""

RATING_FEATURES_SQL = "WITH " + RATED_SQL + f"""
SELECT userId, movieId, rating, make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER) AS rating_date,
       title, genres, {_YEAR} AS year, 2020 - {_YEAR} AS Age,
       CAST(year(make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year_rating
FROM rated"""

EXPLODE_GENRES_SQL = "WITH " + RATED_SQL + """
SELECT userId, movieId, rating, "timestamp",
       unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre
FROM rated"""
