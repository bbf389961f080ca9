"""Catalogue and ratings-table operators: listings, validation, joins, merges.

The movie catalogue can list a movie more than once.  A movie's *listing* is
its row with the smallest title, then the smallest genres (code-point order,
nulls last); it is found with one partial aggregation per movie, so a movie
listed many times never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslens.functions.columns import is_valid_rating, is_valid_stars, movie_age, release_year
from biaslens.operators.joins import lookup


def movie_listings(catalog: DataFrame) -> DataFrame:
    """One row per movieId: its listing's ``title`` and ``genres`` and ``n_listings``."""
    best = F.min(
        F.struct(
            F.col("title").isNull().alias("t_null"),
            F.col("title").alias("title"),
            F.col("genres").isNull().alias("g_null"),
            F.col("genres").alias("genres"),
        )
    )
    return (
        catalog.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("n_listings"))
        .select("movieId", F.col("b.title").alias("title"), F.col("b.genres").alias("genres"), "n_listings")
    )


def canonical_listings(catalog: DataFrame, as_of_year: int = 2020) -> DataFrame:
    """One listing per movie with release ``year`` and ``Age`` derived from its title."""
    lst = movie_listings(catalog)
    year = release_year("title")
    return lst.select(
        "movieId",
        "title",
        "genres",
        year.alias("year"),
        movie_age(year, as_of_year).alias("Age"),
        "n_listings",
    )


def release_ages(catalog: DataFrame, as_of_year: int = 2020) -> DataFrame:
    """Release year and age for every catalogue row, repeats kept."""
    year = release_year("title")
    return catalog.select("movieId", "title", year.alias("year"), movie_age(year, as_of_year).alias("Age"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with stars that are a multiple of 0.5 from 0.5 to 5 and a known time."""
    return ratings.where(is_valid_rating("rating", "timestamp"))


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that fail validation, with the first failing ``reason``."""
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~is_valid_stars("rating"), F.lit("rating_out_of_range"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
    )
    return ratings.select("userId", "movieId", "rating", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def attach_listings(ratings: DataFrame, listings: DataFrame, listing_rows: int | None = None) -> DataFrame:
    """Add ``title`` and ``genres`` to each rating; movies without a listing get nulls."""
    lst = listings.select("movieId", "title", "genres")
    return lookup(ratings, lst, ["movieId"], "left", rows=listing_rows).select(
        "userId", "movieId", "rating", "timestamp", "title", "genres"
    )


def duplicate_listings(catalog: DataFrame) -> DataFrame:
    """Movies listed two or more times, and how their listings differ."""
    norm = F.lower(F.trim(F.col("title")))
    return (
        catalog.groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("title").alias("n_titles"),
            F.count_distinct("genres").alias("n_genres"),
            F.count_distinct(F.regexp_replace(norm, r"^\s+|\s+$", "")).alias("_n_norm"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "movieId",
            "n_rows",
            "n_titles",
            "n_genres",
            (F.col("_n_norm") <= 1).alias("same_ignoring_case_blanks"),
        )
    )


def orphan_ratings(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per movie that has valid ratings but no catalogue row: rating and user counts."""
    listed = catalog.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    orphans = valid.join(listed, "movieId", "left_anti")
    return orphans.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("userId").alias("n_users")
    )


def upsert_catalog(listings: DataFrame, parsed_movies: DataFrame) -> DataFrame:
    """Merge parsed movie lines into one-per-movie listings.

    The valid line with the largest ``line_id`` wins for a movie; movies with no
    valid line keep their listing.  The merge is a function of its inputs, so
    rerunning it with the same lines yields the same table.
    """
    latest = (
        parsed_movies.where(F.col("valid"))
        .groupBy("movieId")
        .agg(F.max_by(F.struct("title", "genres"), F.col("line_id")).alias("d"))
        .select("movieId", F.col("d.title").alias("title"), F.col("d.genres").alias("genres"), F.lit("drop").alias("origin"))
    )
    kept = listings.select("movieId", "title", "genres", F.lit("catalog").alias("origin")).join(
        latest.select("movieId"), "movieId", "left_anti"
    )
    return latest.unionByName(kept)


def append_new_ratings(ratings: DataFrame, parsed_ratings: DataFrame) -> DataFrame:
    """Append distinct valid parsed ratings that the table does not hold yet.

    ``ratings`` may or may not carry a ``line_id`` column (it does when it is the
    output of an earlier append), so running the job on its own output with the
    same lines adds nothing.
    """
    keys = ["userId", "movieId", "rating", "timestamp"]
    base = ratings if "line_id" in ratings.columns else ratings.withColumn("line_id", F.lit(None).cast("bigint"))
    base = base.select(*keys, "line_id")
    candidates = (
        parsed_ratings.where(F.col("valid")).groupBy(*keys).agg(F.min("line_id").alias("line_id"))
    )
    held = base.select(*keys).where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    # Find the candidates already held with a semi join of the table against the
    # (smaller) candidate set, then remove them; the large table is only filtered.
    already = held.join(candidates.select(*keys), keys, "left_semi").distinct()
    new = candidates.join(already, keys, "left_anti")
    return base.unionByName(new.select(*keys, "line_id"))
