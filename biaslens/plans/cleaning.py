"""Tables that comparisons of models start from: one id per film, and the core of frequent users and movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.operators import catalog as cat
from biaslens.operators.joins import fits_broadcast, lookup
from biaslens.plans import drops, refresh
from biaslens.sources import tables
from biaslens.workspace import Workspace, input_version

MIN_USER_RATINGS = 20
MIN_MOVIE_RATINGS = 20
# Rounds after which the remaining rows are written, so that neither plans nor repeated joins grow.
ROUNDS_PER_WRITE = 4


def core_ratings(rows: DataFrame, min_user: int, min_movie: int, store) -> DataFrame:
    """The largest set of ``rows`` in which each user has ``min_user`` rows and each movie ``min_movie``.

    Each round counts users and movies in one scan and removes those with too few rows, until
    none is left to remove.  Only their ids are written in most rounds.
    """
    few = ((F.col("side") == 1) & (F.col("n") < min_movie)) | ((F.col("side") == 2) & (F.col("n") < min_user))
    done = 0
    while True:
        # grouping_id is 1 for movies (the user aggregated away) and 2 for users.
        counts = rows.groupingSets([["movieId"], ["userId"]], "movieId", "userId").agg(F.grouping_id().alias("side"), F.count("*").alias("n"))
        rare, n = store(counts.where(few).select("movieId", "userId", "side"), f"rare_{done}")
        if n == 0:
            return rows
        for key, side in (("movieId", 1), ("userId", 2)):
            ids = rare.where(F.col("side") == side).select(key)
            rows = rows.join(F.broadcast(ids) if fits_broadcast(ids, n) else ids, key, "left_anti")
        done += 1
        if done % ROUNDS_PER_WRITE == 0:
            rows, _ = store(rows, f"rows_{done}")


def dense_core(spark: SparkSession, folder: str, min_user: int = MIN_USER_RATINGS, min_movie: int = MIN_MOVIE_RATINGS) -> DataFrame:
    """Present ratings of users and movies that keep enough of them after all others are removed; written."""
    ws = Workspace.of(spark)
    key = (f"{folder.rstrip('/')}:{input_version(spark, folder, 'movie_ratings')}", min_user, min_movie)

    def store(df: DataFrame, part: str) -> tuple[DataFrame, int]:
        written = ws.write(df, f"dense_core_{part}", key)
        return written.df, written.rows

    rows = refresh.latest_ratings(spark, folder).select("userId", "movieId", "rating", "timestamp")
    core = ws.table("dense_core", key, lambda: core_ratings(rows, min_user, min_movie, store))
    return core.df.select("userId", "movieId", "rating", "timestamp")


def compared_title(title) -> Column:
    """A title in lower case with single blanks, or null if it isn't a name followed by ``(YYYY)``."""
    blanks = F.regexp_replace(F.lower(title), "[ \t\r\n]+", " ")
    text = F.regexp_replace(blanks, r"^ | \z", "")
    return F.when(text.rlike(r"(?s)^.+\([0-9]{4}\)\z"), text)


def film_ids(listings: DataFrame, store) -> DataFrame:
    """Movies that share a title with another, directly or through others, with their film's smallest id.

    ``listings`` has ``movieId`` and ``title``, repeats allowed.  Each round gives a movie the smallest
    id known to any movie of its titles, then that id's own film, until nothing changes.
    """
    titles = listings.select("movieId", compared_title("title").alias("title")).where("title is not null").distinct()
    shared = titles.groupBy("title").agg(F.count("*").alias("n")).where("n > 1").select("title")
    links, _ = store(titles.join(shared, "title"), "links")
    films, before, done = links.select("movieId", F.col("movieId").alias("film_id")).distinct(), None, 0
    while True:
        by_title = links.join(films, "movieId").groupBy("title").agg(F.min("film_id").alias("film_id"))
        nearest, _ = store(links.join(by_title, "title").groupBy("movieId").agg(F.min("film_id").alias("film_id")), f"nearest_{done}")
        onward = nearest.select(F.col("movieId").alias("film_id"), F.col("film_id").alias("next"))
        films, _ = store(nearest.join(onward, "film_id").select("movieId", F.col("next").alias("film_id")), f"films_{done}")
        # Ids only ever fall, so an equal sum means that none has changed.
        now = films.agg(F.sum(F.col("film_id").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return films
        before, done = now, done + 1


def merge_split_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies listed under several ids: each id with its film and its number of valid ratings.

    Writes the valid ratings of the refreshed table with one id per film (``ratings_by_film``).
    """
    ws, key = Workspace.of(spark), (drops._tag(folder),)

    def store(df: DataFrame, part: str) -> tuple[DataFrame, int]:
        written = ws.write(df, f"split_movies_{part}", key)
        return written.df, written.rows

    dropped = drops.parse_movie_lines(spark, folder).where("valid")
    listings = tables.catalog(spark, folder).select("movieId", "title").union(dropped.select("movieId", "title"))
    films = ws.table("films", key, lambda: film_ids(listings, store))
    ratings = cat.valid_ratings(drops.append_rating_drops(spark, folder)).select("userId", "movieId", "rating", "timestamp")
    film = F.coalesce("film_id", "movieId").alias("movieId")
    ws.table("ratings_by_film", key, lambda: lookup(ratings, films.df, ["movieId"], rows=films.rows).select("userId", film, "rating", "timestamp"))
    counts = ratings.groupBy("movieId").agg(F.count("*").alias("n_ratings"))
    return films.df.join(counts, "movieId", "left").select("movieId", "film_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"))


# The same films in SQL, by following shared titles from each movie.
MERGE_SPLIT_MOVIES_SQL = "WITH RECURSIVE " + drops.PARSED_MOVIES_CTE + r""",
listing AS (SELECT movieId, title FROM movie_catalog UNION SELECT movieId, title FROM parsed_movies WHERE valid),
plain AS (SELECT DISTINCT movieId, regexp_replace(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), '^ | $', '', 'g') AS title FROM listing),
titled AS (SELECT * FROM plain WHERE regexp_full_match(title, '.+\([0-9]{4}\)', 's')),
reach AS (SELECT movieId, movieId AS other FROM titled
          UNION SELECT r.movieId, b.movieId FROM reach r JOIN titled a ON a.movieId = r.other JOIN titled b ON b.title = a.title),
film AS (SELECT movieId, min(other) AS film_id FROM reach GROUP BY movieId HAVING count(*) > 1),
counts AS (SELECT movieId, count(*) AS n FROM (""" + drops.APPEND_RATING_DROPS_SQL + """)
           WHERE rating BETWEEN 0.5 AND 5 AND floor(rating * 2) = rating * 2 AND "timestamp" IS NOT NULL GROUP BY movieId)
SELECT movieId, film_id, coalesce(n, 0) AS n_ratings FROM film LEFT JOIN counts USING (movieId)
"""
