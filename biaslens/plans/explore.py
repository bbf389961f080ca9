"""Exploratory reports on the development and train sets.

These profile the data the models are fitted on: counts and means per movie,
user, year, star value and genre, regular-expression matches on titles and
genre lists, and quick approximate sizes.  Every report is a grouped aggregate
with partial (map-side) aggregation, so a hot movie or user never gathers its
rows in one task; only the small per-genre tables are ranked with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biaslens.functions.columns import epoch_to_utc_date, split_genres
from biaslens.plans.job import SPLITS_SQL, RatingsJob
from biaslens.plans.models import SWEEP_INTERCEPT_AGE_SQL, sweep_intercept_age

# Genre patterns counted by the genre match report.
GENRE_PATTERNS = ["Drama", "Comedy", "Thriller", "Romance"]
# Title patterns compared by the title ranking report: words that many titles share.
TITLE_PATTERNS = ["Night", "Shadow", "River", "House", "Dark"]
DEFAULT_TITLE_PATTERN = "Night"


def _job(spark: SparkSession, folder: str) -> RatingsJob:
    return RatingsJob.for_folder(spark, folder)


def _dev(spark, folder) -> DataFrame:
    return _job(spark, folder).development


def _train(spark, folder) -> DataFrame:
    return _job(spark, folder).train


# -- genre reports ---------------------------------------------------------------


def genre_combo_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean rating per whole genre list (as stored) in the train set."""
    return _train(spark, folder).groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")
    )


def genre_profile_of(rows: DataFrame) -> DataFrame:
    """Per single genre: count, mean, rank by mean and deviation from the mean of genre means.

    Ratings are first summed per whole genre list (a small table), and only that
    table is exploded, so no rating row is copied once per genre.
    """
    per_list = rows.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    pieces = per_list.select(F.explode_outer(split_genres(F.col("genres"))).alias("genre"), "n", "s")
    per_genre = pieces.groupBy("genre").agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean"))
    # The genre table is small (one row per distinct genre name).
    w_rank = Window.orderBy(F.col("mean"), F.col("genre").asc_nulls_last())
    w_all = Window.partitionBy(F.lit(1))
    return per_genre.select(
        "genre",
        "n",
        "mean",
        F.row_number().over(w_rank).cast("int").alias("rank"),
        (F.col("mean") - F.avg("mean").over(w_all)).alias("dif"),
    )


def genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per single genre in the train set: count, mean, rank and deviation."""
    return genre_profile_of(_train(spark, folder))


def genre_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the genre chart: genre rows per (genre, mean) point, with count and rank."""
    prof = genre_profile(spark, folder)
    w = Window.partitionBy("genre", "mean")
    return prof.select(
        "genre", "mean", F.count(F.lit(1)).over(w).alias("count"), "n", "rank"
    )


def genre_offsets(spark: SparkSession, folder: str, mu: float | None = None) -> DataFrame:
    """Per whole genre list: ``mu`` minus the list's mean train rating.

    ``mu`` defaults to the best intercept of the age model's intercept sweep.
    """
    if mu is None:
        best = sweep_intercept_age(spark, folder).where(F.col("best")).select("mu").first()
        mu = best["mu"] if best is not None else _job(spark, folder).mean_train
    return _train(spark, folder).groupBy("genres").agg((F.lit(float(mu)) - F.avg("rating")).alias("offset"))


def pattern_counts(rows: DataFrame, column: str, patterns: list[str]) -> DataFrame:
    """Rows whose ``column`` matches each regular expression, in one scan."""
    counts = rows.agg(*[F.count_if(F.col(column).rlike(p)).alias(f"c{i}") for i, p in enumerate(patterns)])
    pairs = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"c{i}").alias("n")) for i, p in enumerate(patterns)])
    return counts.select(F.inline(pairs))


def genre_match_counts(spark: SparkSession, folder: str, patterns: list[str] | None = None) -> DataFrame:
    """Development ratings whose genre list matches each pattern."""
    return pattern_counts(_dev(spark, folder), "genres", patterns or GENRE_PATTERNS)


def title_match_ranking(spark: SparkSession, folder: str, patterns: list[str] | None = None) -> DataFrame:
    """Title patterns ranked by how many development ratings match (1 = most)."""
    counts = pattern_counts(_dev(spark, folder), "title", patterns or TITLE_PATTERNS)
    # One row per pattern: a small table.
    w = Window.orderBy(F.desc("n"), F.col("pattern"))
    return counts.select("pattern", "n", F.row_number().over(w).cast("int").alias("rank"))


def title_regex_matches(spark: SparkSession, folder: str, pattern: str = DEFAULT_TITLE_PATTERN) -> DataFrame:
    """Every development title that matches ``pattern``, once per rating."""
    return _dev(spark, folder).where(F.col("title").rlike(pattern)).select("title")


# -- counts and means -----------------------------------------------------------


def count_ratings_equal(spark: SparkSession, folder: str, value: float = 3.0) -> DataFrame:
    """Number of development ratings equal to ``value``."""
    return _dev(spark, folder).agg(
        F.lit(float(value)).alias("value"), F.count_if(F.col("rating") == F.lit(float(value))).alias("n")
    )


DEV_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres"]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per development column: its type, the row count and the filled count, from one scan."""
    dev = _dev(spark, folder).select(*DEV_COLUMNS)
    types = {f.name: f.dataType.simpleString() for f in dev.schema.fields}
    counts = dev.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"f_{c}") for c in DEV_COLUMNS])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
                     F.col("n_rows").alias("n_rows"), F.col(f"f_{c}").alias("n_filled"))
            for c in DEV_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


def movie_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean rating per movie in the development set."""
    return _dev(spark, folder).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def user_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean rating per user in the development set."""
    return _dev(spark, folder).groupBy("userId").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def distinct_users_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of distinct users and movies in the development set."""
    return _dev(spark, folder).agg(
        F.count_distinct("userId").alias("n_users"), F.count_distinct("movieId").alias("n_movies")
    )


def approx_distinct_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and movies (relative standard deviation ``rsd``)."""
    return _dev(spark, folder).agg(
        F.approx_count_distinct("userId", rsd).alias("n_users"),
        F.approx_count_distinct("movieId", rsd).alias("n_movies"),
    )


def approx_rating_quartiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of development ratings (rank error about ``1 / accuracy``)."""
    ps = [0.25, 0.5, 0.75]
    q = _dev(spark, folder).agg(F.percentile_approx("rating", ps, accuracy).alias("q"))
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), F.col("q")[i].alias("value")) for i, p in enumerate(ps)])
    return q.select(F.inline(pairs))


def most_rated_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most development ratings (ties by smaller movieId)."""
    per_movie = _dev(spark, folder).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"), F.min("title").alias("title")
    )
    top = per_movie.orderBy(F.desc("n"), F.col("movieId")).limit(k)
    w = Window.orderBy(F.desc("n"), F.col("movieId"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movieId", "title", "n", "mean")


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and distinct users of development ratings per UTC calendar year of rating."""
    year = F.year(epoch_to_utc_date("timestamp")).cast("int")
    return _dev(spark, folder).groupBy(year.alias("year_rating")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"), F.count_distinct("userId").alias("n_users")
    )


def rating_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of development ratings at each star value."""
    counts = _dev(spark, folder).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    # One row per star value: a small table.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def genre_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean development rating per single genre and UTC calendar year of rating.

    ``drift`` is that year's mean minus the genre's mean over all years, so the
    rows of one genre show how its ratings rise and fall over time.  Ratings are
    first summed per (genre list, year) with partial aggregation; only that small
    table is split into single genres, so no rating row is copied once per genre.
    """
    year = F.year(epoch_to_utc_date("timestamp")).cast("int")
    per_list = _dev(spark, folder).groupBy("genres", year.alias("year_rating")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    pieces = per_list.select(F.explode_outer(split_genres(F.col("genres"))).alias("genre"), "year_rating", "n", "s")
    per = pieces.groupBy("genre", "year_rating").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    # One row per genre and year: a small table, ranked per genre.
    w = Window.partitionBy("genre")
    overall = F.sum("s").over(w) / F.sum("n").over(w)
    return per.select(
        "genre", "year_rating", "n", (F.col("s") / F.col("n")).alias("mean"),
        (F.col("s") / F.col("n") - overall).alias("drift"),
    )


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user over all valid rated rows: how much, how long, on how many days, and how.

    ``n`` ratings, ``first_date`` and ``last_date`` (UTC), ``n_days`` with at
    least one rating, the ``mean`` rating and ``half_star_share``, the share of
    ratings at x.5 stars.  Many ratings on few days or an unusual half-star share
    mark automated accounts; a low count marks cold users.  One grouped
    aggregate with partial aggregation, so a user with a large share of all rows
    is combined map-side; dates are derived once per user, not per row, except
    for the distinct-day count.
    """
    rated = _job(spark, folder).rated.df
    half = (F.col("rating") != F.floor("rating")).cast("double")
    per_user = rated.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
        F.count_distinct(epoch_to_utc_date("timestamp")).alias("n_days"),
        F.avg("rating").alias("mean"),
        F.avg(half).alias("half_star_share"),
    )
    return per_user.select(
        "userId", "n", epoch_to_utc_date("t0").alias("first_date"), epoch_to_utc_date("t1").alias("last_date"),
        "n_days", "mean", "half_star_share",
    )


# -- the same reports in SQL, for checking against an independent engine ---------

GENRE_COMBO_STATS_SQL = SPLITS_SQL + "SELECT genres, count(*) AS n, avg(rating) AS mean FROM train GROUP BY genres"

_GENRE_PROFILE_CTES = """,
pieces AS (SELECT unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre, rating
           FROM train),
g AS (SELECT genre, count(*) AS n, avg(rating) AS mean FROM pieces GROUP BY genre),
profile AS (
  SELECT genre, n, mean, CAST(row_number() OVER (ORDER BY mean, genre NULLS LAST) AS INTEGER) AS rank,
         mean - avg(mean) OVER () AS dif
  FROM g)
"""

GENRE_PROFILE_SQL = SPLITS_SQL + _GENRE_PROFILE_CTES + "SELECT genre, n, mean, rank, dif FROM profile"

GENRE_CHART_POINTS_SQL = SPLITS_SQL + _GENRE_PROFILE_CTES + (
    "SELECT genre, mean, count(*) OVER (PARTITION BY genre, mean) AS count, n, rank FROM profile"
)

GENRE_MATCH_COUNTS_SQL = SPLITS_SQL + " UNION ALL ".join(
    f"SELECT '{p}' AS pattern, count(*) FILTER (WHERE regexp_matches(genres, '{p}')) AS n FROM development"
    for p in GENRE_PATTERNS
)

COUNT_RATINGS_EQUAL_SQL = SPLITS_SQL + (
    "SELECT CAST(3 AS DOUBLE) AS value, count(*) FILTER (WHERE rating = 3) AS n FROM development"
)

MOVIE_MEAN_RATINGS_SQL = SPLITS_SQL + "SELECT movieId, count(*) AS n, avg(rating) AS mean FROM development GROUP BY movieId"
USER_MEAN_RATINGS_SQL = SPLITS_SQL + "SELECT userId, count(*) AS n, avg(rating) AS mean FROM development GROUP BY userId"
DISTINCT_USERS_MOVIES_SQL = SPLITS_SQL + (
    "SELECT count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies FROM development"
)
MOST_RATED_MOVIES_SQL = SPLITS_SQL + """,
m AS (SELECT movieId, count(*) AS n, avg(rating) AS mean, min(title) AS title FROM development GROUP BY movieId)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movieId) AS INTEGER) AS rank, movieId, title, n, mean
FROM m ORDER BY n DESC, movieId LIMIT 10"""
RATINGS_PER_YEAR_SQL = SPLITS_SQL + """
SELECT CAST(year(make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year_rating,
       count(*) AS n, avg(rating) AS mean, count(DISTINCT userId) AS n_users
FROM development GROUP BY 1"""
RATING_VALUE_COUNTS_SQL = SPLITS_SQL + """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM development GROUP BY rating"""
GENRE_YEAR_TRENDS_SQL = SPLITS_SQL + """,
pieces AS (
  SELECT unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre,
         CAST(year(make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year_rating,
         rating
  FROM development),
g AS (SELECT genre, year_rating, count(*) AS n, avg(rating) AS mean FROM pieces GROUP BY genre, year_rating)
SELECT genre, year_rating, n, mean,
       mean - sum(n * mean) OVER (PARTITION BY genre) / sum(n) OVER (PARTITION BY genre) AS drift
FROM g"""
USER_ACTIVITY_PROFILE_SQL = SPLITS_SQL + """,
d AS (SELECT userId, rating, make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER) AS day FROM rated)
SELECT userId, count(*) AS n, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS n_days,
       avg(rating) AS mean, avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
FROM d GROUP BY userId"""
TABLE_PROFILE_SQL = SPLITS_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*) AS n_rows, count(\"{c}\") AS n_filled FROM development"
    for c, t in [("userId", "bigint"), ("movieId", "bigint"), ("rating", "double"), ("timestamp", "bigint"),
                 ("title", "string"), ("genres", "string")]
)
TITLE_MATCH_RANKING_SQL = SPLITS_SQL + ",\nc AS (" + " UNION ALL ".join(
    "SELECT '" + p.replace("'", "''") + "' AS pattern, count(*) FILTER (WHERE regexp_matches(title, '"
    + p.replace("'", "''") + "')) AS n FROM development"
    for p in TITLE_PATTERNS
) + ")\nSELECT pattern, n, CAST(row_number() OVER (ORDER BY n DESC, pattern) AS INTEGER) AS rank FROM c"
TITLE_REGEX_MATCHES_SQL = SPLITS_SQL + (
    "SELECT title FROM development WHERE regexp_matches(title, '" + DEFAULT_TITLE_PATTERN + "')"
)

GENRE_OFFSETS_SQL = (
    SWEEP_INTERCEPT_AGE_SQL.replace("\nSELECT CAST(grid_index AS INTEGER)", ",\nsweep AS (SELECT CAST(grid_index AS INTEGER)", 1)
    + """),
best_mu AS (SELECT mu FROM sweep WHERE best)
SELECT genres, (SELECT mu FROM best_mu) - avg(rating) AS "offset" FROM train GROUP BY genres"""
)
